"""Deterministic sampling by content hash, reproducible on any cluster."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# The pre-filter oversamples by this many standard deviations.
_OVERSAMPLING_STDDEVS = 10


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``row_hash``, added as ``draw``.

    A map-side pre-filter drops rows that are very unlikely to qualify, so little more than
    ``max_rows`` are shuffled. Rows are deduplicated by hash so duplicates cannot fill the sample.
    """
    fraction = (math.sqrt(max_rows) + _OVERSAMPLING_STDDEVS / 2) ** 2 / max(
        1, df.count()
    )
    candidates = df.withColumn("draw", row_hash).filter(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    return candidates.dropDuplicates(["draw"]).orderBy("draw").limit(max_rows)
