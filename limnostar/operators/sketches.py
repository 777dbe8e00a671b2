"""Approximate distinct counts in fixed memory per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

# Sixteen independent sketches at this precision give a combined standard error of about 0.6%.
_NUM_SHARDS = 16
_SHARD_RELATIVE_ERROR = 0.025


def approx_distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str], row_count: str
) -> DataFrame:
    """Return each group's exact ``row_count`` and approximate distinct non-null counts.

    ``columns`` maps each output name to the column it counts. Values are sharded by hash. The
    shards are disjoint, so their HyperLogLog estimates can be summed, and a large group is
    aggregated across many tasks. Row order and duplicates do not affect the estimates.
    """
    hashes = [when(col(name).isNotNull(), xxhash64(name)) for name in columns.values()]
    shards = (
        df.select(*keys, posexplode(array(*hashes)).alias("_column", "_hash"))
        .groupBy(*keys, "_column", pmod("_hash", lit(_NUM_SHARDS)))
        .agg(
            count("*").alias("_n"),
            approx_count_distinct("_hash", _SHARD_RELATIVE_ERROR).alias("_d"),
        )
    )

    def sum_shards(measure: str, index: int) -> Column:
        return F.sum(when(col("_column") == index, col(measure)))

    return shards.groupBy(*keys).agg(
        sum_shards("_n", 0).alias(row_count),
        *(sum_shards("_d", index).alias(name) for index, name in enumerate(columns)),
    )
