"""Content-based table fingerprinting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def fingerprint(rows: DataFrame) -> str:
    """Return a short content hash, independent of row order, file names and partitioning."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting to another column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    n_rows, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
