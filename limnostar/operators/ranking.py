"""Select rows by rank, pruning on the map side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, row_number, struct


def top_n_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, which must not contain nulls.

    The cutoff is computed from that column alone, so the scan of a wide table's other columns
    can skip data using its column statistics.
    """
    cutoff = (
        df.select(order_by).orderBy(order_by).limit(n).agg(F.max(order_by)).first()[0]
    )
    return df.filter(col(order_by) <= lit(cutoff)).orderBy(order_by).limit(n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order_by``, preserving its null values."""
    return _pick_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order_by``, preserving its null values."""
    return _pick_row_per_key(df, keys, order_by, max_by)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key by ``order_by``, ranked from 1 in ``rank_col``.

    Spark keeps only ``n`` rows per key in each map task, provided that ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``. A larger ``n`` raises ``ValueError``,
    because all of a key's rows would be shuffled to one task.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"raise {config_key} to keep {n} rows per key")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )
