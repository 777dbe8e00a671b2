"""Consecutive row numbers and running totals, without shuffling a table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from limnostar.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Prepend ``output_col``, a row number ordered by ``order_by`` and starting at ``after + 1``.

    Rows are range-partitioned, sorted and numbered within each partition. Offsetting each
    partition by the number of rows before it removes the gaps; the offsets table has one row per
    shuffle partition. The partitions are materialized first, so the numbers are stable across
    reads. Ties in ``order_by`` are broken arbitrarily.

    ``columns`` selects the remaining output columns. Put expensive expressions here: they are
    evaluated once, whereas the sort reads its input twice.
    """
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(*columns)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    stats = indexed.groupBy("_slice").agg(
        F.min("_place").alias("first"), count("*").alias("n")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("_slice")) - col("n")
    offset = preceding_rows + (after + 1) - col("first")
    offsets = materialize(stats.coalesce(1).select("_slice", offset.alias("_shift")))

    row_number = col("_place") + col("_shift")
    numbered = indexed.join(offsets, "_slice").select(
        row_number.alias(output_col), *indexed.columns
    )
    return numbered.drop("_slice", "_place")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add a per-key running total ``<column>_so_far`` for each of ``value_cols``.

    ``order_by`` must be unique. A large group spans many range partitions; each is summed
    independently and offset by the group's total in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # A struct key is null-safe, which lets the join and the sums share a shuffle.
    partitioned = materialize(partitioned).withColumn("_group", struct(*keys))
    join_keys = ["_group", "_slice"]

    group_window = Window.partitionBy("_group").orderBy("_slice")
    local_window = Window.partitionBy(*join_keys)
    subtotals = partitioned.groupBy(*join_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = [
        (F.sum(name).over(group_window) - col(name)).alias(name) for name in value_cols
    ]
    running_totals = {
        f"{name}_so_far": col("_start")[name]
        + F.sum(name).over(local_window.orderBy(order_by))
        for name in value_cols
    }
    joined = partitioned.join(
        subtotals.select(*join_keys, struct(*offsets).alias("_start")), join_keys
    )
    return joined.withColumns(running_totals).drop(*join_keys, "_start")
