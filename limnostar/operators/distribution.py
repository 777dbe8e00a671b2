"""Exact per-group statistics, including quantiles, for groups of any size.

Spark's exact percentiles buffer a whole group in one task's memory. Here duplicate values are
counted before the shuffle, and the counts are range-partitioned evenly, so that a large group
spans many partitions. The partition totals identify which one contains the target rank, and
only that partition of the group is searched.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from limnostar.functions.numbers import nan_to_null
from limnostar.operators.joins import join_null_safe
from limnostar.sources.scratch import materialize

_OCCURRENCES = "occurrences"


class Distribution:
    """Value frequencies per group. Null and NaN count as rows, not as values.

    The constructor scans ``rows`` once; all statistics are computed from the materialized counts.

    Args:
        keys: One or more grouping columns; nulls compare equal.
        value: The double column to summarise.
        details: Additional columns to keep for the expressions passed to :meth:`aggregate`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str,
        details: Sequence[str] = (),
    ) -> None:
        self._keys = list(keys)
        self._value = value
        self._counts = materialize(
            rows.withColumn(value, nan_to_null(col(value)))
            .groupBy(*keys, value, *details)
            .agg(F.count("*").alias(_OCCURRENCES))
            # The order of the groups is irrelevant, and hashes compare faster than strings.
            .repartitionByRange(xxhash64(*keys), value, *details)
            .withColumn("_slice", spark_partition_id())
        )

    def count(self, condition: Column | None = None) -> Column:
        """Return an aggregate expression counting a group's rows, with an optional filter."""
        if condition is None:
            return F.sum(_OCCURRENCES)
        return F.sum(when(condition, col(_OCCURRENCES)).otherwise(0))

    def mean(self) -> Column:
        """Return an aggregate expression for the mean of a group's values."""
        value = col(self._value)
        return try_divide(
            F.sum(value * col(_OCCURRENCES)), self.count(value.isNotNull())
        )

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate by group. Use :meth:`count` and :meth:`mean` to account for duplicates."""
        return self._counts.groupBy(*self._keys).agg(*aggregates)

    def quantile(self, fraction: float, name: str) -> DataFrame:
        """Return the value at ascending rank ``ceil(fraction * n)`` in each group of n values."""
        if not 0 < fraction <= 1:
            raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
        # A struct join key matches on null fields too, so the join and the window share a shuffle.
        counts = self._counts.filter(col(self._value).isNotNull()).select(
            struct(*self._keys).alias("_group"), "_slice", self._value, _OCCURRENCES
        )
        partition_keys = ["_slice", "_group"]
        group_window = Window.partitionBy("_group")
        partition_offset = F.sum("_size").over(group_window.orderBy("_slice")) - col(
            "_size"
        )
        target_rank = ceil(
            lit(Decimal(str(fraction))) * F.sum("_size").over(group_window)
        )
        target_partitions = materialize(
            counts.groupBy(*partition_keys)
            .agg(F.sum(_OCCURRENCES).alias("_size"))
            .withColumn("_position", target_rank.cast("bigint") - partition_offset)
            .filter(col("_position").between(1, col("_size")))
        )
        running_count = F.sum(_OCCURRENCES).over(
            Window.partitionBy(*partition_keys).orderBy(self._value)
        )
        return (
            counts.join(target_partitions, partition_keys)
            .withColumn("_reached", running_count)
            .filter(col("_reached") >= col("_position"))
            .groupBy(*partition_keys)
            .agg(F.min(self._value).alias(name))
            .select("_group.*", name)
        )

    def with_quantile(self, groups: DataFrame, fraction: float, name: str) -> DataFrame:
        """Append a :meth:`quantile` column to a DataFrame with one row per group."""
        return join_null_safe(groups, self.quantile(fraction, name), self._keys, "left")
