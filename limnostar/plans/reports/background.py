"""Natural background level of each metal, by iterative sigma clipping of log concentrations.

Each iteration removes the values more than three standard deviations from the mean, until none
are removed. Convergence can take dozens of iterations, so the measurements are read only once and
pre-aggregated into value counts. Low-cardinality groups are then clipped within a single task.
Larger groups are never collected into one task and use one distributed aggregation per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, sqrt, try_divide, when

from limnostar.operators.joins import join_lookup
from limnostar.plans.star.joins import filter_total_metals
from limnostar.schemas import ANALYTE_AND_UNIT, schema_of
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_table

MAX_DEVIATIONS = 3.0
# Maximum number of distinct values for a group to be processed in a single task.
VALUES_PER_TASK = 200_000

_BACKGROUND_SCHEMA = schema_of(
    *ANALYTE_AND_UNIT,
    n_registros="long",
    n_kept="long",
    n_rounds="long",
    background="double",
    upper_limit="double",
)


def estimate_background(
    measurements: DataFrame,
    max_deviations: float = MAX_DEVIATIONS,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip the positive total-metals readings and summarise them per analyte and unit.

    ``background`` is the geometric mean and ``upper_limit`` the maximum of the ``n_kept``
    inliers. ``n_rounds`` counts the iterations that removed at least one outlier.
    """
    if max_deviations < 1:
        raise ValueError("less than one standard deviation could remove every value")
    value_counts = materialize(
        filter_total_metals(measurements)
        .filter(col("resultado") > 0)
        .groupBy(*ANALYTE_AND_UNIT, "resultado")
        .agg(count("*").alias("n"))
    )
    large_groups = materialize(
        value_counts.groupBy(*ANALYTE_AND_UNIT)
        .agg(
            count("*").alias("n_values"),
            F.sum("n").alias("n_registros"),
            _weighted_mean(log("resultado")).alias("log_mean"),
        )
        .filter(col("n_values") > values_per_task)
    )
    if large_groups.isEmpty():
        return _clip_within_tasks(value_counts, max_deviations)
    small_group_stats = _clip_within_tasks(
        _join_groups(value_counts, large_groups, "left_anti"), max_deviations
    )
    return small_group_stats.unionByName(
        _clip_across_tasks(value_counts, large_groups, max_deviations)
    )


def _clip_within_tasks(value_counts: DataFrame, max_deviations: float) -> DataFrame:
    def clip_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        values = group["resultado"].to_numpy()
        weights = group["n"].to_numpy()
        n_initial, n_iterations = weights.sum(), 0
        while True:
            log_values = np.log(values)
            mean = np.average(log_values, weights=weights)
            if log_values.min() == log_values.max():
                break
            std = np.sqrt(
                np.sum(weights * (log_values - mean) ** 2) / (weights.sum() - 1)
            )
            is_inlier = np.abs(log_values - mean) <= max_deviations * std
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
            n_iterations = n_iterations + 1
        row = [*key, n_initial, weights.sum(), n_iterations, np.exp(mean), values.max()]
        return pa.table(
            [pa.array([cell]) for cell in row], names=_BACKGROUND_SCHEMA.names
        )

    return value_counts.groupBy(*ANALYTE_AND_UNIT).applyInArrow(
        clip_group, _BACKGROUND_SCHEMA
    )


def _clip_across_tasks(
    value_counts: DataFrame, groups: DataFrame, max_deviations: float
) -> DataFrame:
    """Run distributed sigma clipping, tracking each group's inlier range in one state row."""
    initial_state = groups.withColumns(
        {"n_before": lit(None).cast("long"), "n_rounds": lit(0)}
    )
    state = materialize(
        _compute_clipping_state(_join_groups(value_counts, initial_state))
    )

    in_range = col("resultado").between(col("lower_limit"), col("upper_limit"))
    is_inlier = F.abs(log("resultado") - col("log_mean")) <= max_deviations * col(
        "log_std"
    )
    while not (unconverged := state.filter(~col("settled"))).isEmpty():
        inliers = _join_groups(value_counts, unconverged).filter(in_range & is_inlier)
        next_state = _compute_clipping_state(
            inliers.withColumnRenamed("n_kept", "n_before")
        )
        state = materialize(state.filter("settled").unionByName(next_state))
    return state.withColumn("background", exp("log_mean")).to(_BACKGROUND_SCHEMA)


def _compute_clipping_state(inliers: DataFrame) -> DataFrame:
    """Compute each group's next state from its inliers joined to its previous state."""
    # Centre on the previous mean to keep the one-pass variance numerically stable.
    offset = log("resultado") - col("log_mean")
    n_kept = F.sum("n")
    variance = (_weighted_mean(offset**2) - _weighted_mean(offset) ** 2) * try_divide(
        n_kept, n_kept - 1
    )
    all_equal = log(F.min("resultado")) == log(F.max("resultado"))
    n_before = F.max("n_before")
    return inliers.groupBy(*ANALYTE_AND_UNIT, "n_registros").agg(
        n_kept.alias("n_kept"),
        (F.max("n_rounds") + when(n_kept < n_before, 1).otherwise(0)).alias("n_rounds"),
        (F.max("log_mean") + _weighted_mean(offset)).alias("log_mean"),
        sqrt(variance).alias("log_std"),
        F.min("resultado").alias("lower_limit"),
        F.max("resultado").alias("upper_limit"),
        (all_equal | n_kept.eqNullSafe(n_before)).alias("settled"),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("n") * value) / F.sum("n")


def _join_groups(
    value_counts: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(
        value_counts,
        groups,
        ANALYTE_AND_UNIT,
        spread_by="resultado",
        how=how,
        null_safe=True,
    )


def background_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each total metal's natural background level by iteratively removing outliers."""
    return estimate_background(read_table(spark, data_dir, "mediciones"))
