"""Trend detection for total metals: the Mann-Kendall test and Sen's slope on monthly medians."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    flatten,
    lit,
    shiftright,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    year,
)

from limnostar.operators.distribution import Distribution
from limnostar.plans.star.joins import filter_total_metals
from limnostar.schemas import ANALYTE_AND_UNIT
from limnostar.sources.tables import read_table

SERIES_KEY = ("point_id", *ANALYTE_AND_UNIT)


def find_trends(measurements: DataFrame) -> DataFrame:
    """Compute trend statistics per point, total metal and unit sampled in at least two months.

    Over all pairs of months, ``kendall_s`` is the number of increases minus decreases and
    ``slope_per_year`` is the lower median of the slopes. ``z_score`` is corrected for ties and for
    continuity; an absolute value above 1.96 is significant at the 5% level.

    Readings are first aggregated to one value per month. This bounds the series length even for
    heavily sampled points, so the pairs can be generated within a single row.
    """
    month = year("fecha_pto") * 12 + F.month("fecha_pto")
    readings = (
        filter_total_metals(measurements)
        .withColumn("month", month)
        .dropna(subset="month")
    )
    medians = Distribution(readings, [*SERIES_KEY, "month"], "resultado").quantile(
        0.5, "value"
    )
    series = medians.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_months"),
        sort_array(collect_list(struct("month", "value"))).alias("months"),
    )

    slopes = col("slopes")
    kendall_s = col("kendall_s")
    z_score = (kendall_s - signum(kendall_s)) / sqrt(
        _mann_kendall_variance(col("months")["value"])
    )
    return (
        series.filter(col("n_months") > 1)
        .withColumn("slopes", sort_array(_pairwise_slopes(col("months"))))
        .withColumn("kendall_s", _array_sum(slopes, signum).cast("bigint"))
        .select(
            *SERIES_KEY,
            "n_months",
            "kendall_s",
            slopes[shiftright(F.size(slopes) - 1, 1)].alias("slope_per_year"),
            when(kendall_s == 0, 0.0).otherwise(z_score).alias("z_score"),
        )
    )


def point_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trend direction and annual rate of change of each total metal at each point."""
    return find_trends(read_table(spark, data_dir, "mediciones"))


def _pairwise_slopes(months: Column) -> Column:
    def compute_slope(earlier: Column, later: Column) -> Column:
        return (
            12
            * (later["value"] - earlier["value"])
            / (later["month"] - earlier["month"])
        )

    def compute_slopes_ending_at(later: Column, index: Column) -> Column:
        return transform(
            F.slice(months, 1, index), lambda earlier: compute_slope(earlier, later)
        )

    return flatten(transform(months, compute_slopes_ending_at))


def _mann_kendall_variance(values: Column) -> Column:
    """Compute Var(S) assuming no trend. Each group of t ties subtracts t(t - 1)(2t + 5) / 18."""

    def compute_element_term(size: Column) -> Column:
        return (size - 1.0) * (2 * size + 5)

    tie_sizes = transform(
        values, lambda value: F.size(F.filter(values, lambda v: v == value))
    )
    return (
        F.size(values) * compute_element_term(F.size(values))
        - _array_sum(tie_sizes, compute_element_term)
    ) / 18


def _array_sum(items: Column, term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, x: acc + term_fn(x))
