"""Statistics per analyte: overall, per unit, per month and per district."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lag,
    min_by,
    percentile_approx,
    struct,
    when,
)

from limnostar.functions.numbers import nan_to_null
from limnostar.operators.distribution import Distribution
from limnostar.operators.shaping import drop_missing_values
from limnostar.plans.star.joins import (
    RECENT_SINCE,
    join_campaigns,
    join_star,
    filter_recent_total_metals,
    filter_total_metals,
)
from limnostar.schemas import (
    ANALYTE_AND_TYPE,
    ANALYTE_AND_UNIT,
    BELOW_DETECTION_LIMIT,
    PERIOD_COLUMNS,
)
from limnostar.sources.tables import Star, read_star, read_table

# For n values, percentile_approx has a rank error of at most n / accuracy.
MEDIAN_ACCURACY = 10_000
QUANTILE_ACCURACY = 1_000
SUMMARY_MEASURES = ("promedio", "maximo", "minimo", "mediana")
SUMMARY_DECIMALS = 6
REPORTED_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}

_ANALYTE_TYPE_AND_UNIT = (*ANALYTE_AND_TYPE, "unidad_medida_parametro")


def result_statistics(
    measurements: DataFrame, keys: Sequence[str] = ANALYTE_AND_TYPE
) -> DataFrame:
    """Compute row count, mean, max, min and approximate median per group, in batch or streaming.

    Null and NaN results only contribute to the row count. The median is not interpolated.
    """
    value = nan_to_null(col("resultado"))
    return measurements.groupBy(*keys).agg(
        count("*").alias("n_registros"),
        avg(value).alias("promedio"),
        F.max(value).alias("maximo"),
        F.min(value).alias("minimo"),
        percentile_approx(value, 0.5, MEDIAN_ACCURACY).alias("mediana"),
    )


def exact_result_statistics(
    measurements: DataFrame, keys: Sequence[str] = ANALYTE_AND_TYPE
) -> DataFrame:
    """Compute :func:`result_statistics` for a batch DataFrame, with the exact lower median."""
    distribution = Distribution(measurements, keys, "resultado")
    group_stats = distribution.aggregate(
        distribution.count().alias("n_registros"), *_mean_and_extremes(distribution)
    )
    return distribution.with_quantile(group_stats, 0.5, "mediana")


def _mean_and_extremes(distribution: Distribution) -> list[Column]:
    return [
        distribution.mean().alias("promedio"),
        F.max("resultado").alias("maximo"),
        F.min("resultado").alias("minimo"),
    ]


def summarize_results(
    measurements: DataFrame, keys: Sequence[str] = ANALYTE_AND_TYPE, exact: bool = False
) -> DataFrame:
    """Return per-group statistics rounded to six decimals, ordered by descending row count.

    Without ``exact``, one task merges a group's sketches from all scan tasks. Beyond a few thousand
    scan tasks, the exact median also scales better, as it distributes a group across the cluster.
    """
    compute_stats = exact_result_statistics if exact else result_statistics
    return (
        compute_stats(measurements, keys)
        .withColumns(
            {name: F.round(name, SUMMARY_DECIMALS) for name in SUMMARY_MEASURES}
        )
        .orderBy(desc("n_registros"), *keys)
    )


def parameter_summary(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Summarise the readings per analyte and sample type, across all units and qualifier signs."""
    return summarize_results(read_table(spark, data_dir, "mediciones"), exact=exact)


def summarize_units(measurements: DataFrame) -> DataFrame:
    """Compute exact statistics per analyte, sample type and unit, excluding missing values."""
    is_censored = col("signo_parametro") == BELOW_DETECTION_LIMIT
    flagged = drop_missing_values(measurements, "resultado").withColumn(
        "below", is_censored
    )
    distribution = Distribution(
        flagged, _ANALYTE_TYPE_AND_UNIT, "resultado", details=["below"]
    )
    group_stats = distribution.aggregate(
        distribution.count().alias("n_registros"),
        distribution.count(col("below")).alias("n_below_limit"),
        *_mean_and_extremes(distribution),
    )
    return distribution.with_quantile(group_stats, 0.5, "mediana")


def summary_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each analyte per unit, with an exact median and a below-detection-limit count."""
    return summarize_units(read_table(spark, data_dir, "mediciones"))


def estimate_quantiles(measurements: DataFrame) -> DataFrame:
    """Estimate quartiles and the 95th percentile per analyte, sample type and unit, in one pass."""
    quantiles = percentile_approx(
        "resultado", list(REPORTED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        drop_missing_values(measurements, "resultado")
        .groupBy(*_ANALYTE_TYPE_AND_UNIT)
        .agg(
            count("*").alias("n_registros"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(REPORTED_QUANTILES)
            ),
        )
    )


def approx_analyte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of every analyte, as a basis for thresholds."""
    return estimate_quantiles(read_table(spark, data_dir, "mediciones"))


def summarize_months(measurements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarise each total metal per unit and campaign month, with year-over-year median change."""
    dated_campaigns = campaigns.dropna(subset=PERIOD_COLUMNS)
    joined = join_campaigns(
        filter_total_metals(measurements), dated_campaigns, PERIOD_COLUMNS
    )
    monthly_stats = exact_result_statistics(
        joined, [*ANALYTE_AND_UNIT, *PERIOD_COLUMNS]
    ).drop("minimo")
    month_window = Window.partitionBy(*ANALYTE_AND_UNIT, "mes_num").orderBy("anho")
    yoy_change = when(
        lag("anho").over(month_window) + 1 == col("anho"),
        col("mediana") - lag("mediana").over(month_window),
    )
    return monthly_stats.withColumn("change_on_year", yoy_change)


def monthly_metals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly statistics for each total metal, with a year-over-year comparison."""
    return summarize_months(
        read_table(spark, data_dir, "mediciones"),
        read_table(spark, data_dir, "campanas"),
    )


def summarize_districts(star: Star, since: int = RECENT_SINCE) -> DataFrame:
    """Summarise recent total metals per district, analyte and unit, with the maximum's point id."""
    joined = join_star(filter_recent_total_metals(star, since), ["txubigeo"], [])
    distribution = Distribution(
        joined, ["txubigeo", *ANALYTE_AND_UNIT], "resultado", details=["point_id"]
    )
    district_stats = distribution.aggregate(
        distribution.count().alias("n_registros"),
        count_distinct("point_id").alias("n_points"),
        distribution.mean().alias("promedio"),
        F.max("resultado").alias("maximo"),
        min_by("point_id", struct(-col("resultado"), "point_id")).alias("top_point_id"),
    )
    return distribution.with_quantile(district_stats, 0.5, "mediana").select(
        *district_stats.drop("top_point_id").columns, "mediana", "top_point_id"
    )


def district_metals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each total metal per district since 2020, with the point of the highest reading."""
    return summarize_districts(read_star(spark, data_dir))
