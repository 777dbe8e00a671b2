"""Top-N total-metals readings and high-reading rates per point."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_distinct, count_if, desc, when

from limnostar.operators.distribution import Distribution
from limnostar.operators.joins import join_lookup
from limnostar.operators.ranking import top_per_key
from limnostar.operators.shaping import nans_to_nulls
from limnostar.operators.sizing import fits_broadcast
from limnostar.plans.star.joins import (
    RECENT_SINCE,
    join_star,
    filter_recent_total_metals,
    filter_total_metals,
)
from limnostar.schemas import (
    ANALYTE_AND_TYPE,
    ANALYTE_AND_UNIT,
    COORDINATE_COLUMNS,
    PERIOD_COLUMNS,
    schema_of,
)
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import Star, read_star, read_table

TOP_SIZE = 50
# Readings at or above this quantile are classified as high.
HIGH_QUANTILE = 0.75

_PLACE_COLUMNS = ("punto_muestreo", "txzona", *COORDINATE_COLUMNS)
TOP_READINGS_SCHEMA = schema_of(
    "measurement_id", *PERIOD_COLUMNS, *_PLACE_COLUMNS, *ANALYTE_AND_TYPE, "resultado"
)


def _top_readings_order() -> list[Column]:
    return [desc("resultado"), asc("measurement_id")]


def get_top_readings(readings: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the ``top_n`` highest readings in descending order, breaking ties by lowest id."""
    return readings.orderBy(*_top_readings_order()).limit(top_n)


def highest_readings(
    star: Star, top_n: int = TOP_SIZE, since: int = RECENT_SINCE
) -> DataFrame:
    """Return the top total-metals readings from campaign year ``since``, with location and month.

    If a dimension is too large to broadcast, only the top 1% of readings is joined first. If that
    yields ``top_n`` rows, no lower reading can qualify. Otherwise all readings are joined.
    """
    recent = filter_recent_total_metals(star, since)
    if not (fits_broadcast(recent.points) and fits_broadcast(recent.campaigns)):
        candidates = recent._replace(
            measurements=_filter_top_percentile(recent.measurements)
        )
        top_candidates = materialize(_join_top_readings(candidates, top_n))
        if top_candidates.count() == top_n:
            return get_top_readings(top_candidates, top_n)
    return _join_top_readings(recent, top_n)


def _filter_top_percentile(readings: DataFrame) -> DataFrame:
    quantiles = readings.approxQuantile("resultado", [0.99], relativeError=0.001)
    return readings.filter(col("resultado") >= quantiles[0]) if quantiles else readings


def _join_top_readings(star: Star, top_n: int) -> DataFrame:
    joined = join_star(star, _PLACE_COLUMNS, PERIOD_COLUMNS)
    return get_top_readings(
        nans_to_nulls(joined.select(*TOP_READINGS_SCHEMA.names)), top_n
    )


def top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest total-metals readings since 2020.

    The star schema tables stay registered as views for follow-up SQL queries.
    """
    star = read_star(spark, data_dir)
    star.register_views()
    return highest_readings(star)


def get_top_readings_per_analyte(
    star: Star, top_n: int = TOP_SIZE, since: int = RECENT_SINCE
) -> DataFrame:
    """Return the highest recent total-metals readings per analyte and unit, ranked from 1."""
    point_columns = ["punto_muestreo", "txubigeo"]
    joined = join_star(
        filter_recent_total_metals(star, since), point_columns, PERIOD_COLUMNS
    )
    ranked = top_per_key(
        joined, ANALYTE_AND_UNIT, _top_readings_order(), top_n, "ranking"
    )
    dim_columns = [*PERIOD_COLUMNS, "point_id", *point_columns]
    return ranked.select(
        "measurement_id", *ANALYTE_AND_UNIT, "ranking", "resultado", *dim_columns
    )


def top_readings_per_analyte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 readings per metal since 2020, so abundant metals don't hide toxic ones."""
    return get_top_readings_per_analyte(read_star(spark, data_dir))


def compute_analyte_thresholds(measurements: DataFrame) -> DataFrame:
    """Compute the exact 75th percentile, ``q75``, of total-metals readings per analyte and unit."""
    distribution = Distribution(
        filter_total_metals(measurements), ANALYTE_AND_UNIT, "resultado"
    )
    return distribution.quantile(HIGH_QUANTILE, "q75")


def compute_high_reading_rates(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each point's share of total-metals readings at or above their analyte's threshold."""
    thresholds = materialize(compute_analyte_thresholds(measurements))
    with_thresholds = join_lookup(
        filter_total_metals(measurements),
        thresholds,
        ANALYTE_AND_UNIT,
        spread_by="measurement_id",
        null_safe=True,
    )
    is_high = col("resultado") >= col("q75")
    point_stats = with_thresholds.groupBy("point_id").agg(
        count("*").alias("n_registros"),
        count_if(is_high).alias("n_high"),
        (count_if(is_high) / count("*")).alias("share_high"),
        count_distinct(when(is_high, col("parametro"))).alias("n_analytes_high"),
    )
    return points.select("point_id", "punto_muestreo", "txubigeo").join(
        point_stats, "point_id"
    )


def high_reading_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each point's readings fall in the top quartile for their metal."""
    return compute_high_reading_rates(
        read_table(spark, data_dir, "mediciones"), read_table(spark, data_dir, "puntos")
    )
