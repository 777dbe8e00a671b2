"""Monitoring coverage per campaign and year, and latest readings and sampling gaps per point."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    struct,
    when,
    year,
)

from limnostar.functions.numbers import nan_to_null
from limnostar.operators.ranking import last_per_key
from limnostar.operators.shaping import drop_missing_values
from limnostar.operators.sketches import approx_distinct_counts
from limnostar.schemas import ANALYTE_AND_TYPE, TOTAL_METALS
from limnostar.sources.tables import read_table


def summarize_campaigns(measurements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarise each campaign with a non-null id; counts are 0 if it has no measurements."""
    metal_result = when(
        col("tipo_muestra") == TOTAL_METALS, nan_to_null(col("resultado"))
    )
    campaign_stats = measurements.groupBy("campaign_id").agg(
        count("*").alias("n_registros"),
        count_distinct("point_id").alias("n_points"),
        count_distinct("parametro").alias("n_analytes"),
        F.min("fecha_pto").alias("first_sample"),
        F.max("fecha_pto").alias("last_sample"),
        F.max(metal_result).alias("max_total_metals"),
    )
    return (
        campaigns.filter(col("campaign_id").isNotNull())
        .select("campaign_id", "anho")
        .join(campaign_stats, "campaign_id", "left")
        .fillna(0, ["n_registros", "n_points", "n_analytes"])
    )


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's coverage counts, date range and highest total-metals reading."""
    return summarize_campaigns(
        read_table(spark, data_dir, "mediciones"),
        read_table(spark, data_dir, "campanas"),
    )


def estimate_coverage(measurements: DataFrame) -> DataFrame:
    """Count rows and approximate distinct points and campaigns per analyte and sampling year."""
    return approx_distinct_counts(
        measurements.withColumn("sample_year", year("fecha_pto").cast("bigint")),
        ["parametro", "sample_year"],
        {"n_points": "point_id", "n_campaigns": "campaign_id"},
        row_count="n_registros",
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many points and campaigns measured each analyte in each year."""
    return estimate_coverage(read_table(spark, data_dir, "mediciones"))


def latest_per_point(measurements: DataFrame) -> DataFrame:
    """Return the latest reading per point, analyte and sample type.

    Readings are ordered by sampling date, so late-arriving data never replaces a newer sample.
    """
    keys = ["point_id", *ANALYTE_AND_TYPE]
    value_columns = ["signo_parametro", "unidad_medida_parametro", "resultado"]
    valid_rows = drop_missing_values(measurements, "resultado").filter(
        col("fecha_pto").isNotNull()
    )
    readings = valid_rows.select(*keys, "measurement_id", "fecha_pto", *value_columns)
    return last_per_key(readings, keys, ["fecha_pto", "measurement_id"])


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest reading of every analyte at each point."""
    return latest_per_point(read_table(spark, data_dir, "mediciones"))


def find_sampling_gaps(measurements: DataFrame) -> DataFrame:
    """Count sampling days and find the longest gap for each point with a dated reading.

    Ties go to the latest gap; the gap is null for a point sampled on only one day. Readings are
    deduplicated to one row per point and day before the shuffle, which limits skew from hot keys.
    """
    day = col("fecha_pto").cast("date").alias("dia")
    sampling_days = measurements.select("point_id", day).dropna(subset="dia").distinct()
    gap = datediff(
        "dia", lag("dia").over(Window.partitionBy("point_id").orderBy("dia"))
    )
    longest_gap = F.max(when(col("gap").isNotNull(), struct("gap", "dia")))
    return (
        sampling_days.withColumn("gap", gap.cast("bigint"))
        .groupBy("point_id")
        .agg(
            count("*").alias("n_days"),
            F.min("dia").alias("first_day"),
            F.max("dia").alias("last_day"),
            longest_gap["gap"].alias("longest_gap_days"),
            longest_gap["dia"].alias("gap_ended_on"),
        )
    )


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sampling gaps per point, to spot inactive points and gaps that could hide a change."""
    return find_sampling_gaps(read_table(spark, data_dir, "mediciones"))
