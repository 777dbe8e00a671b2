"""Measurement audits: duplicates, inconsistent spellings and implausible readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    min_by,
    struct,
    when,
    year,
)

from limnostar.functions.text import fold_case_and_accents
from limnostar.operators.joins import join_lookup
from limnostar.operators.shaping import nans_to_nulls, drop_missing_values
from limnostar.plans.star.joins import join_campaigns
from limnostar.schemas import (
    ANALYTE_AND_UNIT,
    BELOW_DETECTION_LIMIT,
    DISSOLVED_METALS,
    MEASUREMENT_CONTENT_COLUMNS,
    MEASUREMENTS_SCHEMA,
    TOTAL_METALS,
)
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import read_table


def deduplicate_measurements(measurements: DataFrame) -> DataFrame:
    """Deduplicate on every column except the id, keeping the lowest id and adding ``n_copies``."""
    return (
        nans_to_nulls(measurements)
        .groupBy(*MEASUREMENT_CONTENT_COLUMNS)
        .agg(
            F.min("measurement_id").alias("measurement_id"),
            count("*").alias("n_copies"),
        )
        .select(*MEASUREMENTS_SCHEMA.names, "n_copies")
    )


def dedup_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated measurements to ``distinct_measurements`` under ``output``."""
    deduplicated = deduplicate_measurements(read_table(spark, data_dir, "mediciones"))
    return write_table(
        deduplicated, output or scratch_location(spark), "distinct_measurements"
    )


def find_canonical_spellings(measurements: DataFrame) -> DataFrame:
    """Map each analyte name to its ``folded`` form and that form's most frequent spelling."""
    spellings = materialize(
        measurements.filter(col("parametro").isNotNull())
        .groupBy("parametro")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", fold_case_and_accents(col("parametro")))
    )
    most_frequent = min_by("parametro", struct(-col("n_rows"), "parametro"))
    canonical = spellings.groupBy("folded").agg(most_frequent.alias("usual"))
    matched = join_lookup(spellings, canonical, ["folded"], spread_by="parametro")
    return matched.select(*spellings.columns, "usual")


def analyte_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analyte names that differ only in case or accents and so are aggregated separately."""
    return find_canonical_spellings(read_table(spark, data_dir, "mediciones"))


def find_misdated_measurements(
    measurements: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return measurements outside their campaign's date range, allowing for swapped bounds."""
    bounds = [col(name).cast("date") for name in ("fechaini", "fechafin")]
    date_ranges = campaigns.dropna(subset=["fechaini", "fechafin"]).withColumns(
        {"first_day": least(*bounds), "last_day": greatest(*bounds)}
    )
    sample_date = col("fecha_pto").cast("date")
    clamped_date = greatest("first_day", least(sample_date, "last_day"))
    return (
        join_campaigns(measurements, date_ranges, ["first_day", "last_day", "anho"])
        .filter(~sample_date.between(col("first_day"), col("last_day")))
        .select(
            "measurement_id",
            "campaign_id",
            datediff(sample_date, clamped_date).cast("bigint").alias("days_off"),
            (year(sample_date) != col("anho")).alias("other_year"),
        )
    )


def readings_outside_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings dated outside their campaign, which reports may put in the wrong period."""
    return find_misdated_measurements(
        read_table(spark, data_dir, "mediciones"),
        read_table(spark, data_dir, "campanas"),
    )


def find_excess_dissolved(measurements: DataFrame) -> DataFrame:
    """Return samples where a metal's maximum dissolved reading exceeds its maximum total reading.

    Readings below the detection limit are excluded, since they only record the limit itself.
    """

    def is_sample_type(prefix: str) -> Column:
        return col("tipo_muestra").startswith(prefix)

    def max_result(prefix: str) -> Column:
        return F.max(when(is_sample_type(prefix), col("resultado")))

    return (
        drop_missing_values(measurements, "resultado")
        .filter(is_sample_type(DISSOLVED_METALS) | is_sample_type(TOTAL_METALS))
        .filter(~col("signo_parametro").eqNullSafe(BELOW_DETECTION_LIMIT))
        .dropna(subset=["campaign_id", "fecha_pto", "parametro"])
        .groupBy("campaign_id", "point_id", "fecha_pto", "hora_pto", *ANALYTE_AND_UNIT)
        .agg(
            max_result(DISSOLVED_METALS).alias("disuelto"),
            max_result(TOTAL_METALS).alias("total"),
        )
        .filter(col("disuelto") > col("total"))
    )


def dissolved_above_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with more dissolved than total metal, a sign of lab or data entry error."""
    return find_excess_dissolved(read_table(spark, data_dir, "mediciones"))
