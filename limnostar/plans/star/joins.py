"""Filter measurements and join them to their dimensions.

Both dimensions grow with the data, and a permanent station or long-running campaign can account
for a large share of the measurements, so every join here uses the skew-safe ``join_lookup``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnostar.operators.joins import SkewedKeys, join_lookup
from limnostar.operators.shaping import nans_to_nulls, drop_missing_values
from limnostar.schemas import CAMPAIGNS_SCHEMA, LOCATION_COLUMNS, TOTAL_METALS
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import scratch_location
from limnostar.sources.tables import Star, read_star

# The first campaign year that the reports treat as recent.
RECENT_SINCE = 2020

ANALYST_CAMPAIGN_COLUMNS = (
    "anho",
    "mes_num",
    "txorigen",
    "coordinacion",
    "matriz",
    "laboratorio_anonimizado",
)


def filter_total_metals(measurements: DataFrame) -> DataFrame:
    """Return total-metals readings that have a result, excluding the ICP-MS sample type."""
    return drop_missing_values(
        measurements.filter(col("tipo_muestra") == TOTAL_METALS), "resultado"
    )


def filter_recent_total_metals(star: Star, start_year: int = RECENT_SINCE) -> Star:
    """Filter the star schema to total-metals readings and campaigns from ``start_year`` onward."""
    campaigns = star.campaigns.filter(col("anho") >= start_year)
    return Star(star.points, campaigns, filter_total_metals(star.measurements))


def join_campaigns(
    measurements: DataFrame,
    campaigns: DataFrame,
    columns: Sequence[str],
    null_safe: bool = False,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Inner join measurements to the campaign dimension, adding the given campaign columns."""
    return join_lookup(
        measurements,
        campaigns.select("campaign_id", *columns),
        ["campaign_id"],
        spread_by="measurement_id",
        null_safe=null_safe,
        hot_keys=skewed_keys,
    )


def join_star(
    star: Star,
    point_columns: Sequence[str],
    campaign_columns: Sequence[str],
    keep_null_campaign: bool = False,
) -> DataFrame:
    """Inner join measurements to both dimensions, adding the given point and campaign columns.

    Rows with a null ``campaign_id`` are dropped by default. ``keep_null_campaign`` makes the
    campaign join null-safe, so they match the placeholder row for readings without a campaign.
    """
    skewed_keys = SkewedKeys(star.measurements, ["campaign_id"], ["point_id"])
    with_campaigns = join_campaigns(
        star.measurements,
        star.campaigns,
        campaign_columns,
        keep_null_campaign,
        skewed_keys,
    )
    with_dimensions = join_lookup(
        with_campaigns,
        star.points.select("point_id", *point_columns),
        ["point_id"],
        spread_by="measurement_id",
        hot_keys=skewed_keys,
    )
    return with_dimensions.select(
        *star.measurements.columns, *point_columns, *campaign_columns
    )


def flatten_star(star: Star) -> DataFrame:
    """Denormalize measurements with all point and campaign columns, keeping the null campaign."""
    return join_star(
        star, LOCATION_COLUMNS, CAMPAIGNS_SCHEMA.names[1:], keep_null_campaign=True
    )


def write_wide_table(star: Star, output: str) -> DataFrame:
    """Write the denormalized ``joined_measurements`` table, partitioned by campaign year."""
    denormalized = nans_to_nulls(
        join_star(star, LOCATION_COLUMNS, ANALYST_CAMPAIGN_COLUMNS)
    )
    # Range partitioning limits the files per year while still spreading a large year across tasks.
    repartitioned = denormalized.repartitionByRange("anho", "measurement_id")
    return write_table(
        repartitioned, output, "joined_measurements", partition_by=["anho"]
    )


def joined_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write readings with their location and campaign columns as a wide table for analysts."""
    return write_wide_table(
        read_star(spark, data_dir), output or scratch_location(spark)
    )
