"""Build the star schema from a single export: points, campaigns and measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnostar.operators.joins import join_lookup
from limnostar.operators.numbering import add_row_numbers
from limnostar.operators.ranking import first_per_key
from limnostar.operators.shaping import nans_to_nulls
from limnostar.plans.export.cleaning import (
    clean_columns,
    cleaned,
    filter_rows_with_result,
)
from limnostar.schemas import (
    CAMPAIGN_COLUMNS,
    CAMPAIGNS_SCHEMA,
    LOCATION_COLUMNS,
    MEASUREMENTS_SCHEMA,
    READING_COLUMNS,
    RESULT_COLUMNS,
)
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import Star, read_table

# Columns of a cleaned reading, before its location is replaced by the point_id surrogate key.
LOCATED_READING_COLUMNS = (
    "campaign_id",
    *LOCATION_COLUMNS,
    *READING_COLUMNS,
    *RESULT_COLUMNS,
)


def assign_measurement_ids(
    export: DataFrame, order: Sequence[str] = ("fila",), after: int = 0
) -> DataFrame:
    """Clean the rows with a result and assign sequential measurement ids from ``after + 1``."""
    columns = [cleaned(name).alias(name) for name in LOCATED_READING_COLUMNS]
    return add_row_numbers(
        filter_rows_with_result(export), order, "measurement_id", after, columns
    )


def distinct_locations(readings: DataFrame, order: str) -> DataFrame:
    """Deduplicate on the six location columns, treating nulls as equal, and add ``first_seen``."""
    return readings.groupBy(*LOCATION_COLUMNS).agg(F.min(order).alias("first_seen"))


def extract_export_locations(export: DataFrame) -> DataFrame:
    """Return a raw export's :func:`distinct_locations`, cleaning each raw variant only once."""
    raw_locations = distinct_locations(filter_rows_with_result(export), "fila")
    return distinct_locations(
        clean_columns(raw_locations, raw_locations.columns), "first_seen"
    )


def assign_point_ids(locations: DataFrame, after: int = 0) -> DataFrame:
    """Assign point ids to distinct locations by first appearance, starting at ``after + 1``."""
    # Materialize for accurate size statistics, so joins can decide whether to broadcast the points.
    return materialize(
        add_row_numbers(locations, ["first_seen"], "point_id", after, LOCATION_COLUMNS)
    )


def build_point_id_lookup(points: DataFrame) -> DataFrame:
    """Map each stored location to its lowest ``point_id``, treating NaN as null."""
    return (
        nans_to_nulls(points)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.min("point_id").alias("point_id"))
    )


def attach_point_ids(readings: DataFrame, points: DataFrame, row_id: str) -> DataFrame:
    """Add the ``point_id`` of each reading's location, or null if there is no match.

    The join is null-safe, since plain equality would never match a location containing a null.
    """
    lookup = build_point_id_lookup(points)
    return join_lookup(
        readings, lookup, LOCATION_COLUMNS, spread_by=row_id, how="left", null_safe=True
    )


def build_fact_table(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Build the measurements fact table from readings with assigned ids and the point dimension."""
    return attach_point_ids(readings, points, "measurement_id").select(
        *MEASUREMENTS_SCHEMA.names
    )


def select_campaign_rows(
    export: DataFrame, order: Sequence[str] = ("fila",)
) -> DataFrame:
    """Select the cleaned ``campaign_id`` and the raw campaign columns from rows with a result."""
    return filter_rows_with_result(export).select(
        cleaned("campaign_id").alias("campaign_id"), *order, *CAMPAIGN_COLUMNS
    )


def build_campaign_dimension(
    export: DataFrame, order: Sequence[str] = ("fila",)
) -> DataFrame:
    """Return one row per ``campaign_id``, including null, with attributes from its first row."""
    first_rows = first_per_key(
        select_campaign_rows(export, order), ["campaign_id"], order
    )
    return clean_columns(first_rows, CAMPAIGNS_SCHEMA.names)


def build_star(export: DataFrame, order: Sequence[str] = ("fila",)) -> Star:
    """Build the star schema from a raw export. ``order`` must be a unique sort key."""
    readings = assign_measurement_ids(export, order)
    points = assign_point_ids(distinct_locations(readings, "measurement_id"))
    return Star(
        points,
        build_campaign_dimension(export, order),
        build_fact_table(readings, points),
    )


def build_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export's location dimension, numbered from 1 by first appearance."""
    return assign_point_ids(
        extract_export_locations(read_table(spark, data_dir, "lecturas"))
    )


def build_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export's campaign dimension."""
    return build_campaign_dimension(read_table(spark, data_dir, "lecturas"))


def build_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export's fact table, with consecutive ids and foreign keys to both dimensions."""
    return build_star(read_table(spark, data_dir, "lecturas")).measurements


def lookup_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored point id for every export row; unmatched locations get null."""
    row_locations = clean_columns(
        read_table(spark, data_dir, "lecturas"), ["fila", *LOCATION_COLUMNS]
    )
    points = read_table(spark, data_dir, "puntos")
    return attach_point_ids(row_locations, points, "fila").select("fila", "point_id")
