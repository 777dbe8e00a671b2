"""Audits of the point dimension, where any change to a location creates a new point."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from limnostar.functions.numbers import is_present
from limnostar.operators.joins import join_lookup
from limnostar.operators.proximity import cluster_nearby
from limnostar.operators.shaping import nans_to_nulls
from limnostar.schemas import COORDINATE_COLUMNS
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_table

SITE_RADIUS_METRES = 50.0
# Valid coordinate ranges within a UTM zone, in metres.
NORTHING_RANGE = (0, 10_000_000)
EASTING_RANGE = (100_000, 900_000)


def find_suspect_coordinates(points: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return points with invalid coordinates, each with its ``problem`` and measurement count."""

    def is_in_bounds(northing: Column, easting: Column) -> Column:
        return northing.between(*NORTHING_RANGE) & easting.between(*EASTING_RANGE)

    north, east = map(col, COORDINATE_COLUMNS)
    problem = (
        when(north.isNull() | east.isNull(), "missing")
        .when((north == 0) | (east == 0), "zero")
        .when(is_in_bounds(north, east), None)
        .when(is_in_bounds(east, north), "swapped")
        .otherwise("off_map")
    )
    checked = nans_to_nulls(points).select(
        "point_id", north, east, problem.alias("problem")
    )
    return _with_measurement_counts(checked.dropna(subset="problem"), measurements)


def suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, zero, swapped or out-of-range coordinates and count the affected readings."""
    return find_suspect_coordinates(
        read_table(spark, data_dir, "puntos"), read_table(spark, data_dir, "mediciones")
    )


def _with_measurement_counts(points: DataFrame, measurements: DataFrame) -> DataFrame:
    counts = measurements.groupBy("point_id").agg(count("*").alias("n_measurements"))
    return points.join(counts, "point_id", "left").fillna(0, "n_measurements")


def find_point_name_conflicts(points: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return names shared by multiple points, with coordinate spans and measurement counts."""

    def compute_span(coordinate_col: str) -> Column:
        return F.max(coordinate_col) - F.min(coordinate_col)

    return (
        _with_measurement_counts(nans_to_nulls(points), measurements)
        .filter(col("punto_muestreo").isNotNull())
        .groupBy("punto_muestreo")
        .agg(
            count("*").alias("n_points"),
            F.min("point_id").alias("first_point_id"),
            count_distinct("tipo_punto").alias("n_types"),
            compute_span("coord_norte").alias("span_norte"),
            compute_span("coord_este").alias("span_este"),
            F.sum("n_measurements").alias("n_measurements"),
        )
        .filter(col("n_points") > 1)
    )


def point_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple stored points and report how far apart those points are."""
    return find_point_name_conflicts(
        read_table(spark, data_dir, "puntos"), read_table(spark, data_dir, "mediciones")
    )


def group_sites(points: DataFrame, radius: float = SITE_RADIUS_METRES) -> DataFrame:
    """Return each point's ``site_id`` (the site's lowest point id) and the site's point count.

    A site is a cluster of points with the same name and zone, connected by links of at most
    ``radius`` metres. A point with a missing name or coordinate forms its own site.
    """
    can_cluster = (
        col("punto_muestreo").isNotNull()
        & is_present(col("coord_norte"))
        & is_present(col("coord_este"))
    )
    keys = ["punto_muestreo", "txzona"]
    clustered = cluster_nearby(
        points.filter(can_cluster), "point_id", keys, COORDINATE_COLUMNS, radius
    )
    singletons = points.filter(~can_cluster).select(
        "point_id", col("point_id").alias("cluster")
    )
    clusters = materialize(clustered.unionByName(singletons))
    sites = clusters.groupBy("cluster").agg(
        F.min("point_id").alias("site_id"), count("*").alias("n_points")
    )
    return join_lookup(clusters, sites, ["cluster"], spread_by="point_id").drop(
        "cluster"
    )


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored points that are one site, registered again at slightly other coordinates."""
    return group_sites(read_table(spark, data_dir, "puntos"))
