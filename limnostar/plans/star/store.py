"""Incrementally load exports into a stored star schema without a full rebuild."""

import logging

from pyspark.sql import DataFrame, SparkSession

from limnostar.operators.fingerprint import fingerprint
from limnostar.operators.joins import join_null_safe, join_lookup
from limnostar.operators.shaping import nans_to_nulls
from limnostar.plans.star.build import (
    build_campaign_dimension,
    distinct_locations,
    extract_export_locations,
    build_fact_table,
    build_point_id_lookup,
    assign_point_ids,
    assign_measurement_ids,
)
from limnostar.schemas import (
    CAMPAIGNS_SCHEMA,
    LOCATION_COLUMNS,
    MEASUREMENTS_SCHEMA,
    POINTS_SCHEMA,
)
from limnostar.sources.incremental import AppendTable
from limnostar.sources.scratch import materialize, scratch_location, scratch_scope
from limnostar.sources.tables import Star, read_star, read_table

logger = logging.getLogger(__name__)


class StarStore:
    """Append-only storage for the ``puntos``, ``campanas`` and ``mediciones`` tables in a folder.

    Loads only add files, so existing rows and IDs never change, and any report can use the folder
    as its data folder. Steps already committed under a load ID are skipped on rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.points = AppendTable(spark, folder, "puntos", POINTS_SCHEMA)
        self.campaigns = AppendTable(spark, folder, "campanas", CAMPAIGNS_SCHEMA)
        self.measurements = AppendTable(
            spark, folder, "mediciones", MEASUREMENTS_SCHEMA
        )

    def read(self) -> Star:
        """Return the current contents of the three tables."""
        return Star(self.points.read(), self.campaigns.read(), self.measurements.read())

    def initialize(self, star: Star) -> None:
        """Seed the tables from an existing star schema, converting NaN to null."""
        for table, df in zip((self.points, self.campaigns, self.measurements), star):
            table.initialize(nans_to_nulls(df))

    def add_points(self, load_id: str, locations: DataFrame) -> DataFrame:
        """Insert a point for each new distinct location and return the points for ``locations``.

        The stored dimension is scanned once, and downstream steps get only the points they need.
        """
        locations = materialize(locations)
        matched_points = join_lookup(
            nans_to_nulls(self.points.read()),
            locations,
            LOCATION_COLUMNS,
            spread_by="point_id",
            how="left_semi",
            null_safe=True,
        )
        existing_points = materialize(build_point_id_lookup(matched_points))
        if self.points.has_load(load_id):
            return existing_points
        new_locations = join_null_safe(
            locations, existing_points, LOCATION_COLUMNS, "left_anti"
        )
        new_points = assign_point_ids(
            new_locations, after=self.points.last_id("point_id")
        )
        self.points.append(load_id, new_points)
        return existing_points.unionByName(new_points)

    def add_campaigns(self, load_id: str, campaigns: DataFrame) -> None:
        """Insert campaigns with new IDs, keeping the existing row on conflict."""
        new_campaigns = join_null_safe(
            campaigns, self.campaigns.read(), ["campaign_id"], "left_anti"
        )
        self.campaigns.append(load_id, new_campaigns)

    def load_export(self, export: DataFrame, load_id: str | None = None) -> str:
        """Idempotently load a raw export into all three tables and return the load ID.

        The ID defaults to a fingerprint of the export's content. Measurements are written last,
        so they never reference a missing point and their commit marks the load as complete.
        Calling this again after an interruption resumes the remaining steps.
        """
        load_id = load_id or fingerprint(export)
        if self.measurements.has_load(load_id):
            logger.info("export %s is already loaded", load_id)
            return load_id
        with scratch_scope(export.sparkSession):
            readings = assign_measurement_ids(
                export, after=self.measurements.last_id("measurement_id")
            )
            points = self.add_points(
                load_id, distinct_locations(readings, "measurement_id")
            )
            self.add_campaigns(load_id, build_campaign_dimension(export))
            self.measurements.append(load_id, build_fact_table(readings, points))
        return load_id


def merge_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the export's new locations to a copy of ``puntos`` under ``output``."""
    store = StarStore(spark, output or scratch_location(spark))
    store.points.initialize(nans_to_nulls(read_table(spark, data_dir, "puntos")))
    export = read_table(spark, data_dir, "lecturas")
    load_id = fingerprint(export)
    store.add_points(load_id, extract_export_locations(export))
    return store.points.read_marking(load_id)


def merge_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the export's new campaigns to a copy of ``campanas`` under ``output``."""
    store = StarStore(spark, output or scratch_location(spark))
    store.campaigns.initialize(read_table(spark, data_dir, "campanas"))
    export = read_table(spark, data_dir, "lecturas")
    load_id = fingerprint(export)
    store.add_campaigns(load_id, build_campaign_dimension(export))
    return store.campaigns.read_marking(load_id)


def append_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into a copy of the star schema under ``output``; return all measurements."""
    store = StarStore(spark, output or scratch_location(spark))
    store.initialize(read_star(spark, data_dir))
    load_id = store.load_export(read_table(spark, data_dir, "lecturas"))
    return store.measurements.read_marking(load_id)
