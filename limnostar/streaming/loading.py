"""Streaming jobs that clean incoming export rows and load them into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from limnostar.operators.joins import join_lookup
from limnostar.plans.export.cleaning import (
    clean_columns,
    clean_readings,
    cleaned,
    has_result,
)
from limnostar.plans.star.build import (
    LOCATED_READING_COLUMNS,
    attach_point_ids,
    select_campaign_rows,
    distinct_locations,
)
from limnostar.plans.star.store import StarStore
from limnostar.schemas import (
    CAMPAIGN_COLUMNS,
    CAMPAIGNS_SCHEMA,
    EXPORT_SCHEMA,
    LOCATION_COLUMNS,
    MEASUREMENT_CONTENT_COLUMNS,
    PERIOD_COLUMNS,
    READING_COLUMNS,
    RESULT_COLUMNS,
    schema_of,
)
from limnostar.sources.incremental import AppendTable, UpsertTable
from limnostar.sources.scratch import scratch_location
from limnostar.streaming.job import ROCKSDB_STATE_STORE_CONF, StreamingJob, stream_table

_TYPED_READINGS_SCHEMA = schema_of(
    "fila", "cuc", *PERIOD_COLUMNS, *LOCATION_COLUMNS, *READING_COLUMNS, *RESULT_COLUMNS
)
_STREAMED_FACTS_SCHEMA = schema_of("fila", *MEASUREMENT_CONTENT_COLUMNS)
_STREAMED_CAMPAIGNS_SCHEMA = schema_of(
    *CAMPAIGNS_SCHEMA.names, first_fila="long", n_rows="long"
)


class TypedReadingsJob(StreamingJob):
    """Appends cleaned rows that have a result to ``typed_readings``.

    Rows without a result are quarantined unchanged in ``rows_without_value``.
    """

    name = "typed_readings"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.readings = AppendTable(spark, output, self.name, _TYPED_READINGS_SCHEMA)
        self.set_aside = AppendTable(spark, output, "rows_without_value", EXPORT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        raw_row = when(~has_result(), struct(*EXPORT_SCHEMA.names)).alias("raw")
        typed_cols = [
            cleaned(name).alias(name) for name in _TYPED_READINGS_SCHEMA.names
        ]
        return stream_df.select(*typed_cols, raw_row)

    def store(self, batch_df: DataFrame, load: str) -> None:
        self.set_aside.append(
            load, batch_df.filter(col("resultado").isNull()).select("raw.*")
        )
        self.readings.append(load, batch_df.filter(col("resultado").isNotNull()))

    def read(self) -> DataFrame:
        return self.readings.read()


class StarLoadJob(StreamingJob):
    """Appends facts to ``streamed_facts``, after adding their new locations to ``puntos``."""

    name = "streamed_facts"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.star = StarStore(spark, output)
        self.facts = AppendTable(spark, output, self.name, _STREAMED_FACTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_readings(stream_df, ["fila", *LOCATED_READING_COLUMNS])

    def store(self, batch_df: DataFrame, load: str) -> None:
        points_df = self.star.add_points(load, distinct_locations(batch_df, "fila"))
        self.facts.append(load, attach_point_ids(batch_df, points_df, "fila"))

    def read(self) -> DataFrame:
        joined_df = join_lookup(
            self.facts.read(), self.star.points.read(), ["point_id"], spread_by="fila"
        )
        return joined_df.select(*_STREAMED_FACTS_SCHEMA.names, *LOCATION_COLUMNS)


class CampaignsJob(StreamingJob):
    """Upserts one row per campaign into ``streamed_campaigns``.

    The row with the lowest ``fila`` is kept, regardless of arrival order.
    """

    name = "streamed_campaigns"
    output_mode = "update"
    state_settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.campaigns = UpsertTable(
            spark, output, self.name, _STREAMED_CAMPAIGNS_SCHEMA, ["campaign_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            select_campaign_rows(stream_df)
            .groupBy("campaign_id")
            .agg(
                min_by(struct(*CAMPAIGN_COLUMNS), "fila").alias("first_row"),
                F.min("fila").alias("first_fila"),
                count("*").alias("n_rows"),
            )
        )

    def store(self, batch_df: DataFrame, load: str) -> None:
        first_rows_df = batch_df.select("first_row.*", "first_fila", "n_rows")
        self.campaigns.upsert(
            load, clean_columns(first_rows_df, _STREAMED_CAMPAIGNS_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self.campaigns.read()


def stream_clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming export rows and append those with a result to a typed table."""
    job = TypedReadingsJob(spark, output or scratch_location(spark))
    return job.catch_up(stream_table(spark, data_dir, "lecturas"))


def stream_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load incoming export rows as facts, assigning each new location a stable surrogate key."""
    job = StarLoadJob(spark, output or scratch_location(spark))
    return job.catch_up(stream_table(spark, data_dir, "lecturas"))


def stream_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the campaign dimension from export rows that may arrive out of order."""
    job = CampaignsJob(spark, output or scratch_location(spark))
    return job.catch_up(stream_table(spark, data_dir, "lecturas"))
