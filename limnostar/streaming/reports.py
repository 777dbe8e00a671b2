"""Streaming reports that are updated incrementally as measurements arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, to_json, unhex

from limnostar.operators.joins import join_null_safe
from limnostar.operators.shaping import nans_to_nulls, union_all
from limnostar.plans.reports.high_readings import (
    TOP_READINGS_SCHEMA,
    TOP_SIZE,
    highest_readings,
    get_top_readings,
)
from limnostar.plans.reports.summaries import SUMMARY_MEASURES, result_statistics
from limnostar.plans.star.joins import filter_total_metals
from limnostar.schemas import ANALYTE_AND_TYPE, MEASUREMENT_CONTENT_COLUMNS, schema_of
from limnostar.sources.incremental import SnapshotTable, UpsertTable
from limnostar.sources.scratch import scratch_location
from limnostar.sources.tables import Star, read_table, table_location
from limnostar.streaming.job import StreamingJob, stream_table
from limnostar.streaming.seen import DailyDedupIndex

_SUMMARY_SCHEMA = schema_of(
    *ANALYTE_AND_TYPE, n_registros="long", **dict.fromkeys(SUMMARY_MEASURES, "double")
)
_DAILY_COUNTS_KEY = ("dia", "tipo_muestra")
_DIGEST_BYTES = 16
_DAILY_COUNTS_SCHEMA = schema_of(
    dia="date", tipo_muestra="string", n_received="long", n_distinct="long"
)


class SummaryJob(StreamingJob):
    """Maintains ``streamed_summary``. Streaming state is one fixed-size sketch per analyte."""

    name = "streamed_summary"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summary = UpsertTable(
            spark, output, self.name, _SUMMARY_SCHEMA, ANALYTE_AND_TYPE
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return result_statistics(stream_df)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        self.summary.upsert(load_id, batch_df)

    def read(self) -> DataFrame:
        return self.summary.read()


class TopReadingsJob(StreamingJob):
    """Maintains ``streamed_top_readings``, using the stored top-N snapshot as its only state."""

    name = "streamed_top_readings"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        points_df: DataFrame,
        campaigns_df: DataFrame,
    ) -> None:
        super().__init__(spark, output)
        self._points = points_df
        self._campaigns = campaigns_df
        self.top = SnapshotTable(spark, output, self.name, TOP_READINGS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_total_metals(stream_df).select(
            "measurement_id", "campaign_id", "point_id", *ANALYTE_AND_TYPE, "resultado"
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        current_top_df = self.top.read()
        top_count, min_result = current_top_df.agg(
            count("*"), F.min("resultado")
        ).first()
        if top_count == TOP_SIZE:
            batch_df = batch_df.filter(col("resultado") >= min_result)
        candidates_df = highest_readings(Star(self._points, self._campaigns, batch_df))
        self.top.replace(
            load_id, get_top_readings(current_top_df.unionByName(candidates_df))
        )

    def read(self) -> DataFrame:
        return get_top_readings(self.top.read())


class DailyCountsJob(StreamingJob):
    """Upserts total and distinct row counts per day into ``daily_readings``.

    There is no watermark because results and their duplicates can arrive years late and must not
    be dropped. Deduplication uses the ``seen_readings`` table instead of streaming state. It
    stores a digest of every distinct reading, and each batch reads only the days it contains.
    """

    name = "daily_readings"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.counts = UpsertTable(
            spark, output, self.name, _DAILY_COUNTS_SCHEMA, _DAILY_COUNTS_KEY
        )
        self.seen = DailyDedupIndex(spark, table_location(output, "seen_readings"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Normalize before hashing: JSON drops timestamp microseconds and distinguishes -0.0 from 0.0.
        normalized_df = nans_to_nulls(stream_df).withColumns(
            {
                "dia": col("fecha_pto").cast("date"),
                "fecha_pto": col("fecha_pto").cast("string"),
                "resultado": col("resultado") + 0.0,
            }
        )
        digest = unhex(sha2(to_json(struct(*MEASUREMENT_CONTENT_COLUMNS)), 256))
        return normalized_df.select(
            *_DAILY_COUNTS_KEY, digest.substr(1, _DIGEST_BYTES).alias("digest")
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        new_df = self.seen.add(load_id, batch_df.distinct())
        batch_counts_df = batch_df.groupBy(*_DAILY_COUNTS_KEY).agg(
            count("*").alias("n_received")
        )
        existing_df = join_null_safe(
            self.counts.read(), batch_counts_df, _DAILY_COUNTS_KEY, "left_semi"
        )
        increments = [
            batch_counts_df.withColumn("n_distinct", lit(0)),
            new_df.select(
                *_DAILY_COUNTS_KEY,
                lit(0).alias("n_received"),
                lit(1).alias("n_distinct")
            ),
        ]
        totals = [F.sum(name).alias(name) for name in ("n_received", "n_distinct")]
        self.counts.upsert(
            load_id,
            union_all([existing_df, *increments])
            .groupBy(*_DAILY_COUNTS_KEY)
            .agg(*totals),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_parameter_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the per-analyte summary from the measurement stream."""
    job = SummaryJob(spark, output or scratch_location(spark))
    return job.catch_up(stream_table(spark, data_dir, "mediciones"))


def stream_top_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the 50 highest total-metals readings since 2020."""
    points_df, campaigns_df = (
        read_table(spark, data_dir, name) for name in ("puntos", "campanas")
    )
    job = TopReadingsJob(
        spark, output or scratch_location(spark), points_df, campaigns_df
    )
    return job.catch_up(stream_table(spark, data_dir, "mediciones"))


def stream_daily_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count total and distinct readings per sampling day and sample type."""
    job = DailyCountsJob(spark, output or scratch_location(spark))
    return job.catch_up(stream_table(spark, data_dir, "mediciones"))
