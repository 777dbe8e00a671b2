"""A persisted per-analyte summary, updated incrementally without rereading earlier measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from limnostar.functions.numbers import nan_to_null
from limnostar.operators.fingerprint import fingerprint
from limnostar.plans.export.cleaning import clean_readings
from limnostar.schemas import ANALYTE_AND_TYPE, schema_of
from limnostar.sources.incremental import SnapshotTable
from limnostar.sources.scratch import scratch_location
from limnostar.sources.tables import read_table

# Means are not additive, so the table stores the count and the sum of the values instead.
_TOTALS_SCHEMA = schema_of(
    *ANALYTE_AND_TYPE,
    n_registros="long",
    n_values="long",
    value_sum="double",
    maximo="double",
    minimo="double",
    n_new="long",
)


class RunningSummary:
    """Maintains the ``running_summary`` table in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = SnapshotTable(spark, folder, "running_summary", _TOTALS_SCHEMA)

    def initialize(self, measurements: DataFrame) -> None:
        """Create the summary from the stored measurements, unless it already exists."""
        self._table.initialize(
            _merge_totals(_to_partial_totals(measurements, is_new=False))
        )

    def add_export(self, export: DataFrame, load_id: str | None = None) -> None:
        """Merge a raw export idempotently. ``load_id`` defaults to the export's fingerprint."""
        readings = clean_readings(export, [*ANALYTE_AND_TYPE, "resultado"])
        existing = self._table.read().withColumn("n_new", lit(0))
        totals = _merge_totals(
            existing.unionByName(_to_partial_totals(readings, is_new=True))
        )
        self._table.replace(load_id or fingerprint(export), totals)

    def read(self) -> DataFrame:
        """Return the current summary; ``n_new`` counts the rows added by the latest export."""
        mean = try_divide("value_sum", "n_values").alias("promedio")
        return self._table.read().select(
            *ANALYTE_AND_TYPE, "n_registros", mean, "maximo", "minimo", "n_new"
        )


def _to_partial_totals(readings: DataFrame, is_new: bool) -> DataFrame:
    """Convert each reading to a single-row partial aggregate."""
    value = nan_to_null(col("resultado"))
    return readings.select(
        *ANALYTE_AND_TYPE,
        lit(1).alias("n_registros"),
        value.isNotNull().cast("int").alias("n_values"),
        *(value.alias(name) for name in ("value_sum", "maximo", "minimo")),
        lit(int(is_new)).alias("n_new"),
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ANALYTE_AND_TYPE).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_registros", "n_values", "value_sum", "n_new")
        ),
        F.max("maximo").alias("maximo"),
        F.min("minimo").alias("minimo"),
    )


def refresh_parameter_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the summary of ``mediciones`` under ``output`` and merge the export into it."""
    summary = RunningSummary(spark, output or scratch_location(spark))
    summary.initialize(read_table(spark, data_dir, "mediciones"))
    summary.add_export(read_table(spark, data_dir, "lecturas"))
    return summary.read()
