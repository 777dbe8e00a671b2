"""Streaming alerts for total-metals readings at or above their analyte's threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnostar.operators.joins import join_lookup
from limnostar.plans.export.cleaning import clean_total_metals
from limnostar.plans.reports.high_readings import compute_analyte_thresholds
from limnostar.schemas import ANALYTE_AND_UNIT, schema_of
from limnostar.sources.incremental import AppendTable
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import scratch_location
from limnostar.sources.tables import has_table, read_table
from limnostar.streaming.job import StreamingJob, stream_table

_ALERT_READING_COLUMNS = (
    "fila",
    "cuc",
    "punto_muestreo",
    *ANALYTE_AND_UNIT,
    "resultado",
)
_THRESHOLDS_TABLE = "alert_thresholds"


class AlertsJob(StreamingJob):
    """Appends export rows at or above the ``q75`` of their analyte and unit to ``alerts``."""

    name = "alerts"

    def __init__(
        self, spark: SparkSession, output: str, thresholds_df: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self._thresholds = thresholds_df
        self.alerts = AppendTable(
            spark, output, self.name, schema_of(*_ALERT_READING_COLUMNS, q75="double")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_total_metals(stream_df, _ALERT_READING_COLUMNS)

    def store(self, batch_df: DataFrame, load: str) -> None:
        joined_df = join_lookup(
            batch_df, self._thresholds, ANALYTE_AND_UNIT, spread_by="fila"
        )
        self.alerts.append(load, joined_df.filter(col("resultado") >= col("q75")))

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_high_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming reading at or above its metal's historical 75th percentile.

    Thresholds are saved under ``output`` on the first run, so restarts use the same values.
    """
    output = output or scratch_location(spark)
    if not has_table(spark, output, _THRESHOLDS_TABLE):
        history_df = read_table(spark, data_dir, "mediciones")
        write_table(compute_analyte_thresholds(history_df), output, _THRESHOLDS_TABLE)
    job = AlertsJob(spark, output, read_table(spark, output, _THRESHOLDS_TABLE))
    return job.catch_up(stream_table(spark, data_dir, "lecturas"))
