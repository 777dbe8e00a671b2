"""ETL pipeline from CSV deliveries to a star schema stored as JSON Lines."""

import logging

from pyspark.sql import SparkSession

from limnostar.plans.star.build import build_star
from limnostar.session import run_concurrently
from limnostar.sources.csv_deliveries import CsvDeliveries
from limnostar.sources.json_star import read_json_star, write_json_star
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import scratch_scope
from limnostar.sources.tables import Star

logger = logging.getLogger(__name__)


def csv_to_star(spark: SparkSession, csv_location: str, output: str) -> Star:
    """Build the star schema from CSV deliveries, write it under ``output`` and read it back.

    Rows are numbered by file name, then by position in the file, so IDs are deterministic across
    runs. Files without a campaign or location column, and files that Spark treats as hidden, are
    listed in the ``refused_files`` table. Malformed records are written to ``rejected_records``.
    """

    def write_star() -> None:
        export = deliveries.rows(skip_refused=True)
        write_json_star(build_star(export, order=["archivo", "registro_id"]), output)

    def report_rejected_inputs() -> None:
        deliveries.store_rejected_records(output)
        n_refused = write_table(
            deliveries.refused_files(), output, "refused_files"
        ).count()
        if n_refused:
            logger.warning("refused %d files; see %s", n_refused, output)

    with scratch_scope(spark):
        deliveries = CsvDeliveries(spark, csv_location)
        run_concurrently(spark, [write_star, report_rejected_inputs])
    return read_json_star(spark, output)
