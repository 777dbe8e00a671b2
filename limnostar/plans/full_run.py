"""Resumable end-to-end pipeline: CSV ingestion, star schema, two reports and model comparison."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from limnostar.ml.comparison import DEFAULT_RUN_TAG, compare_classifiers
from limnostar.ml.dataset import modelling_rows, split_rows
from limnostar.ml.training import DEFAULT_SETTINGS, ModelSettings
from limnostar.operators.shaping import create_literal_df
from limnostar.plans.audits.profile import count_rows
from limnostar.plans.reports.high_readings import highest_readings
from limnostar.plans.reports.summaries import summarize_results
from limnostar.plans.star.etl import csv_to_star
from limnostar.schemas import schema_of
from limnostar.sources.json_star import JSON_TABLES, has_json_star, load_json_star
from limnostar.sources.outputs import write_table
from limnostar.sources.tables import has_table, read_table

logger = logging.getLogger(__name__)

_RUN_SCHEMA = schema_of(csv_location="string", run_tag="string", settings="string")


def run_pipeline(
    spark: SparkSession,
    csv_location: str,
    output: str,
    run_tag: str = DEFAULT_RUN_TAG,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the star schema and four result tables to ``output`` and return their row counts.

    An output only becomes visible once it is complete, so a restarted run skips the stages whose
    output exists and reruns the rest. Downstream stages read the persisted star schema.

    Raises:
        ValueError: If ``output`` belongs to a run with different arguments.
    """
    _claim_output_folder(spark, output, (csv_location, run_tag, repr(settings)))
    if not has_json_star(spark, output):
        csv_to_star(spark, csv_location, output)
    star = load_json_star(spark, base=output).star

    def run_model_comparison() -> DataFrame:
        split_data = split_rows(read_table(spark, output, "modelling_table"))
        return compare_classifiers(split_data, run_tag, settings)

    stages: dict[str, Callable[[], DataFrame]] = {
        "parameter_summary": lambda: summarize_results(star.measurements),
        "top_readings": lambda: highest_readings(star),
        "modelling_table": lambda: modelling_rows(star),
        "compare_models": run_model_comparison,
    }
    outputs = dict(zip(JSON_TABLES, star))
    for name, run_stage in stages.items():
        if has_table(spark, output, name):
            logger.info("%s is already stored", name)
        else:
            write_table(run_stage(), output, name)
        outputs[name] = read_table(spark, output, name)
    return count_rows(outputs).toDF("output_name", "n_rows")


def _claim_output_folder(
    spark: SparkSession, output: str, arguments: tuple[str, ...]
) -> None:
    """Record or validate the run's arguments, so a different run cannot resume from its outputs."""
    if not has_table(spark, output, "run"):
        write_table(create_literal_df(spark, [arguments], _RUN_SCHEMA), output, "run")
    elif (stored_args := read_table(spark, output, "run").first()) != arguments:
        raise ValueError(
            f"{output} belongs to another run, {stored_args.asDict()}; use a new folder"
        )
