"""Command-line interface: ``python -m limnostar --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from limnostar.catalog import find_jobs, get_job_options
from limnostar.ml.comparison import (
    DEFAULT_RUN_TAG,
    compare_models,
    duration_view,
    quality_view,
    record_comparison,
    run_history,
)
from limnostar.ml.training import DEFAULT_SETTINGS, ModelSettings
from limnostar.plans.audits.profile import count_rows, row_counts
from limnostar.plans.full_run import run_pipeline
from limnostar.plans.reports.ad_hoc import sql_over_views
from limnostar.plans.star.etl import csv_to_star
from limnostar.plans.star.store import StarStore
from limnostar.session import create_session
from limnostar.sources.csv_deliveries import build_header_report, read_export
from limnostar.sources.csv_records import read_records
from limnostar.sources.json_lines import infer_fields
from limnostar.sources.json_star import JSON_TABLES, load_json_star
from limnostar.sources.outputs import write_table
from limnostar.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or save the full result as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("limnostar").setLevel(logging.INFO)
    result = args.command(create_session(args.master), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform CSV deliveries into the star schema and write it as JSON Lines."""
    return count_rows(dict(zip(JSON_TABLES, csv_to_star(spark, args.csv, args.output))))


def _run_full_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the star schema, both reports and the model comparison from CSV deliveries."""
    return run_pipeline(
        spark, args.csv, args.output, args.run_tag, _build_model_settings(args)
    )


def _show_header_mapping(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show how CSV headers map to columns, listing ignored headers first."""
    report = build_header_report(read_records(spark, args.csv).headers)
    return report.orderBy(report.is_known & ~report.is_repeat, "archivo", "posicion")


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import CSV deliveries as a data directory's raw export table, lecturas."""
    export = read_export(spark, args.csv, args.data_dir)
    return count_rows({"lecturas": write_table(export, args.data_dir, "lecturas")})


def _import_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize a data directory's star schema from JSON Lines tables."""
    store = StarStore(spark, args.data_dir)
    if store.measurements.is_started():
        raise SystemExit(f"{args.data_dir} already holds a star")
    load_result = load_json_star(spark, args.base, args.data_dir)
    store.initialize(load_result.star)
    return load_result.counts


def _infer_json_schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the fields and inferred types of JSON Lines tables."""
    return infer_fields(spark, args.base).orderBy("archivo", "campo")


def _append_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Idempotently load a data directory's raw export into its star schema."""
    StarStore(spark, args.data_dir).load_export(
        read_table(spark, args.data_dir, "lecturas")
    )
    return row_counts(spark, args.data_dir)


def _compare_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and compare both classifiers."""
    comparison = compare_models(
        spark, args.data_dir, args.run_tag, _build_model_settings(args)
    )
    return record_comparison(comparison, args.history) if args.history else comparison


def _report_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the quality metrics or durations of recorded model comparisons."""
    view = duration_view if args.durations else quality_view
    return view(run_history(spark, args.history).read())


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the puntos, campanas and mediciones views."""
    return sql_over_views(spark, args.data_dir, args.text)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named job on a data directory."""
    options = {name: getattr(args, name) for name in get_job_options(args.job)}
    return args.job(spark, args.data_dir, **options)


def _build_model_settings(args: argparse.Namespace) -> ModelSettings:
    return ModelSettings(
        max_iterations=args.iterations,
        n_trees=args.trees,
        max_depth=args.depth,
        max_training_rows=args.max_training_rows,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="limnostar")
    parser.add_argument("--master", help="Spark master; by default, spark-submit's")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("etl", _run_etl, "csv", "output")
    _add_model_options(add_command("full-run", _run_full_pipeline, "csv", "output"))
    add_command("headers", _show_header_mapping, "csv")
    add_command("import-csv", _import_csv, "csv", "data_dir")
    add_command("import-json", _import_json, "base", "data_dir")
    add_command("infer-json", _infer_json_schema, "base")
    add_command("append", _append_export, "data_dir")
    compare = add_command("compare", _compare_models, "data_dir")
    compare.add_argument(
        "--history", help="a folder in which to keep the figures of all runs"
    )
    _add_model_options(compare)
    add_command("runs", _report_runs, "history").add_argument(
        "--durations", action="store_true"
    )
    add_command("sql", _run_sql, "data_dir", "text")
    _add_job_subparsers(add_command("run", _run_job))
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--run-tag", default=DEFAULT_RUN_TAG)
    parser.add_argument("--trees", type=int, default=DEFAULT_SETTINGS.n_trees)
    parser.add_argument("--depth", type=int, default=DEFAULT_SETTINGS.max_depth)
    parser.add_argument(
        "--iterations", type=int, default=DEFAULT_SETTINGS.max_iterations
    )
    parser.add_argument(
        "--max-training-rows", type=int, help="fit on a sample of at most so many"
    )


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        for option, default in get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            if default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = int if isinstance(default, int) else str
                subparser.add_argument(flag, type=arg_type, default=default)
