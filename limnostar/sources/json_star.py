"""Read and write the star schema as three JSON Lines tables under a base path."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get_json_object,
    lit,
    struct,
    to_json,
)

from limnostar.operators.shaping import union_all
from limnostar.schemas import CAMPAIGNS_SCHEMA, MEASUREMENTS_SCHEMA, POINTS_SCHEMA
from limnostar.session import run_concurrently
from limnostar.sources.filesystem import exists
from limnostar.sources.json_lines import (
    REJECTED_LINE,
    infer_fields,
    load_inferred_lines,
    read_json_lines,
    write_json_lines,
)
from limnostar.sources.outputs import publishing, write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import Star, read_star
from limnostar.sources.text_files import read_lines

logger = logging.getLogger(__name__)

# The stored name and schema of each table, in ``Star`` field order.
JSON_TABLES = {
    "dim_puntos": POINTS_SCHEMA,
    "dim_campanas": CAMPAIGNS_SCHEMA,
    "fact_mediciones": MEASUREMENTS_SCHEMA,
}


class LoadedStar(NamedTuple):
    """The valid rows of a loaded star schema, with ``n_rows`` and ``n_rejected`` per ``tabla``."""

    star: Star
    counts: DataFrame


def json_location(base: str, table: str) -> str:
    """Return a table's path under ``base``, either a single file or a folder of part files."""
    return f"{base}/{table}.json"


def has_json_star(spark: SparkSession, base: str) -> bool:
    """Return whether all three tables exist under ``base``."""
    return all(exists(spark, json_location(base, table)) for table in JSON_TABLES)


def write_json_star(star: Star, base: str) -> None:
    """Write the three tables, replacing existing ones only after all writes succeed."""
    spark = star.points.sparkSession
    with publishing(spark, base) as staging_dir:
        locations = [json_location(staging_dir, table) for table in JSON_TABLES]
        run_concurrently(
            spark, (partial(write_json_lines, *args) for args in zip(star, locations))
        )


def read_json_star(spark: SparkSession, base: str) -> Star:
    """Read the tables written by :func:`write_json_star`, failing on any malformed line."""
    return Star(
        *(
            spark.read.json(json_location(base, table), schema, mode="FAILFAST")
            for table, schema in JSON_TABLES.items()
        )
    )


def load_json_star(
    spark: SparkSession, base: str, output: str | None = None
) -> LoadedStar:
    """Load and validate a JSON star schema from any source.

    The tables are registered as the views ``puntos``, ``campanas`` and ``mediciones``, and are
    materialised so the JSON is parsed only once. Lines that do not match their table's schema
    are quarantined in the ``rejected_lines`` table under ``output``.
    """
    tables = run_concurrently(
        spark, (partial(_parse_json_table, spark, base, table) for table in JSON_TABLES)
    )
    parsed_tables = dict(zip(JSON_TABLES, tables))
    _write_rejected_lines(parsed_tables, output or scratch_location(spark))
    star = Star(*map(_filter_accepted_lines, parsed_tables.values()))
    star.register_views()
    counts_df = union_all(
        lines.agg(
            lit(table).alias("tabla"),
            count_if(col(REJECTED_LINE).isNull()).alias("n_rows"),
            count(REJECTED_LINE).alias("n_rejected"),
        )
        for table, lines in parsed_tables.items()
    )
    return LoadedStar(star, counts_df)


def load_inferred_json_star(spark: SparkSession, base: str) -> Star:
    """Load the star tables with inferred schemas, keeping every field found in the files.

    The tables are registered as the views ``puntos``, ``campanas`` and ``mediciones``, with
    columns in alphabetical order and dates as strings. Row counts are logged and malformed lines
    are skipped.
    """
    tables_glob = json_location(base, f"{{{','.join(JSON_TABLES)}}}")
    fields = sorted(infer_fields(spark, tables_glob).collect())
    tables = []
    for table in JSON_TABLES:
        field_types = {
            field.campo: field.tipo
            for field in fields
            if field.archivo == f"{table}.json"
        }
        tables.append(
            load_inferred_lines(spark, json_location(base, table), field_types)
        )
        logger.info("%s has %d rows", table, tables[-1].count())
    star = Star(*tables)
    star.register_views()
    return star


def as_json_rows(star: Star) -> DataFrame:
    """Serialise each row to ``tabla``, ``row_key`` and a JSON ``linea`` with explicit nulls."""
    json_line = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("texto")
    return _label_lines([df.select(json_line) for df in star])


def convert_measurements(
    spark: SparkSession, base: str, output: str | None = None
) -> DataFrame:
    """Convert the JSON Lines measurements to the typed Parquet table ``mediciones`` and return it.

    This saves downstream jobs from reparsing the JSON. Invalid lines go to ``rejected_lines``
    in the same folder.
    """
    output = output or scratch_location(spark)
    lines = _parse_json_table(spark, base, "fact_mediciones")
    _write_rejected_lines({"fact_mediciones": lines}, output)
    return write_table(_filter_accepted_lines(lines), output, "mediciones")


def export_star_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the star schema to ``output`` as JSON Lines; return each line with table and key."""
    base = output or scratch_location(spark)
    write_json_star(read_star(spark, data_dir), base)
    return _label_lines(
        [read_lines(spark, json_location(base, table)) for table in JSON_TABLES]
    )


def _label_lines(tables: list[DataFrame]) -> DataFrame:
    return union_all(
        lines.select(
            lit(table).alias("tabla"),
            get_json_object("texto", f"$.{schema.names[0]}").alias("row_key"),
            col("texto").alias("linea"),
        )
        for lines, (table, schema) in zip(tables, JSON_TABLES.items())
    )


def _parse_json_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    return materialize(
        read_json_lines(spark, json_location(base, table), JSON_TABLES[table])
    )


def _filter_accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col(REJECTED_LINE).isNull()).drop(REJECTED_LINE)


def _write_rejected_lines(parsed_tables: dict[str, DataFrame], folder: str) -> None:
    rejected_df = union_all(
        lines.select(
            lit(table).alias("tabla"), col(REJECTED_LINE).alias("texto")
        ).dropna()
        for table, lines in parsed_tables.items()
    )
    n_rejected = write_table(rejected_df, folder, "rejected_lines").count()
    if n_rejected:
        logger.warning("set %d malformed JSON lines aside in %s", n_rejected, folder)
