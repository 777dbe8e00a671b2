"""Read laboratory CSV deliveries with varying headers into one table with a fixed schema."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_overlap,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)

from limnostar.functions.csv_fields import split_fields, with_fields
from limnostar.functions.text import is_blank, standard_column_name
from limnostar.operators.joins import join_lookup
from limnostar.operators.numbering import add_row_numbers
from limnostar.operators.ranking import first_per_key
from limnostar.schemas import EXPORT_COLUMNS, LOCATION_COLUMNS
from limnostar.sources.csv_records import read_records
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import read_table
from limnostar.sources.text_files import list_hidden_entries

logger = logging.getLogger(__name__)

# Null markers commonly written by spreadsheets and databases.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


def build_header_report(headers: DataFrame) -> DataFrame:
    """Return one row per header field with its normalized name and known/duplicate flags."""
    normalized = col("normalized")
    return (
        _split_headers(headers)
        .select("*", posexplode("names").alias("index", "normalized"))
        .select(
            "archivo",
            (col("index") + 1).cast("bigint").alias("posicion"),
            get("typed", "index").alias("original"),
            normalized,
            normalized.isin(*EXPORT_COLUMNS).alias("is_known"),
            (array_position("names", normalized) <= col("index")).alias("is_repeat"),
        )
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how headers in ``registros_csv`` map to normalized names, to find dropped columns."""
    records = read_table(spark, data_dir, "registros_csv").filter(
        ~is_blank(col("texto"))
    )
    return build_header_report(first_per_key(records, ["archivo"], ["registro_id"]))


class CsvDeliveries:
    """Reader that parses each CSV file at a location using that file's own header.

    Unknown columns are dropped, missing columns are null, and duplicate names resolve to the
    leftmost column. Blank records are skipped and short records are padded with nulls. Headers are
    joined to the records as a DataFrame, so one query plan handles any number of files and layouts.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        records = read_records(spark, location)
        self._unclosed = records.unclosed
        self._layouts = materialize(_layouts(records.headers))
        self._parsed = materialize(_parse_records(records.data, self._layouts))
        self._hidden = list_hidden_entries(spark, location)
        for name in self._hidden:
            logger.warning(
                "%s is not read, because Spark hides its name; rename it", name
            )

    def refused_files(self) -> DataFrame:
        """Return files excluded from the star schema, with the reason: missing column or hidden name."""
        refused = self._layouts.select(
            "archivo", col("refusal").alias("reason")
        ).dropna()
        if not self._hidden:
            return refused
        hidden_rows = [(name, "hidden_name") for name in self._hidden]
        return refused.union(
            refused.sparkSession.createDataFrame(hidden_rows, refused.schema)
        )

    def rows(self, skip_refused: bool = False) -> DataFrame:
        """Return ``archivo``, ``registro_id`` and the known columns for each valid record."""
        valid_records = self._parsed.filter(col("too_long").isNull())
        if skip_refused:
            valid_records = valid_records.filter(col("refusal").isNull())
        return valid_records.drop("too_long", "refusal")

    def rejected_records(self) -> DataFrame:
        """Return ``archivo``, ``registro_id``, ``texto`` and ``reason`` for each malformed record."""
        overflow_records = self._parsed.select(
            "archivo", "registro_id", col("too_long").alias("texto")
        )
        return (
            overflow_records.filter(col("texto").isNotNull())
            .withColumn("reason", lit("too_many_fields"))
            .unionByName(self._unclosed.withColumn("reason", lit("unclosed_quote")))
        )

    def store_rejected_records(self, folder: str) -> None:
        """Write malformed records to the ``rejected_records`` table and log the count."""
        n_rejected = write_table(
            self.rejected_records(), folder, "rejected_records"
        ).count()
        if n_rejected:
            logger.warning(
                "set %d malformed CSV records aside in %s", n_rejected, folder
            )


def read_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Read CSV deliveries as one raw export, with ``fila`` as the row number across all files.

    Malformed records are written to the ``rejected_records`` table under ``output``.
    """
    deliveries = CsvDeliveries(spark, location)
    deliveries.store_rejected_records(output or scratch_location(spark))
    order_by = ["archivo", "registro_id"]
    columns = ["archivo", *EXPORT_COLUMNS]
    return add_row_numbers(deliveries.rows(), order_by, "fila", columns=columns)


def scan_deliveries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Like :func:`read_export`, but with ``posicion`` as the 1-based row number within each file."""
    export = read_export(spark, location, output)
    file_offsets = materialize(
        export.groupBy("archivo").agg(F.min("fila").alias("first_fila"))
    )
    return join_lookup(export, file_offsets, ["archivo"], spread_by="fila").select(
        "archivo",
        (col("fila") - col("first_fila") + 1).alias("posicion"),
        *EXPORT_COLUMNS
    )


def _split_headers(headers: DataFrame) -> DataFrame:
    """Split each file's header into raw fields (``typed``) and their normalized ``names``."""
    raw_names = split_fields(regexp_replace("texto", "\\A\ufeff", ""))
    header_fields = headers.select("archivo", raw_names.alias("typed"))
    return header_fields.withColumn("names", transform("typed", standard_column_name))


def _layouts(headers: DataFrame) -> DataFrame:
    """Return each file's field count, the index of each known column, and any rejection reason."""
    rejection_reason = when(~array_contains("names", "cuc"), "no_campaign_column").when(
        ~arrays_overlap("names", lit(list(LOCATION_COLUMNS))), "no_location_column"
    )
    # A missing column gets index -1, which is out of bounds and resolves to null.
    indexes = transform(
        lit(list(EXPORT_COLUMNS)),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return _split_headers(headers).select(
        "archivo",
        size("names").alias("width"),
        indexes.alias("indexes"),
        rejection_reason.alias("refusal"),
    )


def _parse_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse records into known columns; ``too_long`` holds the raw text of any with extra fields."""
    max_fields = layouts.agg(F.max("width")).first()[0] or 0
    with_layouts = join_lookup(records, layouts, ["archivo"], spread_by="registro_id")
    parsed = with_fields(with_layouts, col("texto"), max_fields).select(
        "archivo",
        "registro_id",
        "refusal",
        when(size("fields") > col("width"), col("texto")).alias("too_long"),
        transform(
            "indexes", lambda index: _null_if_missing(get("fields", index))
        ).alias("row"),
    )
    row = col("row")
    return parsed.withColumns(
        {name: row[i] for i, name in enumerate(EXPORT_COLUMNS)}
    ).drop("row")


def _null_if_missing(value: Column) -> Column:
    return when(~value.isin(*MISSING_TOKENS), value)
