"""Clean a wide export: parse text, numbers, dates and months, and select each row's result.

All transformations are row-wise, need no shuffle, and work on batch and streaming DataFrames.
"""

import logging
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from limnostar.functions.dates import parse_date, parse_month
from limnostar.functions.numbers import (
    holds_fraction,
    holds_number,
    parse_decimal,
    parse_whole,
)
from limnostar.functions.text import parse_text
from limnostar.operators.ranking import top_n_rows
from limnostar.operators.shaping import add_missing_columns
from limnostar.schemas import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    EXPORT_COLUMNS,
    RESULT_COLUMNS,
    TEXT_COLUMNS,
    TOTAL_METALS,
    VALUE_COLUMNS,
    INTEGER_COLUMNS,
)
from limnostar.sources.tables import read_table

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20

# Maps each cleaned column to its source column and parser.
_CLEANERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    **{name: (name, parse_text) for name in TEXT_COLUMNS},
    **{name: (name, parse_date) for name in DATE_COLUMNS},
    **{name: (name, parse_whole) for name in INTEGER_COLUMNS},
    **{name: (name, parse_decimal) for name in DECIMAL_COLUMNS},
    "campaign_id": ("cuc", parse_text),
    "mes_num": ("mes", parse_month),
}


def cleaned(name: str) -> Column:
    """Return the expression that derives the cleaned column ``name`` from the raw export.

    ``resultado`` is the first number among the value columns and ``tipo_muestra`` is the name of
    that column. Columns that need no cleaning, such as ``fila``, pass through unchanged.
    """
    return _get_cached_expression(SparkContext.getOrCreate(), name)


def has_result() -> Column:
    """Return whether a raw row has a number in any value column."""
    return cleaned("tipo_muestra").isNotNull()


@lru_cache(maxsize=128)
def _get_cached_expression(context: SparkContext, name: str) -> Column:
    """Build an expression once per context, since building all takes thousands of JVM calls."""
    if name == "resultado":
        return coalesce(*map(cleaned, VALUE_COLUMNS))
    if name == "tipo_muestra":
        return coalesce(
            *(when(holds_number(col(column)), column) for column in VALUE_COLUMNS)
        )
    if name in _CLEANERS:
        source, parse = _CLEANERS[name]
        return parse(col(source))
    return col(name)


def clean_columns(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and clean ``columns``, treating columns missing from the export as null."""
    padded = add_missing_columns(export, EXPORT_COLUMNS)
    return padded.select(*(cleaned(name).alias(name) for name in columns))


def filter_rows_with_result(export: DataFrame) -> DataFrame:
    """Return the raw rows that have a result. Only these are loaded into the star schema."""
    return add_missing_columns(export, EXPORT_COLUMNS).filter(has_result())


def clean_readings(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and clean ``columns`` for rows that have a result."""
    return clean_columns(filter_rows_with_result(export), columns)


def clean_total_metals(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and clean ``columns`` for rows whose result is a total-metals reading."""
    padded = add_missing_columns(export, EXPORT_COLUMNS)
    return clean_columns(
        padded.filter(cleaned("tipo_muestra") == TOTAL_METALS), columns
    )


def count_fractional_values(export: DataFrame) -> dict[str, int]:
    """Count each integer column's fractional values, which cleaning converts to null."""
    counts = [
        count_if(holds_fraction(col(name))).alias(name) for name in INTEGER_COLUMNS
    ]
    return export.agg(*counts).first().asDict()


def preview_readings(
    spark: SparkSession, data_dir: str, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``size`` raw rows of the export in their original order."""
    return top_n_rows(read_table(spark, data_dir, "lecturas"), "fila", size)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the export's text columns and replace placeholders with null."""
    return clean_columns(
        read_table(spark, data_dir, "lecturas"), ["fila", *TEXT_COLUMNS]
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's numeric columns and log the number of fractional years and zones."""
    export = read_table(spark, data_dir, "lecturas")
    for name, n_fractions in count_fractional_values(export).items():
        level = logging.WARNING if n_fractions else logging.INFO
        logger.log(
            level, "%d cells of %s held a fraction and became null", n_fractions, name
        )
    return clean_columns(export, ["fila", *INTEGER_COLUMNS, *DECIMAL_COLUMNS])


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's date columns as day-first dates; invalid dates become null."""
    return clean_columns(
        read_table(spark, data_dir, "lecturas"), ["fila", *DATE_COLUMNS]
    )


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's month name and month number."""
    return clean_columns(
        read_table(spark, data_dir, "lecturas"), ["fila", "mes", "mes_num"]
    )


def first_present_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's result and sample type; both are null if it has no numeric value."""
    return clean_columns(
        read_table(spark, data_dir, "lecturas"), ["fila", *RESULT_COLUMNS]
    )
