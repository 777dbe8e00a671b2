"""Column expressions for parsing a single CSV line or record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Spark's parser treats too few and too many fields alike, so a sentinel field is appended.
_END_SENTINEL = "\ufdd0"
# The parser's charToEscapeQuoteEscaping option cannot be disabled, and its default drops NULs.
_ESCAPE_SENTINEL = "\ufdd1"
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": _ESCAPE_SENTINEL}
# The parser treats this character as end of input, which corrupts the next record.
_END_OF_INPUT = "\uffff"
# The parser fails the job at 20,480 fields.
_MAX_SAFE_RECORD_BYTES = 20_000
# Parsing cost grows with schema width, so cap it to keep one wide file from slowing the rest.
_MAX_PARSER_WIDTH = 128

# A quote opens a quoted section only at the start of a field; quotes inside it are doubled.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_NEXT_FIELD = rf"\G({_FIELD}),"


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_inside else line
    quotes_closed = text.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(line.contains('"'), ~quotes_closed).otherwise(starts_inside)


def with_fields(records: DataFrame, record: Column, expected_width: int) -> DataFrame:
    """Parse each CSV record into a ``fields`` array column.

    Spark's parser handles records that have at most ``expected_width`` fields and are safe for it
    to parse. The few remaining records fall back to :func:`split_fields`.
    """
    width = min(expected_width, _MAX_PARSER_WIDTH)
    schema = ", ".join(f"field_{index} string" for index in range(width + 1))
    is_safe = octet_length(record) < _MAX_SAFE_RECORD_BYTES
    for character in (_END_SENTINEL, _ESCAPE_SENTINEL, _END_OF_INPUT):
        is_safe &= ~record.contains(character)
    parsed = from_csv(
        concat(record, lit(f",{_END_SENTINEL}")), schema, _QUOTE_ESCAPE_OPTIONS
    )

    n_fields = array_position("fields", _END_SENTINEL) - 1
    fields = when(n_fields > 0, F.slice("fields", 1, n_fields)).otherwise(
        split_fields(record)
    )
    return (
        records.withColumn("fields", when(is_safe, parsed))
        .withColumn("fields", array("fields.*"))
        .withColumn("fields", fields)
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields. Slower than Spark's parser, but handles any input."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return transform(fields, unquote)
