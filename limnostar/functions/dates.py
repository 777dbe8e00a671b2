"""Column expressions for parsing manually entered dates and Spanish month names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    try_element_at,
    when,
)

from limnostar.functions.text import SPACE_CLASS, fold_for_vocabulary, strip

# Spanish month names, with both spellings of September.
MONTH_NUMBERS = {
    "ENERO": 1,
    "FEBRERO": 2,
    "MARZO": 3,
    "ABRIL": 4,
    "MAYO": 5,
    "JUNIO": 6,
    "JULIO": 7,
    "AGOSTO": 8,
    "SETIEMBRE": 9,
    "SEPTIEMBRE": 9,
    "OCTUBRE": 10,
    "NOVIEMBRE": 11,
    "DICIEMBRE": 12,
}

# 1678 to 2261: the full years that readers using nanosecond timestamps can represent.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_DAY = rf"(?:\d\d?/\d\d?/{_YEAR}|\d\d?-\d\d?-{_YEAR}|{_YEAR}-\d\d-\d\d)"
_TIME = r"[ T]\d\d?:\d\d(?::\d\d)?"
_PADDING = f"[{SPACE_CLASS}]*"
_DATE_PATTERN = rf"\A{_PADDING}(?:{_DAY}(?:{_TIME})?|{_YEAR}\d\d\d\d){_PADDING}\z"
# Groups 1 to 3 capture a day-first date; groups 4 to 6 capture a year-first date.
_DATE_PARTS = (
    rf"\A\D*(?:(\d\d?)[/-](\d\d?)[/-](\d+)|(\d\d\d\d)-?(\d\d)-?(\d\d))({_TIME})?\D*"
)
_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_date(cell: Column) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null if it is invalid.

    Accepts ``D/M/YYYY``, ``D-M-YYYY`` and ``YYYY-MM-DD``, each with an optional ``H:mm`` or
    ``H:mm:ss``, and ``YYYYMMDD``. Each value is parsed independently, and never as month-first.
    """
    year_first = regexp_replace(cell, _DATE_PARTS, "$3$4-$2$5-$1$6$7")
    return when(cell.rlike(_DATE_PATTERN), year_first.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date-time as ``timestamp_ntz``, ignoring any UTC offset; null if invalid."""
    local_datetime = regexp_extract(text, f"({_ISO_DATE_TIME}){_ISO_OFFSET}", 1)
    return local_datetime.try_cast("timestamp_ntz")


def parse_month(cell: Column) -> Column:
    """Map a Spanish month name to its number, ignoring case and accents; null if unknown."""
    months = map_from_arrays(
        lit(list(MONTH_NUMBERS)), lit(list(MONTH_NUMBERS.values()))
    )
    return try_element_at(months, fold_for_vocabulary(strip(cell), MONTH_NUMBERS)).cast(
        "bigint"
    )
