"""Column expressions for parsing numbers from lab results such as ``<0,005`` or ``12 mg/L``.

Commas are treated as decimal points, and everything except digits, points and minus signs is
ignored. This includes exponent markers: ``2E3`` parses as 23, and ``1e-05`` is invalid.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnan,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from limnostar.functions.text import SPACE_CLASS

# At least one digit, at most one minus sign before all digits, at most one decimal separator.
# Checking this first avoids a cast exception for every placeholder value.
_SINGLE_NUMBER_PATTERN = r"\A(?=[^0-9]*+[0-9])[^0-9.,-]*+-?[^.,-]*+[.,]?[^.,-]*+\z"
_FRACTION = r"[.,][^1-9]*+[1-9]"
_SPACE = f"[{SPACE_CLASS}]"
_INTEGER_PART = rf"(?:[1-9]\d{{0,2}}(?:{_SPACE}\d{{3}})++|\d++)"
_CONTIGUOUS_DIGITS_PATTERN = (
    rf"\A\D*+{_INTEGER_PART}(?:{_SPACE}*+[.,]{_SPACE}*+\d++)?\D*+\z"
)


def _clean_numeric_string(cell: Column) -> Column:
    return regexp_replace(replace(cell, lit(","), lit(".")), "[^0-9.-]+", "")


def holds_number(cell: Column) -> Column:
    """Return whether :func:`parse_decimal` can parse the value; never null."""
    too_short_to_overflow = octet_length(cell) <= sys.float_info.max_10_exp
    is_finite = too_short_to_overflow | (
        F.abs(_clean_numeric_string(cell).try_cast("double")) < math.inf
    )
    return when(cell.rlike(_SINGLE_NUMBER_PATTERN), is_finite).otherwise(False)


def holds_fraction(cell: Column) -> Column:
    """Return whether the value is a number with a nonzero fractional part; never null."""
    return holds_number(cell) & cell.rlike(_FRACTION)


def has_noncontiguous_digits(cell: Column) -> Column:
    """Return whether the value has separate digit groups that cleaning would concatenate.

    A decimal separator and single spaces used as thousands separators are allowed.
    """
    return cell.rlike("[0-9]") & ~cell.rlike(_CONTIGUOUS_DIGITS_PATTERN)


def parse_decimal(cell: Column) -> Column:
    """Parse the value as a double, returning null if it is invalid or overflows."""
    return when(holds_number(cell), _clean_numeric_string(cell).try_cast("double"))


def parse_whole(cell: Column) -> Column:
    """Parse the value as a bigint. Fractions and overflows return null rather than truncating."""
    # Keep the sign and integer digits, adding a leading zero so that ".0" also parses.
    digits = regexp_replace(_clean_numeric_string(cell), r"\A(-?)0*([0-9]*).*", "$10$2")
    return when(
        cell.rlike(_SINGLE_NUMBER_PATTERN) & ~cell.rlike(_FRACTION),
        digits.try_cast("bigint"),
    )


def is_present(number: Column) -> Column:
    """Return whether a double is neither null nor NaN. Spark sorts NaN above every number."""
    return number.isNotNull() & ~isnan(number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null in a double column."""
    return nanvl(number, lit(None).cast("double"))
