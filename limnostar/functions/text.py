"""Column expressions for cleaning and comparing manually entered text."""

import unicodedata
from collections.abc import Collection
from itertools import filterfalse

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

# Unicode whitespace, plus the information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
# Placeholders that laboratories enter for missing values.
PLACEHOLDERS = ("", "-")

# Fast path: most values start and end with visible ASCII, and checking is far cheaper than a trim.
_ALREADY_CLEAN = r"(?s)\A[0-9A-Za-z].*(?<=[!-~])\z"
# No character beyond the first two planes of Unicode decomposes into Latin letters.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x20000)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(f"[^{SPACE_CLASS}]")


def parse_text(cell: Column) -> Column:
    """Strip surrounding whitespace and convert missing-value placeholders to null."""
    stripped = strip(cell)
    return when(cell.rlike(_ALREADY_CLEAN), cell).when(
        ~stripped.isin(*PLACEHOLDERS), stripped
    )


def fill_blank(category: Column, default: str) -> Column:
    """Trim spaces (but not tabs) and replace null or empty values with ``default``."""
    return coalesce(nullif(trim(category), lit("")), lit(default))


def strip_accents(text: Column) -> Column:
    """Decompose the text (NFKD) and drop its combining marks.

    Spark has no normalisation function, so this calls the ICU library that Spark bundles for
    its collations. The call disables code generation and filter pushdown, so use it only on
    distinct names, and use :func:`fold_for_vocabulary` for per-row work.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return _strip_combining_marks(text, decomposed)


def _strip_combining_marks(text: Column, decomposed: Column) -> Column:
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}+", "")).otherwise(
        text
    )


def fold_case_and_accents(text: Column) -> Column:
    """Normalise text so that comparisons ignore case, accents and Unicode composition."""
    return upper(strip_accents(text))


def fold_for_vocabulary(text: Column, vocabulary: Collection[str]) -> Column:
    """Fold case and accents for matching against a ``vocabulary`` of uppercase Latin words.

    Faster than :func:`fold_case_and_accents`, and equivalent whenever that returns a vocabulary
    word. Only characters that decompose into a substring of a vocabulary word are replaced.
    """
    letters, ligatures = {}, {}
    for character in filter(
        unicodedata.decomposition, map(chr, _DECOMPOSABLE_CODE_POINTS)
    ):
        folded = "".join(
            filterfalse(_is_combining_mark, unicodedata.normalize("NFKD", character))
        ).upper()
        if not _is_combining_mark(character) and any(
            folded in word for word in vocabulary
        ):
            (letters if len(folded) == 1 else ligatures)[character] = folded

    decomposed = translate(text, "".join(letters), "".join(letters.values()))
    for ligature, folded in ligatures.items():
        decomposed = replace(decomposed, lit(ligature), lit(folded))
    return upper(_strip_combining_marks(text, decomposed))


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def standard_column_name(header: Column) -> Column:
    """Convert a raw header to lowercase snake_case without accents.

    Other symbols are removed last, so ``a / b`` becomes ``a__b`` while ``a - b`` becomes ``a_b``.
    """
    snake_case = regexp_replace(lower(strip(strip_accents(header))), "[._ -]+", "_")
    return regexp_replace(snake_case, r"[^\p{L}\p{N}_]+", "")
