"""Tests for cell parsing and cleaning functions. Malformed and random inputs are synthetic."""

import math
import random
import re
import sys
import unicodedata
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import exists, lit

from limnostar.functions.dates import (
    MONTH_NUMBERS,
    parse_date,
    parse_iso_timestamp,
    parse_month,
)
from limnostar.functions.numbers import (
    holds_fraction,
    holds_number,
    parse_decimal,
    parse_whole,
)
from limnostar.functions.text import (
    WHITE_SPACE,
    fill_blank,
    fold_case_and_accents,
    fold_for_vocabulary,
    is_blank,
    parse_text,
    standard_column_name,
)
from tests.support import apply_to_cells


def assert_cell_results(spark, column_fn, cases):
    assert dict(zip(cases, apply_to_cells(spark, column_fn, list(cases)))) == cases


def generate_random_cells(alphabet, max_length, n_cells=3000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(n_cells)
    ]


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_is_blank_matches_only_whitespace_characters(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    assert apply_to_cells(spark, is_blank, characters) == [
        c in WHITE_SPACE for c in characters
    ]


def test_text_is_stripped_and_placeholders_become_null(spark):
    unchanged = {
        cell: cell
        for cell in ("--", "A-1", "NA", "a  b", "\u200bx", "x\ufeff", "e\u0301")
    }
    stripped = {
        " Río ": "Río",
        "\tx": "x",
        "x\n": "x",
        f"{WHITE_SPACE}é{WHITE_SPACE}": "é",
    }
    assert_cell_results(
        spark,
        parse_text,
        unchanged | stripped | dict.fromkeys([" - ", "  ", "", "-", None]),
    )


def test_parse_text_matches_python_reference_and_is_idempotent(spark):
    cells = generate_random_cells("a-ñ \t\n\x1f\x85\u3000😀", 5)
    expected = [None if cell.strip() in ("", "-") else cell.strip() for cell in cells]
    assert apply_to_cells(spark, parse_text, cells) == expected
    assert apply_to_cells(spark, parse_text, expected) == expected


def test_fill_blank_replaces_blanks_but_preserves_tabs(spark):
    cases = {None: "?", "": "?", "  ": "?", " Río ": "Río", "\t": "\t"}
    assert_cell_results(spark, lambda column: fill_blank(column, "?"), cases)


def test_number_parsing_ignores_non_numeric_characters(spark):
    valid = {
        "<0,005": 0.005,
        "12 mg/L": 12,
        "-3,5": -3.5,
        "1,234": 1.234,
        "2E3": 23,
        ".5": 0.5,
        "7.": 7,
        "0.00005": 0.00005,
        "5\n": 5,
        "1" + "0" * 308: 1e308,
        "0" * 400 + "1": 1,
    }
    invalid = [
        "1e-05",
        "1.234,5",
        "1-3",
        "ND",
        "-",
        "-.",
        "NaN",
        "Infinity",
        "٣",
        "2" + "0" * 308,
    ]
    assert_cell_results(spark, parse_decimal, valid | dict.fromkeys([*invalid, None]))
    assert_cell_results(
        spark,
        holds_number,
        dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False),
    )


def test_integers_are_parsed_exactly_without_truncation(spark):
    integers = {"2021.0": 2021, "18S": 18, ".0": 0, "-0": 0, "007": 7}
    boundary_cases = {
        str(number): number for number in (2**63 - 1, -(2**63), 2**53 + 1)
    }
    assert_cell_results(
        spark,
        parse_whole,
        integers | boundary_cases | dict.fromkeys(["18,5", str(2**63), "-", None]),
    )
    assert_cell_results(
        spark,
        holds_fraction,
        {"18,5": True, "18,0": False, "1.2.3": False, None: False},
    )


def test_number_parsing_matches_python_reference(spark):
    def parse_fraction(cell):
        cleaned = re.sub("[^0-9.-]", "", cell.replace(",", "."))
        return (
            Fraction(cleaned) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", cleaned) else None
        )

    cells = generate_random_cells("00129.,- e<\n", 7)
    numbers = [parse_fraction(cell) for cell in cells]
    expected_decimals = [None if n is None else float(n) for n in numbers]
    expected_integers = [
        int(n) if n is not None and n == math.floor(n) else None for n in numbers
    ]
    assert apply_to_cells(spark, parse_decimal, cells) == expected_decimals
    assert apply_to_cells(spark, parse_whole, cells) == expected_integers


def test_dates_are_parsed_day_first(spark):
    third_of_april = ["03/04/2021", "3/4/2021", "3-04-2021", "2021-04-03", "20210403"]
    cases = {
        **dict.fromkeys(
            [*third_of_april, "\u20033/4/2021\xa0\n"], datetime(2021, 4, 3)
        ),
        "3/4/2021 9:05": datetime(2021, 4, 3, 9, 5),
        " 3-4-2021T23:59:59 ": datetime(2021, 4, 3, 23, 59, 59),
        "29/2/2020": datetime(2020, 2, 29),
        "1/1/1678": datetime(1678, 1, 1),
        "31/12/2261": datetime(2261, 12, 31),
        # Midnight on this date falls in a DST gap in the session time zone.
        "5/9/2021": datetime(2021, 9, 5),
    }
    assert_cell_results(spark, parse_date, cases)


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    invalid_dates = ["31/02/2021", "04/23/2019", "0/1/2021", "20211301", "29/2/2100"]
    invalid_times = [
        "3/4/2021 24:00",
        "3/4/2021 9:60",
        "3/4/2021 23:59:60",
        "3/4/2021 9:5",
        "3/4/2021 9",
    ]
    unsupported_formats = [
        "3/4/21",
        "3/4-2021",
        "2021/04/03",
        "2021-4-3",
        "20210403 09:00",
        "3/4/2021  9:05",
    ]
    other_invalid = [
        "31/12/1677",
        "1/1/2262",
        "2021",
        "44289",
        "٣/4/2021",
        "hoy",
        "-",
        "",
        None,
    ]
    assert_cell_results(
        spark,
        parse_date,
        dict.fromkeys(
            invalid_dates + invalid_times + unsupported_formats + other_invalid
        ),
    )


def test_parse_date_accepts_only_years_1678_to_2261(spark):
    timestamps = apply_to_cells(
        spark, parse_date, [f"1/1/{year:04d}" for year in range(10_000)]
    )
    assert [timestamp.year for timestamp in timestamps if timestamp] == list(
        range(1678, 2262)
    )


def test_iso_timestamps_preserve_wall_clock_time(spark):
    cases = {
        "2021-09-05T00:00:00.000": datetime(2021, 9, 5),
        "2021-09-05T00:30:00.25Z": datetime(2021, 9, 5, 0, 30, 0, 250000),
        "2021-09-05T07:00-05:00": datetime(2021, 9, 5, 7),
    }
    invalid = [
        "2021-02-30T00:00:00",
        "2021",
        "5/9/2021",
        "2021-09-05T00:00:00 later",
        None,
    ]
    assert_cell_results(spark, parse_iso_timestamp, cases | dict.fromkeys(invalid))


def test_parse_month_ignores_case_and_accents(spark):
    names = {
        "enero": 1,
        " Abríl\t": 4,
        "Setiembre": 9,
        "SEPTIEMBRE": 9,
        "dicie\u0301mbre": 12,
    }
    compatibility_forms = {"ｍａｙｏ": 5, "agoﬆo": 8}
    assert_cell_results(
        spark,
        parse_month,
        names | compatibility_forms | dict.fromkeys(["Abr", "4", "mayo.", "", None]),
    )


def test_vocabulary_folding_matches_full_folding_for_month_names(spark):
    code_points = range(sys.maxunicode + 1)
    characters = [
        c
        for c in map(chr, code_points)
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]

    def has_month_folding_mismatch(column):
        full_fold = fold_case_and_accents(column)
        fast_fold = fold_for_vocabulary(column, MONTH_NUMBERS)
        month_names = lit(list(MONTH_NUMBERS))
        in_month_name = exists(
            month_names,
            lambda name: name.contains(full_fold) | name.contains(fast_fold),
        )
        return (full_fold != fast_fold) & in_month_name

    assert not any(apply_to_cells(spark, has_month_folding_mismatch, characters))


@pytest.mark.parametrize(
    "text", ["Arsénico", "ﬁbra µg²", "Łódź", "straße", "ǅ", " Ñ ", "😀", ""]
)
def test_folding_matches_unicode_decomposition(spark, text):
    decomposed = unicodedata.normalize("NFKD", text)
    expected = "".join(
        c for c in decomposed if unicodedata.category(c)[0] != "M"
    ).upper()
    assert (
        spark.range(1).select(fold_case_and_accents(lit(text))).first()[0] == expected
    )


def test_headers_are_normalized_to_snake_case(spark):
    cases = {
        " Parámetro ": "parametro",
        "COORD. NORTE": "coord_norte",
        "ICP-MS (Hg)": "icp_ms_hg",
        "a / b": "a__b",
        "AÑO": "ano",
        "RS.": "rs_",
        "Nº": "no",
        "a\xa0b\tc": "a_bc",
        "": "",
    }
    assert_cell_results(spark, standard_column_name, cases)
