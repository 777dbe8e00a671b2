"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest

from limnostar.session import temporary_settings
from limnostar.sources import csv_records
from limnostar.sources.csv_deliveries import (
    MISSING_TOKENS,
    CsvDeliveries,
    scan_deliveries,
)
from limnostar.sources.csv_records import read_records
from limnostar.sources.quote_states import track_quote_states
from limnostar.sources.text_files import read_lines
from tests.support import (
    get_executed_plan,
    read_parquet_rows,
    collect_tuples,
    write_files,
)


@pytest.fixture
def tiny_blocks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "256",
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, settings):
        yield


def test_quoted_newlines_are_preserved_across_block_boundaries(
    spark, tmp_path, tiny_blocks, as_if_large
):
    rng = random.Random(4)
    tokens = [
        "a",
        "ñ",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        "#",
        "\0",
        "NA",
        "😀",
    ]
    tokens = tokens * 3 + ["\uffff", "\ufdd0", "\ufdd1"]
    rows = [
        [
            str(index),
            *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(3)),
        ]
        for index in range(600)
    ]
    rows[300][1] = "a field, much longer than a block\n" * 40
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [["RS", "Mes", "CUC", "Otros"], *rows]
    )
    input_dir = write_files(tmp_path, {"a.csv": buffer.getvalue()})

    assert read_lines(spark, input_dir).select("block").distinct().count() > 50
    result_df = scan_deliveries(spark, input_dir).select(
        "posicion", "rs", "mes", "cuc", "otros"
    )
    assert sorted(collect_tuples(result_df)) == [
        (position, *(None if cell in MISSING_TOKENS else cell for cell in row))
        for position, row in enumerate(rows, start=1)
    ]


def test_record_boundaries_match_python_csv_reader(spark, tmp_path, tiny_blocks):
    text = (
        "\n" * 300 + "".join(random.Random(5).choices('aa,,""\n', k=6000)) + '\nx",y\n'
    )
    headers_df, data_df, _ = read_records(spark, write_files(tmp_path, {"a.csv": text}))
    records = collect_tuples(headers_df) + sorted(collect_tuples(data_df))
    assert [
        (record_id, next(csv.reader([raw_record])))
        for _, record_id, raw_record in records
    ] == [
        (record_id, fields)
        for record_id, fields in enumerate(csv.reader(io.StringIO(text)), 1)
        if fields
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, output):
    files = {
        "año 50%+.csv": '\ufeff"CUC",Mes,Nota,MES\r\nc1,first,x,second\r\n\r\nc2\r\n',
        "b.csv": '\n \n"Mes","Otros\n",cuc\n NA,"NA",c3\nm,1,c4,\nm,1,c4,,,,,,\n"",,\n#m,\\,c5',
        "later/b.csv.gz": gzip.compress(b"cuc\nc6\n"),
        "header only.csv": "cuc",
        "empty.csv": "",
    }
    result_df = scan_deliveries(spark, write_files(tmp_path / "in", files), output)
    assert sorted(
        collect_tuples(result_df.select("archivo", "posicion", "cuc", "mes", "otros"))
    ) == [
        ("año 50%+.csv", 1, "c1", "first", None),
        ("año 50%+.csv", 2, "c2", None, None),
        ("b.csv", 1, "c3", " NA", None),
        ("b.csv", 2, None, None, None),
        ("b.csv", 3, "c5", "#m", "\\"),
        ("later/b.csv.gz", 1, "c6", None, None),
    ]
    assert sorted(
        tuple(row.values()) for row in read_parquet_rows(output, "rejected_records")
    ) == [
        ("b.csv", 5, "m,1,c4,", "too_many_fields"),
        ("b.csv", 6, "m,1,c4,,,,,,", "too_many_fields"),
    ]


def test_part_files_are_read_as_one_file(spark, tmp_path):
    part_files = {
        "archivo=a%3Ab.csv/part-9": 'cuc\n"c\n',
        "archivo=a%3Ab.csv/part-10": '1"\nc2\n',
    }
    result_df = CsvDeliveries(spark, write_files(tmp_path, part_files)).rows()
    assert sorted(
        collect_tuples(result_df.select("archivo", "registro_id", "cuc"))
    ) == [
        ("a:b.csv", 2, "c\n1"),
        ("a:b.csv", 3, "c2"),
    ]


@pytest.mark.parametrize("pattern", ["a.csv", "*.csv"])
def test_read_records_accepts_file_path_or_glob(spark, tmp_path, pattern):
    input_dir = write_files(tmp_path, {"a.csv": "cuc", "notes.txt": "ignored"})
    assert collect_tuples(read_records(spark, f"{input_dir}/{pattern}").headers) == [
        ("a.csv", 1, "cuc")
    ]


def test_record_with_unclosed_quote_is_rejected_line_by_line(spark, tmp_path):
    deliveries = CsvDeliveries(
        spark, write_files(tmp_path, {"a.csv": 'cuc\n5" pipe\n"cut\noff\n'})
    )
    assert collect_tuples(deliveries.rows().select("cuc")) == [('5" pipe',)]
    assert sorted(
        collect_tuples(deliveries.rejected_records().select("texto", "reason"))
    ) == [
        ('"cut', "unclosed_quote"),
        ("off", "unclosed_quote"),
    ]


def test_very_long_and_very_wide_records_do_not_fail_the_job(spark, tmp_path):
    text = "\n".join(["cuc,rs", "," * 30_000, 'c,"' + "," * 30_000 + '"'])
    deliveries = CsvDeliveries(spark, write_files(tmp_path, {"a.csv": text}))
    assert collect_tuples(deliveries.rows().select("cuc", "rs")) == [
        ("c", "," * 30_000)
    ]
    assert collect_tuples(deliveries.rejected_records().select("registro_id")) == [(2,)]


def test_unicode_noncharacters_do_not_corrupt_records(spark, tmp_path):
    rows = [
        ("c1", "a\uffffb"),
        ("CAMP-2", "river"),
        ("\ufdd0", "\ufdd1"),
        ("CAMP-4", "lake"),
    ]
    text = "\n".join(["cuc,rs", *map(",".join, rows)])
    result_df = CsvDeliveries(spark, write_files(tmp_path, {"a.csv": text})).rows()
    assert collect_tuples(result_df.orderBy("registro_id").select("cuc", "rs")) == rows


def test_unusually_wide_file_is_not_truncated(spark, tmp_path):
    files = {"a.csv": "cuc\nc1", "b.csv": "x," * 300 + "cuc\n" + "," * 300 + '"c,2"'}
    result_df = CsvDeliveries(spark, write_files(tmp_path, files)).rows()
    assert sorted(collect_tuples(result_df.select("cuc"))) == [("c,2",), ("c1",)]


def test_hidden_files_skipped_by_spark_are_reported(spark, tmp_path, caplog):
    hidden_files = ["_b.csv", "2024/.c.csv", "_late/d.csv", "_late/_e.csv"]
    internal_files = ["_SUCCESS", ".old.csv.crc", "_superseded/1/_f.csv"]
    files = dict.fromkeys(["a.csv", *hidden_files, *internal_files], "cuc,txzona\nc,18")
    deliveries = CsvDeliveries(spark, write_files(tmp_path, files))
    assert collect_tuples(deliveries.rows().select("archivo")) == [("a.csv",)]
    expected_rejections = dict.fromkeys(
        ["_b.csv", "2024/.c.csv", "_late"], "hidden_name"
    )
    assert dict(collect_tuples(deliveries.refused_files())) == expected_rejections
    assert "_b.csv is not read" in caplog.text


def test_multiline_record_over_size_limit_is_treated_as_unclosed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    text = "\n".join(["cuc", '"stray', *["swallowed"] * 20, 'stray"', '"two', 'lines"'])
    records = read_records(spark, write_files(tmp_path, {"a.csv": text}))
    assert collect_tuples(records.data) == [("a.csv", 3, '"two\nlines"')]
    assert records.unclosed.count() == 22


def test_quote_tracking_avoids_shuffle_and_forced_broadcast(
    spark, tmp_path, as_if_large
):
    input_dir = write_files(tmp_path, {"a.csv": "cuc\nc1"})
    assert "Exchange" not in get_executed_plan(
        track_quote_states(read_lines(spark, input_dir))
    )
    assert "Broadcast" not in get_executed_plan(read_records(spark, input_dir).data)
