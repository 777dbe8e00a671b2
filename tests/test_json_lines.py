"""Reading and writing JSON Lines. The malformed lines are synthetic test data."""

import json
import logging
from datetime import datetime
from pathlib import Path

from limnostar.schemas import MEASUREMENTS_SCHEMA
from limnostar.sources.json_lines import infer_fields
from limnostar.sources.json_star import (
    JSON_TABLES,
    as_json_rows,
    convert_measurements,
    export_star_json,
    load_inferred_json_star,
    load_json_star,
)
from limnostar.sources.tables import STAR_TABLES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_parquet_rows,
    collect_tuples,
    write_files,
)

VALID_LINES = {
    r'{"resultado":2,"parametro":"Ars\u00e9nico \/","x":[1],"corrupt":"no"}': {
        "resultado": 2.0,
        "parametro": "Arsénico /",
    },
    '{"fecha_pto":"2021-09-05T00:00:00.000","point_id":9223372036854775807}': {
        "fecha_pto": datetime(2021, 9, 5),
        "point_id": 2**63 - 1,
    },
    '{"parametro":{"a":[true]},"hora_pto":930,"resultado":null,"campaign_id":""}': {
        "parametro": '{"a":[true]}',
        "hora_pto": "930",
        "campaign_id": "",
    },
    '{"hora_pto":9.30,"parametro":12345678901234567890.5,"resultado":9.30,"x":"\\" 1"}': {
        "hora_pto": "9.30",
        "parametro": "12345678901234567890.5",
        "resultado": 9.3,
    },
    r'{"hor\u0061_pto" : 1e400,"campaign_id":"C 1.50"}': {
        "hora_pto": "1e400",
        "campaign_id": "C 1.50",
    },
    '{"parametro":[-0,{"a":1.10,"b":"2.20"}]}': {
        "parametro": '[-0,{"a":1.10,"b":"2.20"}]'
    },
    " {} \r": {},
}
INVALID_LINES = [
    '{"point_id":1',
    '{"point_id":1}{"point_id":2}',
    '{"point_id":1},{"point_id":2}',
    '{"point_id":1} debris',
    '{"point_id":1}]}',
    '{"point_id":1}],"x":[1',
    '{"point_id":2}],"ended":true} debris',
    '{"point_id":1},{}]}',
    '{"point_id":1},{}],"x":[1',
    '{"hora_pto":09.30}',
    '[{"point_id":1}]',
    "{'point_id':1}",
    "null",
    "7",
    '""',
    '{"point_id":1.0}',
    '{"point_id":"1"}',
    '{"point_id":""}',
    '{"point_id":9223372036854775808}',
    '{"resultado":"sin dato"}',
    '{"resultado":"NaN"}',
    '{"resultado":NaN}',
    '{"resultado":true}',
    '{"resultado":{"a":1},"point_id":1}',
    '{"fecha_pto":"5/9/2021"}',
    '{"fecha_pto":""}',
    '{"fecha_pto":1630800000000}',
]
MIXED_LINES = "\n".join([*VALID_LINES, "", *INVALID_LINES, " \t", *VALID_LINES])


def test_lines_are_fully_parsed_or_rejected(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"fact_mediciones.json": MIXED_LINES})
    expected = [
        dict.fromkeys(MEASUREMENTS_SCHEMA.names) | row for row in VALID_LINES.values()
    ] * 2
    assert_same_rows(
        collect_dicts(convert_measurements(spark, input_dir, output)), expected
    )
    assert_same_rows(read_parquet_rows(output, "mediciones"), expected)
    assert sorted(
        row["texto"] for row in read_parquet_rows(output, "rejected_lines")
    ) == sorted(INVALID_LINES)


def test_load_json_star_reports_counts_and_registers_views(spark, tmp_path):
    files = {
        "dim_puntos.json": '\ufeff{"point_id":1}\n{"txzona":"18S"}',
        "dim_campanas.json": "",
        "fact_mediciones.json/part-0": MIXED_LINES,
    }
    assert collect_tuples(
        load_json_star(spark, write_files(tmp_path, files)).counts
    ) == [
        ("dim_puntos", 1, 1),
        ("dim_campanas", 0, 0),
        ("fact_mediciones", 2 * len(VALID_LINES), len(INVALID_LINES)),
    ]
    assert [spark.table(name).count() for name in STAR_TABLES] == [
        1,
        0,
        2 * len(VALID_LINES),
    ]


def as_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds")
    return value if value == value else None


def test_json_export_round_trips(spark, odd_data):
    lines = collect_dicts(export_star_json(spark, odd_data))
    for (table, schema), name in zip(JSON_TABLES.items(), STAR_TABLES):
        table_lines = [line for line in lines if line["tabla"] == table]
        records = [json.loads(line["linea"]) for line in table_lines]
        expected = [
            {column: as_json_value(value) for column, value in row.items()}
            for row in read_parquet_rows(odd_data, name)
        ]
        assert sorted(records, key=repr) == sorted(expected, key=repr)
        keys = [row[schema.names[0]] for row in records]
        assert [line["row_key"] for line in table_lines] == [
            key and str(key) for key in keys
        ]
    assert any("Río" in line["linea"] for line in lines)


def test_export_overwrites_existing_tables(spark, odd_data, empty_data, output):
    export_star_json(spark, odd_data, output)
    assert export_star_json(spark, empty_data, output).isEmpty()
    assert not any(part.read_text() for part in Path(output).glob("*.json/part-*"))
    assert {
        row[1:] for row in collect_tuples(load_json_star(spark, output).counts)
    } == {(0, 0)}


def test_field_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        '{"whole":1,"mixed":1,"real":1.0,"text":"1","flag":true,"nested":{"a":1},"list":[],"":0}',
        '{"whole":-99999999999999999999,"mixed":1e2,"real":null,"spoilt":1,"never":null}',
        r'{"spoilt":"{\"s\\","Whole":"true","twice":"a","twice":1,"nested":{"a":1,"a":2}}',
        '{"whole":"cut off',
        '{"whole":"debris"} x',
        '{"whole":"closes the wrapper"}],"x":[1',
        '{"whole":"closes the wrapper"}],"ended":true} debris',
        '[{"whole":"listed"}]',
        "",
    ]
    files = {
        "a.json": "\n".join(lines),
        "b.json/part-0": '{"x":1}',
        "b.json/part-1": '{"x":[]}',
    }
    assert set(collect_tuples(infer_fields(spark, write_files(tmp_path, files)))) == {
        ("a.json", "whole", "bigint", 2),
        ("a.json", "Whole", "string", 1),
        ("a.json", "mixed", "double", 2),
        ("a.json", "real", "double", 1),
        ("a.json", "text", "string", 1),
        ("a.json", "flag", "boolean", 1),
        ("a.json", "nested", "struct", 2),
        ("a.json", "list", "array", 1),
        ("a.json", "spoilt", "string", 2),
        ("a.json", "never", "string", 0),
        ("a.json", "twice", "bigint", 1),
        ("a.json", "", "bigint", 1),
        ("b.json", "x", "string", 2),
    }


def test_schema_inference_preserves_all_fields(spark, tmp_path, caplog):
    first = {
        "measurement_id": 2**60,
        "real": 1,
        "a.b": True,
        "deep": {"x": [1.5, None]},
        "": "é",
    }
    second = {
        "real": 0.25,
        "Real": "sin dato",
        "fecha_pto": "2021-04-03T00:00:00.000",
        "list": [],
    }
    lines = [
        *map(json.dumps, [first, second, second]),
        '{"Real":0.50}',
        '{"cut":',
        "",
        "[]",
    ]
    files = {
        "fact_mediciones.json": "\n".join(lines),
        "dim_campanas.json/part-0": '{"campaign_id":"null"}\n{"campaign_id":null}',
        "dim_puntos.json": "{}",
        "other.json": '{"ignored":1}',
    }
    with caplog.at_level(logging.INFO, "limnostar"):
        star = load_inferred_json_star(spark, write_files(tmp_path, files))
    rows = [
        (table, key, json.loads(line))
        for table, key, line in collect_tuples(as_json_rows(star))
    ]

    null_record = dict.fromkeys(first | second)
    assert rows == [
        ("dim_puntos", None, {}),
        ("dim_campanas", "null", {"campaign_id": "null"}),
        ("dim_campanas", None, {"campaign_id": None}),
        ("fact_mediciones", str(2**60), null_record | first),
        *[("fact_mediciones", None, null_record | second)] * 2,
        ("fact_mediciones", None, null_record | {"Real": "0.50"}),
    ]
    assert dict(spark.table("mediciones").dtypes)["real"] == "double"
    assert "fact_mediciones has 4 rows" in caplog.text
