"""Test the CSV to star schema ETL and its downstream stages on synthetic input files."""

import json
from pathlib import Path

import pytest

from limnostar.ml.dataset import modelling_rows
from limnostar.ml.training import ModelSettings
from limnostar.plans import full_run
from limnostar.plans.full_run import run_pipeline
from limnostar.plans.reports.high_readings import highest_readings
from limnostar.plans.reports.summaries import summarize_results
from limnostar.plans.star.etl import csv_to_star
from limnostar.plans.star.joins import flatten_star
from limnostar.sources import json_star
from tests.support import (
    SimulatedCrash,
    crash_on_nth_call,
    read_parquet_rows,
    collect_tuples,
    write_files,
)

DELIVERY = """\
CUC,ANHO,MES,Punto Muestreo,TIPO-PUNTO,COORD. NORTE,COORD. ESTE,Parámetro,Otros,Metales Totales
camp1,2021,Setiembre,pt1," Río ",8500000,300000,Plomo,-,"<0,005"
camp1,2022,Octubre,pt1,Río,8500000,300000,Plomo,,"0,015"
camp2,2019,ENERO,pt2,-,8600000,310000,Plomo,,0.04
camp2,2019,ENERO,pt2,-,8600000,310000,pH,"7,2",9
camp3,2020,Marzo,pt3,Laguna,8700000,320000,Plomo,,ND
-,2020,Abril,pt1,Río,8500000,300000,Plomo,,0.1
camp4,2020,Abr,pt4,Laguna,8800000,330000,Zinc,,0
camp9,2020,Abril,pt9,Laguna,8800000,330000,Zinc,,0,5
camp5,2023,mayo,pt5,Río,-,340000,Zinc,,2
"""
DELIVERIES = {
    "a.csv": "Punto muestreo,Otros\npt7,1\n",
    "b.csv": DELIVERY,
    "c.csv": "CUC,Otros\ncamp8,1\n",
}
SMALL_MODEL_SETTINGS = ModelSettings(max_iterations=3, n_trees=3, max_depth=2)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("deliveries"), DELIVERIES)


@pytest.fixture(scope="module")
def star_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("star"))


@pytest.fixture(scope="module")
def star(spark, deliveries, star_folder):
    return csv_to_star(spark, deliveries, star_folder)


def test_rows_with_values_become_measurements_with_sequential_ids(star):
    columns = ["measurement_id", "campaign_id", "point_id", "tipo_muestra", "resultado"]
    assert sorted(collect_tuples(star.measurements.select(columns))) == [
        (1, "camp1", 1, "metales_totales", 0.005),
        (2, "camp1", 1, "metales_totales", 0.015),
        (3, "camp2", 2, "metales_totales", 0.04),
        (4, "camp2", 2, "otros", 7.2),
        (5, None, 1, "metales_totales", 0.1),
        (6, "camp4", 3, "metales_totales", 0.0),
        (7, "camp5", 4, "metales_totales", 2.0),
    ]


def test_dimensions_use_first_occurrence_of_each_key(star):
    points = star.points.select("point_id", "punto_muestreo")
    assert sorted(collect_tuples(points)) == [
        (1, "pt1"),
        (2, "pt2"),
        (3, "pt4"),
        (4, "pt5"),
    ]
    assert set(
        collect_tuples(star.campaigns.select("campaign_id", "anho", "mes_num"))
    ) == {
        ("camp1", 2021, 9),
        ("camp2", 2019, 1),
        (None, 2020, 4),
        ("camp4", 2020, None),
        ("camp5", 2023, 5),
    }
    assert flatten_star(star).count() == 7


def test_reports_run_on_stored_star_schema(star):
    assert collect_tuples(summarize_results(star.measurements)) == [
        ("Plomo", "metales_totales", 4, 0.04, 0.1, 0.005, 0.015),
        ("Zinc", "metales_totales", 2, 1, 2, 0, 0),
        ("pH", "otros", 1, 7.2, 7.2, 7.2, 7.2),
    ]
    assert [row.measurement_id for row in highest_readings(star).collect()] == [
        7,
        2,
        1,
        6,
    ]
    point_types = modelling_rows(star).select("measurement_id", "tipo_punto")
    assert sorted(collect_tuples(point_types)) == [
        (1, "Río"),
        (2, "Río"),
        (3, "DESCONOCIDO"),
        (6, "Laguna"),
    ]


def test_rejected_files_and_records_are_reported(star, star_folder):
    reason_by_file = {
        row["archivo"]: row["reason"]
        for row in read_parquet_rows(star_folder, "refused_files")
    }
    assert reason_by_file == {
        "a.csv": "no_campaign_column",
        "c.csv": "no_location_column",
    }
    (rejected,) = read_parquet_rows(star_folder, "rejected_records")
    assert rejected["archivo"] == "b.csv" and rejected["texto"].startswith("camp9")


def read_json_lines_output(folder, table):
    parts = Path(folder, f"{table}.json").glob("part-*")
    return sorted(
        line for part in parts for line in part.read_text("utf-8").splitlines()
    )


def test_json_output_has_explicit_nulls_and_unescaped_accents(star, star_folder):
    first_line = read_json_lines_output(star_folder, "dim_puntos")[0]
    assert '"Río"' in first_line and json.loads(first_line)["txzona"] is None


def test_failed_rerun_leaves_existing_star_schema_intact(
    spark, star, star_folder, tmp_path
):
    before = {
        table: read_json_lines_output(star_folder, table)
        for table in json_star.JSON_TABLES
    }
    new_input = write_files(tmp_path, {"a.csv": "cuc,txzona,otros\nc,18,1"})
    with crash_on_nth_call(json_star, "write_json_lines", 3), pytest.raises(
        SimulatedCrash
    ):
        csv_to_star(spark, new_input, star_folder)
    assert {
        table: read_json_lines_output(star_folder, table) for table in before
    } == before


def test_pipeline_resumes_from_failed_stage(spark, deliveries, output):
    with crash_on_nth_call(full_run, "modelling_rows"), pytest.raises(SimulatedCrash):
        run_pipeline(spark, deliveries, output, "trial", SMALL_MODEL_SETTINGS)
    with crash_on_nth_call(full_run, "csv_to_star"), crash_on_nth_call(
        full_run, "highest_readings"
    ):
        row_counts = run_pipeline(
            spark, deliveries, output, "trial", SMALL_MODEL_SETTINGS
        )

    assert dict(collect_tuples(row_counts)) == {
        "dim_puntos": 4,
        "dim_campanas": 5,
        "fact_mediciones": 7,
        "parameter_summary": 3,
        "top_readings": 4,
        "modelling_table": 4,
        "compare_models": 2,
    }
    assert {row["run_tag"] for row in read_parquet_rows(output, "compare_models")} == {
        "trial"
    }
    with pytest.raises(ValueError, match="another run"):
        run_pipeline(spark, deliveries, output, "other", SMALL_MODEL_SETTINGS)


def test_pipeline_without_valid_rows_writes_empty_outputs(spark, tmp_path, output):
    invalid_input = write_files(tmp_path / "in", {"a.csv": DELIVERIES["a.csv"]})
    assert [
        n_rows
        for _, n_rows in collect_tuples(run_pipeline(spark, invalid_input, output))
    ] == [0] * 7
