"""Test what plain SQL cannot verify: estimates, iterative algorithms, row order and side outputs."""

import logging
import math
import random
import re
import statistics
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from limnostar.ml.dataset import modelling_table, point_type_frequency
from limnostar.plans.audits.readings import dedup_measurements
from limnostar.plans.export.cleaning import clean_numbers, clean_readings
from limnostar.plans.export.validation import find_misread_numbers, validate_readings
from limnostar.plans.reports.ad_hoc import query_star, sql_over_views
from limnostar.plans.reports.background import background_levels, estimate_background
from limnostar.plans.reports.censoring import estimate_censored_means
from limnostar.plans.reports.coverage import approx_coverage
from limnostar.plans.reports.high_readings import top_readings
from limnostar.plans.reports.summaries import (
    REPORTED_QUANTILES,
    approx_analyte_quantiles,
    exact_result_statistics,
    parameter_summary,
    summarize_results,
)
from limnostar.plans.reports.trends import find_trends
from limnostar.plans.star.harmonization import harmonize_measurements
from limnostar.plans.star.joins import joined_measurements
from limnostar.schemas import ANALYTE_AND_TYPE, ANALYTE_AND_UNIT
from limnostar.sources.tables import read_star
from limnostar.sql_files import duckdb_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    make_table,
    rank_distance,
    run_sql,
    read_parquet_rows,
    collect_tuples,
    write_tables,
)


def make_metal_readings(values_by_analyte):
    readings = [
        (analyte, value)
        for analyte, values in values_by_analyte.items()
        for value in values
    ]
    common_fields = {
        "point_id": 1,
        "tipo_muestra": "metales_totales",
        "unidad_medida_parametro": None,
    }
    return [
        {
            "measurement_id": index,
            "parametro": analyte,
            "resultado": value,
            **common_fields,
        }
        for index, (analyte, value) in enumerate(readings)
    ]


def group_values_by(rows, keys):
    groups = defaultdict(list)
    for row in rows:
        if row["resultado"] is not None and not math.isnan(row["resultado"]):
            groups[get_group_key(row, keys)].append(row["resultado"])
    return groups


def get_group_key(row, keys):
    return tuple(row[key] for key in keys)


@pytest.fixture(scope="module")
def beyond_sketch_size(tmp_path_factory):
    """Write the edge-case measurements plus one group too large for a sketch to hold exactly."""
    rng = random.Random(6)
    large_group = make_metal_readings(
        {"large": [round(rng.lognormvariate(3, 2), 6) for _ in range(150_000)]}
    )
    rows = generate_edge_case_tables()["mediciones"] + large_group
    return write_tables(tmp_path_factory.mktemp("large"), mediciones=rows)


def test_parameter_summary_is_within_tolerance(spark, beyond_sketch_size):
    summary = collect_dicts(parameter_summary(spark, beyond_sketch_size))
    exact = run_sql(
        beyond_sketch_size, duckdb_sql("exact_parameter_summary")
    ).to_pylist()
    exact = {get_group_key(row, ANALYTE_AND_TYPE): row for row in exact}
    values = group_values_by(
        read_parquet_rows(beyond_sketch_size, "mediciones"), ANALYTE_AND_TYPE
    )

    expected_counts = sorted(
        (row["n_registros"] for row in exact.values()), reverse=True
    )
    assert [row["n_registros"] for row in summary] == expected_counts
    for row in summary:
        key = get_group_key(row, ANALYTE_AND_TYPE)
        for measure in ("n_registros", "promedio", "maximo", "minimo"):
            assert row[measure] == pytest.approx(exact[key][measure], rel=0, abs=1e-6)
        group = [round(value, 6) for value in values[key]]
        assert (
            rank_distance(group, row["mediana"], len(group) / 2)
            <= len(group) / 10_000 + 1
        )


def test_exact_statistics_count_rows_with_missing_values(spark, beyond_sketch_size):
    summary = exact_result_statistics(read_star(spark, beyond_sketch_size).measurements)
    assert_matches_sql(
        summary, beyond_sketch_size, duckdb_sql("exact_parameter_summary")
    )


@pytest.mark.parametrize("exact", [False, True])
def test_summary_rounds_half_away_from_zero(spark, exact):
    groups = {"halves": [-0.0000025, 0.0000025], "no values": [None]}
    measurements = make_table(spark, "mediciones", make_metal_readings(groups))
    assert collect_tuples(
        summarize_results(measurements, exact=exact).drop("tipo_muestra")
    ) == [
        ("halves", 2, 0.0, 0.000003, -0.000003, -0.000003),
        ("no values", 1, None, None, None, None),
    ]


def test_approx_quantile_rank_error_is_within_one_percent(spark, beyond_sketch_size):
    keys = [*ANALYTE_AND_TYPE, "unidad_medida_parametro"]
    values = group_values_by(read_parquet_rows(beyond_sketch_size, "mediciones"), keys)
    estimates = collect_dicts(approx_analyte_quantiles(spark, beyond_sketch_size))
    assert len(estimates) == len(values)
    for row in estimates:
        group = values[get_group_key(row, keys)]
        assert row["n_registros"] == len(group)
        for column, fraction in REPORTED_QUANTILES.items():
            assert (
                rank_distance(group, row[column], fraction * len(group))
                <= len(group) / 100 + 1
            )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_coverage_is_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = run_sql(folder, duckdb_sql("exact_coverage")).to_pylist()
    keys = ["parametro", "sample_year", "n_registros"]
    estimates = {
        get_group_key(row, keys): row
        for row in collect_dicts(approx_coverage(spark, folder))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        for column in ("n_points", "n_campaigns"):
            assert estimates[get_group_key(row, keys)][column] == pytest.approx(
                row[column], rel=0.05, abs=3
            )


def brute_force_background(rows):
    metals = [row for row in rows if row["tipo_muestra"] == "metales_totales"]
    for key, values in group_values_by(metals, ANALYTE_AND_UNIT).items():
        history = [[value for value in values if value > 0]]
        while len(set(history[-1])) > 1:
            logs = [math.log(value) for value in history[-1]]
            mean, std = statistics.fmean(logs), statistics.stdev(logs)
            inliers = [
                value
                for value, log in zip(history[-1], logs)
                if abs(log - mean) <= 3 * std
            ]
            if len(inliers) == len(logs):
                break
            history.append(inliers)
        if history[0]:
            yield dict(
                zip(ANALYTE_AND_UNIT, key),
                n_registros=len(history[0]),
                n_kept=len(history[-1]),
                n_rounds=len(history) - 1,
                background=statistics.geometric_mean(history[-1]),
                upper_limit=max(history[-1]),
            )


@pytest.mark.parametrize("values_per_task", [0, 50, 10_000])
def test_sigma_clipping_matches_brute_force_within_and_across_tasks(
    spark, values_per_task
):
    rng = random.Random(8)
    rows = make_metal_readings(
        {
            "cascade": [rng.lognormvariate(0, 1) for _ in range(300)]
            + [1e3, 1e30, 1e300, 1e-9],
            "equal after one": [0.1] * 30 + [50.0],
            "all equal": [0.3] * 5,
            None: [2.0, 0.0, -1.0, math.nan, None],
            "nothing positive": [0.0],
        }
    )
    levels = estimate_background(
        make_table(spark, "mediciones", rows), 3, values_per_task
    )
    assert_same_rows(collect_dicts(levels), list(brute_force_background(rows)))


@pytest.mark.parametrize("data", ["empty_data", "odd_data", "medium_data"])
def test_background_levels_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = list(brute_force_background(read_parquet_rows(folder, "mediciones")))
    assert_same_rows(collect_dicts(background_levels(spark, folder)), expected)


@pytest.mark.parametrize("job", [top_readings, point_type_frequency])
def test_rankings_match_sql_row_order(spark, odd_data, job):
    assert (
        collect_dicts(job(spark, odd_data))
        == run_sql(odd_data, duckdb_sql(job.__name__)).to_pylist()
    )


@pytest.mark.parametrize("n_unjoinable", [0, 200])
def test_top_readings_are_exact_whether_or_not_top_percentile_has_enough_matches(
    spark, as_if_large, tmp_path, n_unjoinable
):
    readings = make_metal_readings(
        {"Plomo": [float(-(index // 3)) for index in range(9000)]}
    )
    for reading in readings[n_unjoinable:]:
        reading["campaign_id"] = "C"
    dimensions = {
        "campanas": [{"campaign_id": "C", "anho": 2020}],
        "puntos": [{"point_id": 1}],
    }
    folder = write_tables(tmp_path, mediciones=readings, **dimensions)
    ids = [row.measurement_id for row in top_readings(spark, folder).collect()]
    assert ids == list(range(n_unjoinable, n_unjoinable + 50))


def test_default_query_matches_plain_star_join_and_isolates_hot_keys(
    spark, as_if_large, tmp_path
):
    keys = (
        [(key, key) for key in range(1500)]
        + [(7, key) for key in range(900)]
        + [(404_404, 3)]
    )
    folder = write_tables(
        tmp_path,
        puntos=[{"point_id": key, "txubigeo": str(key % 50)} for key in range(1400)],
        campanas=[{"campaign_id": str(key), "anho": key % 3} for key in range(2, 1500)],
        mediciones=[
            {"point_id": point, "campaign_id": str(campaign)}
            for point, campaign in keys
        ],
    )
    reference_sql = """
        SELECT anho, count(*) AS n_registros, count(DISTINCT txubigeo) AS n_districts
        FROM mediciones JOIN puntos USING (point_id) JOIN campanas USING (campaign_id)
        GROUP BY anho
    """
    report = sql_over_views(spark, folder).drop("coordinacion", "n_below_limit")
    assert assert_matches_sql(report, folder, reference_sql) == 3
    anti_joins = re.findall(
        r"(\w+Join) \[([a-z_]+).*LeftAnti", get_executed_plan(report)
    )
    assert set(anti_joins) == {
        ("BroadcastHashJoin", key) for key in ("point_id", "campaign_id")
    }


def test_query_star_binds_named_parameters(spark, odd_data):
    query = "SELECT anho FROM campanas WHERE campaign_id = :campaign"
    assert collect_tuples(
        query_star(read_star(spark, odd_data), query, {"campaign": "C0"})
    ) == [(2020,)]


def test_each_raw_row_is_quarantined_or_accepted_exactly_once(spark, odd_data, output):
    reasons = collect_tuples(validate_readings(spark, odd_data, output))
    quarantined = read_parquet_rows(output, "quarantine")
    accepted = read_parquet_rows(output, "accepted")
    stored_reasons = [
        (row["fila"], reason) for row in quarantined for reason in row.pop("reasons")
    ]
    assert sorted(stored_reasons) == sorted(reasons) and accepted
    assert all(row.pop("reasons") == [] for row in accepted)
    assert_same_rows(quarantined + accepted, read_parquet_rows(odd_data, "lecturas"))


def test_find_misread_numbers_flags_wrongly_concatenated_digits(spark):
    misparsed = {
        ("otros", "5 10"): 510,
        ("otros", "2E3"): 23,
        ("otros", "1234 567"): 1234567,
        ("otros", "0,5 mg/m3"): 0.53,
        ("anho", "2020 2021"): 20202021,
    }
    parsed_correctly = [
        "<0,005",
        "1 000",
        "8\u202f500\u202f000,5 m",
        "7 , 5",
        "12 mg/L",
    ]
    parsed_as_null = [("txzona", "18S 0,5"), ("otros", "1e-05"), ("otros", "1.234,5")]
    cells = [
        *misparsed,
        *(("otros", cell) for cell in parsed_correctly),
        *parsed_as_null,
    ]
    export = make_table(
        spark, "lecturas", [{"fila": 1, column: cell} for column, cell in cells]
    )
    assert {
        row[1:3]: row[3] for row in collect_tuples(find_misread_numbers(export))
    } == misparsed


def test_harmonization_overwrites_measurements_and_is_idempotent(spark, tmp_path):
    cases = [
        (("Plomo", "\u00b5g/l", 5.0), ("Plomo", "mg/L", 0.005)),
        (("Plomo", "\u03bcg/L", math.nan), ("Plomo", "mg/L", None)),
        (("PLÓMO", "mg/l", 2.0), ("Plomo", "mg/L", 2.0)),
        ((None, " mg/l", 3.0), (None, " mg/l", 3.0)),
    ]
    columns = [*ANALYTE_AND_UNIT, "resultado"]
    rows = [
        dict(zip(columns, raw), measurement_id=index)
        for index, (raw, _) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, mediciones=rows)
    for _ in range(2):
        harmonize_measurements(spark, folder, output=folder)
        stored = read_star(spark, folder).measurements.orderBy("measurement_id")
        assert collect_tuples(stored.select(columns)) == [
            expected for _, expected in cases
        ]


def test_trend_matches_hand_computed_values(spark):
    values = {
        (2020, 1): [1.0, 9.0],
        (2020, 7): [2.0],
        (2021, 1): [2.0],
        (2022, 1): [5.0],
    }
    rows = [
        reading
        | {"parametro": "Plomo", "fecha_pto": datetime(*reading["parametro"], 15)}
        for reading in make_metal_readings(values)
    ]
    (trend,) = find_trends(make_table(spark, "mediciones", rows)).collect()
    assert trend[3:] == pytest.approx(
        (4, 5, 2.0, 4 / math.sqrt((4 * 3 * 13 - 2 * 1 * 9) / 18))
    )


def test_censored_mean_redistributes_nondetect_weight_to_lower_readings(spark):
    rows = make_metal_readings({"Plomo": [1.0, 3.0, 10.0, 20.0], "Zinc": [2.0, 5.0]})
    for index in (2, 4, 5):
        rows[index]["signo_parametro"] = "<"
    means = sorted(
        collect_tuples(estimate_censored_means(make_table(spark, "mediciones", rows)))
    )
    assert means == [
        ("Plomo", None, 4, 1, 8.5, pytest.approx(6.5)),
        ("Zinc", None, 2, 2, 3.5, 2),
    ]


def test_deduplicated_measurements_are_written(spark, odd_data, output):
    dedup_measurements(spark, odd_data, output)
    expected = run_sql(odd_data, duckdb_sql("dedup_measurements")).to_pylist()
    assert_same_rows(read_parquet_rows(output, "distinct_measurements"), expected)


def test_modelling_table_logs_row_count(spark, odd_data, output, caplog):
    with caplog.at_level(logging.INFO, "limnostar"):
        modelling_table(spark, odd_data, output)
    n_rows = run_sql(odd_data, duckdb_sql("modelling_table")).num_rows
    assert f"has {n_rows} rows" in caplog.text
    assert len(read_parquet_rows(output, "modelling_table")) == n_rows > 0


def test_joined_measurements_are_partitioned_by_year(spark, odd_data, output):
    row_counts = [
        joined_measurements(spark, odd_data, output).count() for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    assert Path(output, "joined_measurements.parquet", "anho=2020").is_dir()


def test_fractional_years_are_logged(spark, tmp_path, caplog):
    rows = [
        {"fila": n, "anho": year} for n, year in enumerate(["2021,5", "2021.0", "0.5"])
    ]
    clean_numbers(spark, write_tables(tmp_path, lecturas=rows))
    assert "2 cells of anho held a fraction" in caplog.text


def test_clean_readings_handles_missing_columns(spark):
    export = make_table(spark, "lecturas", [{"btex": "1"}]).select("btex")
    cleaned = clean_readings(export, ["tipo_muestra", "fecha_pto", "mes_num"])
    assert collect_tuples(cleaned) == [("btex", None, None)]
