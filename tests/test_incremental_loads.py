"""Incremental export loads: idempotency, crash recovery and consecutive batches."""

import math
from collections import Counter

import pytest

from limnostar.operators.fingerprint import fingerprint
from limnostar.plans.reports.running_summary import (
    RunningSummary,
    refresh_parameter_summary,
)
from limnostar.plans.star.build import build_star
from limnostar.plans.star.corrections import CurrentReadings, apply_corrections
from limnostar.plans.star.store import (
    StarStore,
    append_export,
    merge_campaigns,
    merge_points,
)
from limnostar.session import temporary_settings
from limnostar.sources.incremental import AppendTable
from limnostar.sources.tables import read_star, read_table
from limnostar.sql_files import duckdb_sql
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    get_file_mtimes,
    get_executed_plan,
    make_table,
    crash_on_nth_call,
    collect_tuples,
)


@pytest.mark.parametrize(
    "job",
    [
        merge_points,
        merge_campaigns,
        append_export,
        apply_corrections,
        refresh_parameter_summary,
    ],
)
def test_reapplying_export_is_a_noop(spark, odd_data, output, job):
    first_fingerprint = fingerprint(job(spark, odd_data, output))
    mtimes = get_file_mtimes(output)
    assert fingerprint(job(spark, odd_data, output)) == first_fingerprint
    assert get_file_mtimes(output) == mtimes


@pytest.mark.parametrize("failing_table", [2, 3])
def test_interrupted_load_completes_on_retry(spark, odd_data, output, failing_table):
    with crash_on_nth_call(AppendTable, "append", failing_table), pytest.raises(
        SimulatedCrash
    ):
        append_export(spark, odd_data, output)
    append_export(spark, odd_data, output)

    query_names = ("merge_points", "merge_campaigns", "append_export")
    for table, name in zip(read_star(spark, output), query_names):
        assert_matches_sql(
            table, odd_data, f"SELECT * EXCLUDE is_new FROM ({duckdb_sql(name)})"
        )


def test_incremental_load_matches_full_build(spark, odd_data, output):
    export_df = read_table(spark, odd_data, "lecturas")
    (median,) = export_df.approxQuantile("fila", [0.5], 0)
    store = StarStore(spark, output)
    store.load_export(export_df.filter(export_df.fila <= median))
    store.load_export(export_df.filter(export_df.fila > median))
    assert list(map(fingerprint, store.read())) == list(
        map(fingerprint, build_star(export_df))
    )


def make_export_df(spark, *values):
    rows = [
        {"fila": n, "parametro": "pH", "otros": value} for n, value in enumerate(values)
    ]
    return make_table(spark, "lecturas", rows)


def test_replayed_export_does_not_revert_correction(spark, output):
    readings = CurrentReadings(spark, output)

    def upsert(*values):
        load = readings.apply(make_export_df(spark, *values))
        return collect_tuples(readings.read(load).select("resultado", "action"))

    assert upsert("1", "7") == [(7, "inserted")]
    assert upsert("8") == [(8, "updated")]
    assert upsert("1", "7") == [(8, "kept")]


def test_history_is_not_reshuffled_after_large_export(spark, odd_data, as_if_large):
    corrected_df = apply_corrections(spark, odd_data)
    assert "Exchange" not in get_executed_plan(corrected_df)
    assert_matches_sql(corrected_df, odd_data, duckdb_sql("apply_corrections"))


def test_broadcast_and_shuffle_upserts_can_be_interleaved(spark, output):
    # Synthetic readings with null keys except for the analyte, and duplicates in source and target.
    existing = [
        (None, 1.0),
        (None, 2.0),
        ("pH", math.nan),
        ("Zinc", 0.0),
        ("Boro", None),
    ]
    common_fields = {"point_id": 1, "tipo_muestra": "otros"}
    measurements = [
        {"measurement_id": n, "parametro": name, "resultado": value, **common_fields}
        for n, (name, value) in enumerate(existing)
    ]
    readings = CurrentReadings(spark, output)
    readings.initialize(
        make_table(spark, "mediciones", measurements * 2),
        make_table(spark, "puntos", [{"point_id": 1}]),
    )

    def upsert(broadcast_threshold, *values):
        rows = [
            {"fila": n, "parametro": name, "otros": v}
            for n, (name, v) in enumerate(values)
        ]
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            return readings.apply(make_table(spark, "lecturas", rows * 2))

    def count_actions(load):
        return Counter(
            collect_tuples(
                readings.read(load).select("parametro", "resultado", "action")
            )
        )

    def expected_actions(**overrides):
        return Counter(
            (name, value, overrides.get(name, "kept")) for name, value in values.items()
        )

    small_load = upsert("10MB", ("pH", "7"))
    large_load = upsert("-1", (None, "2"), ("Zinc", "0"), ("Zinc", "3"), ("Plomo", "4"))
    values = {None: 2, "pH": 7, "Zinc": 3, "Boro": None, "Plomo": 4}
    assert count_actions(small_load) == expected_actions(pH="updated")
    assert count_actions(large_load) == expected_actions(
        Zinc="updated", Plomo="inserted"
    )
    assert count_actions(upsert("-1")) == expected_actions()
    values["Boro"] = 5
    assert count_actions(
        upsert("10MB", ("Boro", "5"), ("Plomo", "4"))
    ) == expected_actions(Boro="updated")


def test_running_summary_aggregates_exports_incrementally(spark, output):
    summary = RunningSummary(spark, output)
    summary.add_export(make_export_df(spark, "1", "2", "ND"))
    summary.add_export(make_export_df(spark, "9"))
    assert collect_tuples(summary.read()) == [("pH", "otros", 3, 4, 9, 1, 1)]
