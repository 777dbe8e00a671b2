"""Test the streaming jobs with out-of-order input, mid-batch failures and restarts."""

import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from limnostar.plans.reports.high_readings import compute_analyte_thresholds
from limnostar.schemas import LOCATION_COLUMNS
from limnostar.sources.incremental import AppendTable
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_star
from limnostar.sql_files import duckdb_sql
from limnostar.streaming.alerts import AlertsJob
from limnostar.streaming.job import ROCKSDB_STATE_STORE_CONF, stream_table
from limnostar.streaming.loading import (
    CampaignsJob,
    StarLoadJob,
    TypedReadingsJob,
    stream_star_load,
)
from limnostar.streaming.reports import (
    DailyCountsJob,
    SummaryJob,
    TopReadingsJob,
    stream_parameter_summary,
)
from limnostar.streaming.seen import DailyDedupIndex
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    crash_on_nth_call,
    read_parquet_rows,
)


@pytest.fixture
def arrivals(spark, odd_data, tmp_path):
    """Return a factory that streams the first `n_files` of a shuffled edge-case table's 3 files."""

    def make_stream(table_name, n_files):
        rows = read_parquet_rows(odd_data, table_name)
        random.Random(9).shuffle(rows)
        folder = tmp_path / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        for index in range(len(list(folder.iterdir())), n_files):
            pq.write_table(
                make_arrow_table(table_name, rows[index::3]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(folder / f"{index}.parquet")
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return make_stream


def run_with_crash_and_restart(job, arrivals, table_name):
    """Crash once the second batch is written but not checkpointed, then restart with a third file."""
    with crash_on_nth_call(job, "store", 2, after=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(arrivals(table_name, 2))
    return job.catch_up(arrivals(table_name, 3))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (CampaignsJob, "lecturas", "counted_campaigns"),
        (SummaryJob, "mediciones", "exact_parameter_summary"),
        (DailyCountsJob, "mediciones", "daily_readings"),
    ],
)
def test_stateful_jobs_resume_after_crash(
    spark, odd_data, output, arrivals, job, table, statement
):
    original_conf = {key: spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF}
    result = run_with_crash_and_restart(job(spark, output), arrivals, table)
    assert_matches_sql(result, odd_data, duckdb_sql(statement))
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf


def test_dedup_index_reads_only_requested_days(spark, output):
    days = [date(2021, 4, 3), date(2021, 4, 4), date(2015, 1, 1), None]
    df = spark.createDataFrame(
        [(day, str(day).encode()) for day in days], ["dia", "digest"]
    )
    dedup_index = DailyDedupIndex(spark, output)
    assert [
        dedup_index.add(load_name, df).count()
        for load_name in ("first", "first", "second")
    ] == [4, 4, 0]

    entries = dedup_index.read([days[0], None, date(2030, 1, 1)])
    assert {row.dia for row in entries.collect()} == {days[0], None}
    assert {file.split("/")[-2] for file in entries.inputFiles()} == {
        "month=2021-04",
        "month=none",
    }
    assert "In(dia, [2021-04-03,2030-01-01])" in get_executed_plan(entries)


def test_each_row_is_typed_or_rejected_exactly_once(spark, odd_data, output, arrivals):
    job = TypedReadingsJob(spark, output)
    typed = run_with_crash_and_restart(job, arrivals, "lecturas")
    assert_matches_sql(typed, odd_data, duckdb_sql("typed_readings"))
    accepted_ids = {row.fila for row in typed.collect()}
    expected_rejects = [
        row
        for row in read_parquet_rows(odd_data, "lecturas")
        if row["fila"] not in accepted_ids
    ]
    assert_same_rows(collect_dicts(job.set_aside.read()), expected_rejects)


def test_top_readings_job_resumes_after_crash(spark, odd_data, output, arrivals):
    star = read_star(spark, odd_data)
    job = TopReadingsJob(spark, output, star.points, star.campaigns)
    result = run_with_crash_and_restart(job, arrivals, "mediciones")
    assert_matches_sql(result, odd_data, duckdb_sql("top_readings"))


def test_each_alert_is_emitted_exactly_once(spark, odd_data, output, arrivals):
    thresholds = materialize(
        compute_analyte_thresholds(read_star(spark, odd_data).measurements)
    )
    alerts = run_with_crash_and_restart(
        AlertsJob(spark, output, thresholds), arrivals, "lecturas"
    )
    assert_matches_sql(alerts, odd_data, duckdb_sql("high_alerts"))


def assert_facts_match_export(facts, folder):
    """Assert the facts match the cleaned export, with one point ID per location; return the IDs."""
    readings = facts.drop("point_id")
    statement = (
        f"SELECT {', '.join(readings.columns)} FROM ({duckdb_sql('cleaned_readings')})"
    )
    assert_matches_sql(readings, folder, statement)
    ids_by_location = defaultdict(set)
    for row in facts.collect():
        ids_by_location[tuple(row[column] for column in LOCATION_COLUMNS)].add(
            row.point_id
        )
    point_ids = [point_id for ids in ids_by_location.values() for point_id in ids]
    assert len(point_ids) == len(set(point_ids)) == len(ids_by_location)
    return point_ids


def test_point_ids_are_stable_after_crash_between_point_and_fact_writes(
    spark, odd_data, output, arrivals
):
    job = StarLoadJob(spark, output)
    with crash_on_nth_call(AppendTable, "append", 4), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(arrivals("lecturas", 2))
    points_before_restart = job.star.points.read()
    assert (
        job.facts.read().join(points_before_restart, "point_id", "left_anti").isEmpty()
    )

    point_ids = assert_facts_match_export(
        job.catch_up(arrivals("lecturas", 3)), odd_data
    )
    assert job.star.points.read().count() == len(point_ids)
    assert points_before_restart.exceptAll(job.star.points.read()).isEmpty()


def test_single_file_table_can_be_streamed(spark, small_data):
    assert_facts_match_export(stream_star_load(spark, small_data), small_data)
    summary = stream_parameter_summary(spark, small_data)
    assert_matches_sql(summary, small_data, duckdb_sql("exact_parameter_summary"))


def test_running_job_picks_up_new_files(spark, odd_data, output, arrivals):
    job = SummaryJob(spark, output)
    query = job.start(arrivals("mediciones", 1), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        arrivals("mediciones", 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), odd_data, duckdb_sql("exact_parameter_summary"))
