"""Check every job with an exact SQL equivalent against its DuckDB reference query."""

from pathlib import Path

import pytest

import limnostar
from limnostar.catalog import find_jobs
from limnostar.plans.reports.ad_hoc import EFFORT_PER_OFFICE_SQL
from limnostar.sql_files import duckdb_sql
from tests.support import assert_matches_sql, collect_dicts

JOBS = find_jobs()
SQL_FILES = {path.stem for path in Path(limnostar.__file__).parent.rglob("*.sql")}
STATEMENTS = {
    **{name: duckdb_sql(name) for name in JOBS if name in SQL_FILES},
    "sql_over_views": EFFORT_PER_OFFICE_SQL,
    "stream_campaigns": duckdb_sql("counted_campaigns"),
    "stream_clean_readings": duckdb_sql("typed_readings"),
    "stream_daily_readings": duckdb_sql("daily_readings"),
    "stream_high_alerts": duckdb_sql("high_alerts"),
    "stream_top_readings": duckdb_sql("top_readings"),
}
# Reports that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "cleaning_losses": 15,
    "feature_scales": 4,
    "modelling_losses": 7,
    "row_counts": 3,
    "star_integrity": 6,
    "table_profile": 62,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), small_data, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_data, as_if_large, name
):
    assert (
        assert_matches_sql(JOBS[name](spark, odd_data), odd_data, STATEMENTS[name]) > 0
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_empty_input_returns_no_rows_or_zero_counts(spark, empty_data, name):
    rows = collect_dicts(JOBS[name](spark, empty_data))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0 for row in rows for key, value in row.items() if key.startswith("n_")
    )
