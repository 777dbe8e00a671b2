"""Helpers for building small tables and comparing results."""

import math
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from limnostar.schemas import TABLE_SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_nth_call(target, attribute, call_number=1, after=False):
    """Return a patch that makes a function raise ``SimulatedCrash`` on its n-th call.

    If ``after`` is true, the original function runs before the exception is raised.
    """
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, attribute, wrapper)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_table(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write every table in ``TABLE_SCHEMAS`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_files(directory, files):
    """Write text or bytes to paths relative to ``directory`` and return the directory path."""
    for relative_path, content in files.items():
        path = Path(directory, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(query).to_arrow_table()


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def apply_to_cells(spark, column_fn, cells):
    """Apply a column function to each string in ``cells`` and return the results."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(cells, pa.string())}))
    return [row[0] for row in df.select(column_fn(df.cell)).collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_executions(spark, action):
    """Return the number of Spark SQL executions triggered by ``action``."""

    def probe_execution_id():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        return status_store.executionsList().last().executionId()

    start_id = probe_execution_id()
    action()
    return probe_execution_id() - start_id - 1


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got.keys() == wanted.keys()
        assert all(
            _close(got[name], wanted[name]) for name in got
        ), f"{got} != {wanted}"


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` matches the DuckDB query's columns and rows, and return the row count."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())
    return expected.num_rows


def rank_distance(values, candidate, target_rank):
    """Return the distance from ``target_rank`` to the closest rank of ``candidate``.

    Ranks are 1-based positions in ascending order, so tied values span a range of ranks.
    """
    min_rank = sum(value < candidate for value in values) + 1
    max_rank = sum(value <= candidate for value in values)
    assert min_rank <= max_rank, f"{candidate} is not one of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_keys, [
        f"{value + 0.0:.8e}" for value in values if isinstance(value, float)
    ]


def _close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
