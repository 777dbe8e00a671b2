"""Helpers for projecting a corpus to an operator's input columns and joining the results back.

Operators work on their own narrow DataFrames, so their column names cannot collide with the
caller's.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, to_json, unhex

from limnostar.operators.joins import join_lookup
from limnostar.operators.sizing import shuffle_partitions

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Tasks may shrink to this fraction of their maximum size to make use of idle cores.
_MIN_TASK_FRACTION = 1 / 16
_MAX_TASKS_PER_PARTITION = 4


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def task_size(spark: SparkSession, total_size: float, max_size: int) -> int:
    """Return the target size per task: ``max_size``, or less if cores would otherwise be idle."""
    size_per_partition = total_size / shuffle_partitions(spark)
    return math.ceil(
        min(max_size, max(size_per_partition, max_size * _MIN_TASK_FRACTION))
    )


def task_count(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return the number of tasks of :func:`task_size` needed to process ``total_size``."""
    return max(1, math.ceil(total_size / task_size(spark, total_size, max_size)))


def group_round_robin(df: DataFrame, group_column: str, n_groups: int) -> GroupedData:
    """Group by a zero-based ID, partitioning round-robin for a more even spread than hashing."""
    n_tasks = min(
        n_groups, _MAX_TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(n_tasks, group_column).groupBy(group_column)


def drop_documents(documents: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids_to_drop``. Rows with a null ID are kept."""
    ids = ids_to_drop.select(col("doc_id").alias("unwanted_id"))
    return documents.join(ids, col("doc_id") == ids["unwanted_id"], "left_anti")


def row_key() -> Column:
    """Return a hash of all columns, which identifies a row even if its ID is null or not unique."""
    return unhex(sha2(to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)).alias(
        "row_key"
    )


def join_document_rows(
    results: DataFrame, documents: DataFrame, spread_by: str
) -> DataFrame:
    """Join each result to its source document on ``row_key``, adding it as the ``row`` struct."""
    keyed_rows = documents.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return join_lookup(results, keyed_rows, ["row_key"], spread_by=spread_by)
