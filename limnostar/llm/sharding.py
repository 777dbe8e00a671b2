"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of co-located rows are assigned, largest first, to the least-loaded shard. The algorithm is
sequential, but groups of equal size are interchangeable. A min-heap of shards therefore processes
the histogram of group sizes and computes each shard's quota per size, and a join turns the quotas
into assignments. The number of distinct sizes is at most the square root of twice the corpus size,
and the histogram is streamed, so the result is the exact LPT schedule at any scale.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from limnostar.llm.documents import join_document_rows, row_key
from limnostar.operators.joins import join_lookup
from limnostar.operators.numbering import add_row_numbers
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

_QUOTA_TYPE = pa.struct([("shard", pa.int32()), ("last_turn", pa.int64())])
_SCHEDULE_SCHEMA = pa.schema(
    [("group_size", pa.int64()), ("quotas", pa.list_(_QUOTA_TYPE))]
)


class ShardHeap:
    """A min-heap of shards ordered by load, with ties broken by the lower shard id."""

    def __init__(self, n_shards: int) -> None:
        self._heap = [(0, shard) for shard in range(n_shards)]

    def deal(self, size: int, count: int) -> Counter[int]:
        """Assign each of ``count`` equal-sized groups to the least-loaded shard.

        Returns the number of groups assigned to each shard.
        """
        if size == 0:
            return Counter({self._heap[0][1]: count})
        quotas = self._fill(size, count) if count > len(self._heap) else Counter()
        for _ in range(count - quotas.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            quotas[shard] += 1
        return quotas

    def _fill(self, size: int, count: int) -> Counter[int]:
        """Bulk-assign up to ``count`` groups to bring every shard up to a common target load."""

        def compute_quotas(target: int) -> Counter[int]:
            return +Counter(
                {shard: -((load - target) // size) for load, shard in self._heap}
            )

        target_loads = range(self._heap[0][0], self._heap[0][0] + size * count + 1)
        n_feasible = bisect_right(
            target_loads, count, key=lambda target: compute_quotas(target).total()
        )
        quotas = compute_quotas(target_loads[n_feasible - 1])
        self._heap = [
            (load + size * quotas[shard], shard) for load, shard in self._heap
        ]
        heapq.heapify(self._heap)
        return quotas


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    Returns one row per input row: ``doc_id``, ``size``, the ``carry`` columns, ``shard`` and
    ``slot``. Slots are contiguous from 0 in each shard, and a group's slots are adjacent. Groups of
    equal size are assigned in key order, so the result does not depend on partitioning. Duplicate
    rows and rows with a null id each get a slot. Empty input returns an empty result.

    Args:
        group: Co-location key. Rows with the same value, including null, share a shard. Defaults
            to a hash of the text, with null treated as empty.
        size: A row's load; null or negative values count as 0. Defaults to the text's UTF-8 byte
            length (0 if null) plus ``RECORD_OVERHEAD_BYTES``.
        carry: Small, sortable pass-through columns. Their names must not collide with the other
            output columns.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    if group is None:
        group = unhex(sha2(coalesce("text", lit("")), 256))
    if size is None:
        size = coalesce(octet_length("text"), lit(0)) + RECORD_OVERHEAD_BYTES
    size = greatest(size.cast("long"), lit(0))
    records = materialize(
        documents.select(group.alias("group"), "doc_id", size.alias("size"), *carry)
    )
    columns = records.columns[1:]

    group_assignments = _assign_groups_to_shards(records, n_shards)
    sharded = join_lookup(
        records, group_assignments, ["group"], spread_by="doc_id", null_safe=True
    )
    numbered = add_row_numbers(
        sharded.drop("group"), ["shard", "turn", *columns], "place"
    )
    shard_starts = materialize(
        numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    slot = col("place") - col("first_place")
    return join_lookup(numbered, shard_starts, ["shard"], spread_by="place").select(
        *columns, "shard", slot.alias("slot")
    )


def with_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    assignments = assign_shards(documents, n_shards, carry=[row_key()])
    rows = join_document_rows(assignments, documents, spread_by="slot")
    rows = rows.withColumn("row", col("row").dropFields("shard", "slot"))
    return rows.select("row.*", "shard", "slot")


def write_shards(documents: DataFrame, n_shards: int, output_dir: str) -> DataFrame:
    """Write ``shards.parquet`` partitioned by shard, with consecutive slots in each file."""
    sorted_documents = with_shards(documents, n_shards).orderBy("shard", "slot")
    return write_table(sorted_documents, output_dir, "shards", partition_by=["shard"])


def _assign_groups_to_shards(records: DataFrame, n_shards: int) -> DataFrame:
    """Return each ``group`` with its ``turn`` (size rank, 1 for the largest) and ``shard``."""
    groups = records.groupBy("group").agg(F.sum("size").alias("group_size"))
    groups = groups.withColumn("largest_first", -col("group_size"))
    groups = add_row_numbers(groups, ["largest_first", "group"], "turn")

    def build_schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap, n_assigned = ShardHeap(n_shards), 0
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                shard_counts = sorted(
                    heap.deal(row["group_size"], row["count"]).items()
                )
                row["quotas"] = [
                    (shard, n_assigned := n_assigned + count)
                    for shard, count in shard_counts
                ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEDULE_SCHEMA)

    histogram = groups.groupBy("group_size").count()
    sorted_histogram = histogram.repartition(1).sortWithinPartitions(desc("group_size"))
    quotas = materialize(
        sorted_histogram.mapInArrow(build_schedule, from_arrow_schema(_SCHEDULE_SCHEMA))
    )

    remaining_quotas = F.filter(
        "quotas", lambda quota: quota["last_turn"] >= col("turn")
    )
    scheduled = join_lookup(groups, quotas, ["group_size"], spread_by="turn")
    return materialize(
        scheduled.select("group", "turn", remaining_quotas[0]["shard"].alias("shard"))
    )
