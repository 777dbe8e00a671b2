"""Tests for shard assignment against a greedy reference that assigns one group at a time."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from limnostar.llm.sharding import ShardHeap, assign_shards, write_shards
from tests.llm.corpora import create_text_df
from tests.support import collect_tuples


def allocate_quotas_greedily(loads, size, count):
    quotas = Counter()
    for _ in range(count):
        shard = loads.index(min(loads))
        loads[shard] += size
        quotas[shard] += 1
    return quotas


@given(st.integers(1, 7), st.dictionaries(st.integers(0, 300), st.integers(1, 60)))
def test_bulk_allocation_matches_sequential_allocation(n_shards, histogram):
    heap, loads = ShardHeap(n_shards), [0] * n_shards
    for size, count in sorted(histogram.items(), reverse=True):
        assert heap.deal(size, count) == allocate_quotas_greedily(loads, size, count)


def test_assignment_matches_greedy_reference_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(4)
    texts = [f"{index:03}" + "é" * rng.randrange(12) ** 2 for index in range(400)]
    rows = [
        *enumerate(texts + ["copy"] * 200 + [None, None, "", "x" * 9000]),
        (0, texts[0]),
    ]
    rows.append((None, "no id"))
    documents_df = create_text_df(spark, rows)
    assignments = collect_tuples(assign_shards(documents_df, 5))
    assert set(collect_tuples(assign_shards(documents_df.repartition(7), 5))) == set(
        assignments
    )
    assert Counter(row[0] for row in assignments) == Counter(row[0] for row in rows)

    loads = [0] * 5
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    for doc_id, size, shard, slot in assignments:
        text = dict(rows)[doc_id] or ""
        assert size == len(text.encode()) + 8
        loads[shard] += size
        group_sizes[text] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    expected_loads = [0] * 5
    for size in sorted(group_sizes.values(), reverse=True):
        allocate_quotas_greedily(expected_loads, size, 1)
    assert loads == expected_loads
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_custom_group_and_size_columns_handle_nulls(spark):
    documents_df = create_text_df(spark, [(9, "a"), (4, None), (3, None), (None, "b")])
    assignments_df = assign_shards(
        documents_df, 2, group=col("text"), size=col("doc_id")
    )
    assert set(collect_tuples(assignments_df)) == {
        (9, 9, 0, 0),
        (3, 3, 1, 0),
        (4, 4, 1, 1),
        (None, 0, 1, 2),
    }


def test_write_shards_preserves_all_rows(spark, output):
    rows = [(1, "a"), (1, "a"), (1, "other"), (None, "a"), (2, None), (3, "")]
    documents_df = create_text_df(spark, rows)
    stored_df = write_shards(documents_df.withColumn("shard", lit("old")), 3, output)
    assert stored_df.columns == [*documents_df.columns, "shard", "slot"]
    assert Counter(collect_tuples(stored_df.drop("shard", "slot"))) == Counter(
        collect_tuples(documents_df)
    )
    assert len(set(collect_tuples(stored_df.select("shard", "slot")))) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_text_df(spark, []), 24).count() == 0
