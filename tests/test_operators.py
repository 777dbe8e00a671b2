"""Test the DataFrame operators against brute-force results and on skewed keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from limnostar.operators.components import connected_components
from limnostar.operators.distribution import Distribution
from limnostar.operators.fingerprint import fingerprint
from limnostar.operators.joins import SkewedKeys, join_null_safe, join_lookup
from limnostar.operators.numbering import add_row_numbers, with_running_totals
from limnostar.operators.proximity import cluster_nearby
from limnostar.operators.ranking import first_per_key, last_per_key, top_per_key
from limnostar.operators.sampling import bounded_sample
from limnostar.operators.sketches import approx_distinct_counts
from tests.support import get_executed_plan, collect_tuples


def table(spark, names, rows):
    return spark.createDataFrame(pa.table(dict(zip(names.split(), zip(*rows)))))


def collect_components(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return {frozenset(members) for members in components.values()}


def brute_force_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key).cast("long")).otherwise(
        col("id") % 1001
    )
    return spark.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_under_any_partitioning(
    spark, as_if_large, partitions
):
    sort_keys = random.Random(1).sample(range(-(2**61), 2**61), 500)
    df = table(spark, "place", [(sort_key,) for sort_key in sort_keys]).repartition(
        partitions
    )
    numbered = add_row_numbers(df, ["place"], "number", after=2**40)
    assert sorted(collect_tuples(numbered)) == list(
        enumerate(sorted(sort_keys), start=2**40 + 1)
    )


def test_row_numbers_are_stable_after_filtering(spark, as_if_large):
    numbered = add_row_numbers(spark.range(100), ["id"], "number")
    assert collect_tuples(numbered.filter("id = 57")) == [(58, 57)]


def test_running_totals_match_window_sum_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark, None).withColumn("amount", col("id") % 7)
    window_sum = F.sum("amount").over(Window.partitionBy("key").orderBy(desc("id")))
    totals = with_running_totals(df, ["key"], desc("id"), ["amount"])
    assert fingerprint(totals) == fingerprint(
        df.withColumn("amount_so_far", window_sum)
    )


@pytest.mark.parametrize("fraction", ["0.07", "0.5", "0.75", "1"])
def test_quantiles_are_exact_for_groups_spanning_partitions(
    spark, as_if_large, fraction
):
    rng = random.Random(2)
    values = {
        "dominant": [7 + rng.random() * 1e-9 for _ in range(3000)],
        "ties": [float(rng.randint(-2, 2)) for _ in range(700)],
        "hundred": [float(number) for number in range(100)],
        None: [1.0, 2.0, 3.0, 4.0],
        "single": [-1e300],
    }
    rows = [(key, value, rng.randint(0, 9)) for key in values for value in values[key]]
    rows += [("ties", math.nan, 0), ("ties", None, 0), ("nothing", None, 0)]
    distribution = Distribution(
        table(spark, "key value detail", rows), ["key"], "value", ["detail"]
    )
    expected = [
        (key, sorted(group)[math.ceil(Fraction(fraction) * len(group)) - 1])
        for key, group in values.items()
    ]
    assert Counter(
        collect_tuples(distribution.quantile(float(fraction), "q"))
    ) == Counter(expected)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    df = make_skewed_df(spark, None).unionByName(make_skewed_df(spark, 4))
    lookup = table(
        spark, "key name", [(None, "none"), *((key, f"k{key}") for key in range(800))]
    )
    unsalted = (
        join_null_safe(df, lookup, ["key"], how)
        if null_safe
        else df.join(lookup, "key", how)
    )
    salted = join_lookup(
        df, lookup, ["key"], spread_by="id", how=how, null_safe=null_safe
    )
    assert salted.columns == unsalted.columns
    assert fingerprint(salted) == fingerprint(unsalted)


@pytest.mark.parametrize("key_type", ["int", "double"])
def test_hot_keys_match_when_join_key_types_differ(spark, as_if_large, key_type):
    lookup = spark.range(1001).select(col("id").cast(key_type).alias("key"))
    assert (
        join_lookup(make_skewed_df(spark, 4), lookup, ["key"], spread_by="id").count()
        == 20_000
    )


@pytest.mark.parametrize("hot_key", [4, None])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, hot_key):
    lookup = spark.range(1001).toDF("key")
    joined = join_lookup(
        make_skewed_df(spark, hot_key), lookup, ["key"], spread_by="id", how="left"
    )
    partition_sizes = Counter(collect_tuples(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_only_hot_keys_are_salted_and_salt_count_grows_with_frequency(spark):
    row_id = col("id")
    key = when(row_id < 10_000, -1).when(row_id < 12_000, -2).otherwise(row_id % 100)
    n_salts = SkewedKeys(spark.range(20_000).select(key.alias("key")), ["key"]).salts(
        ["key"]
    )
    salt_counts = dict(
        collect_tuples(spark.range(-2, 100).toDF("key").select("key", n_salts))
    )
    assert salt_counts == {-1: 16, -2: 4, **dict.fromkeys(range(100), 1)}


def test_row_numbers_and_salts_are_stable_after_shuffle_file_loss(spark, as_if_large):
    numbered = add_row_numbers(make_skewed_df(spark, 4), ["id"], "number")
    joined = join_lookup(
        numbered, spark.range(1001).toDF("key"), ["key"], spread_by="id"
    )
    with_partition_id = joined.withColumn("task", spark_partition_id())
    before = sorted(collect_tuples(with_partition_id))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collect_tuples(with_partition_id)) == before


def test_small_lookup_is_broadcast_without_salting(spark):
    joined = join_lookup(
        make_skewed_df(spark, 4), spark.range(9).toDF("key"), ["key"], spread_by="id"
    )
    plan = get_executed_plan(joined)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_bounded_sample_returns_lowest_distinct_hashes(spark):
    df = make_skewed_df(spark, 4).select(
        greatest("key", col("id") % 2 * col("id")).alias("n")
    )
    expected = (
        df.select(xxhash64("n").alias("draw")).distinct().orderBy("draw").limit(20)
    )
    assert collect_tuples(
        bounded_sample(df, xxhash64("n"), 20).select("draw")
    ) == collect_tuples(expected)


def test_first_and_last_per_key_preserve_nulls(spark):
    df = table(spark, "at key text", [(2, None, "b"), (1, None, None), (3, "k", "c")])
    assert set(collect_tuples(first_per_key(df, ["key"], ["at"]))) == {
        (1, None, None),
        (3, "k", "c"),
    }
    assert set(collect_tuples(last_per_key(df, ["key"], ["at"]))) == {
        (2, None, "b"),
        (3, "k", "c"),
    }


def test_top_per_key_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_key(make_skewed_df(spark, 4), ["key"], [col("id")], 5000, "rank")


def test_connected_components_match_brute_force_on_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges = [*chain, *star, (-5, -6), (-6, -5), (2**50, 2**50)]
    nodes = {node for edge in edges for node in edge}
    labels = collect_tuples(connected_components(table(spark, "a b", edges)))
    assert len(labels) == len(nodes)
    assert collect_components(labels) == brute_force_components(nodes, edges)


def test_clusters_match_brute_force_for_dense_points_and_at_exact_radius(spark):
    rng = random.Random(3)
    # Two diagonal lines of points: their bounding boxes overlap, but the gap just exceeds the radius.
    parallel_lines = [
        (t * 0.8 - side * 0.6 * 50.001, t * 0.6 + side * 0.8 * 50.001)
        for side in (0, 1)
        for t in (rng.uniform(0, 60) for _ in range(120))
    ]
    layouts = {
        "scatter": [
            (rng.uniform(-500, 500), rng.uniform(-500, 500)) for _ in range(400)
        ],
        "fronts": parallel_lines,
        "bridged fronts": [*parallel_lines, (0.0, 0.0), (-30.0, 40.0)],
        None: [
            (0.0, 0.0),
            (30.0, 40.0),
            (80.0, 40.0),
            (130.000001, 40.0),
            (-0.0, -1e-300),
        ],
        "copies": [(5.0, 5.0)] * 200,
        "far": [
            (1e300, -1e300),
            (1e300, -1e300),
            (-1e300, 0.0),
            (-1e300, 50.0),
            (1e19, 0.0),
        ],
    }
    rows = [
        (key, *position) for key, positions in layouts.items() for position in positions
    ]
    rows = [(index, *row) for index, row in enumerate(rows)]

    def are_neighbors(a, b):
        dx, dy = a[2] - b[2], a[3] - b[3]
        return a[1] == b[1] and dx * dx + dy * dy <= 2500

    edges = [(a[0], b[0]) for a, b in combinations(rows, 2) if are_neighbors(a, b)]
    clusters = cluster_nearby(
        table(spark, "n key u v", rows), "n", ["key"], ["u", "v"], 50.0
    )
    assert collect_components(collect_tuples(clusters)) == brute_force_components(
        range(len(rows)), edges
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    sizes = [1, 40, 700, 5_000, 200_000]
    df = table(spark, "size", [(size,) for size in sizes]).withColumns(
        {"value": explode(sequence(lit(1), "size")), "gap": lit(None).cast("string")}
    )

    def estimate_counts(source):
        counts = approx_distinct_counts(
            source, ["size"], {"d": "value", "none": "gap"}, "n"
        )
        return sorted(collect_tuples(counts))

    baseline = estimate_counts(df)
    assert all(n == size and abs(d - size) <= 0.03 * size for size, n, d, _ in baseline)
    assert estimate_counts(df.union(df).repartition(5)) == [
        (s, 2 * n, d, 0) for s, n, d, _ in baseline
    ]


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    rows = [(1, "a", None), (2, "b", "c")]
    original = fingerprint(table(spark, "id x y", rows))
    assert fingerprint(table(spark, "id x y", rows[::-1]).repartition(3)) == original
    assert fingerprint(table(spark, "id x y", [(1, None, "a"), rows[1]])) != original
