"""Tests for water-filling allocation and sampling against an exact rational reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from limnostar.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    water_fill,
)
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, words_of
from tests.support import get_executed_plan, collect_tuples

# Sorted by code point. The last two strings would sort differently in UTF-16.
SOURCES = ["", "B", "a", "b", "hot", "no words", "é", "Ａ", "\U0001f30a", None]


def make_documents_df(spark, rows):
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    return documents_df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMN_NAMES, "weight"], lit("extra"))
    )


def compute_expected_targets(sizes, weights, budget_ratio, max_epochs):
    targets = {}
    budget = Fraction(budget_ratio) * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if level * weights[source] > max_epochs * sizes[source]
        ]
        for source in capped or remaining:
            targets[source] = min(level * weights[source], max_epochs * sizes[source])
    return targets


@pytest.mark.parametrize("budget_ratio", [0.25, 1.875, 3])
def test_targets_match_reference_after_repeated_capping(spark, budget_ratio):
    sizes = {source: 3**source for source in range(8)}
    weights = {source: 1 + source % 3 for source in sizes}
    rows = [(source, float(weights[source]), sizes[source]) for source in sizes]
    sources_df = spark.createDataFrame(
        rows, "source long, weight double, source_size long"
    )
    targets = dict(
        collect_tuples(
            water_fill(sources_df, budget_ratio, 2).select("source", "target")
        )
    )
    assert targets == pytest.approx(
        compute_expected_targets(sizes, weights, budget_ratio, 2)
    )


def test_each_source_is_sampled_within_half_a_document_of_target(spark, as_if_large):
    rng = random.Random(6)
    sources = [source for source in SOURCES if source != "no words"] * 25 + [
        "hot"
    ] * 300
    rows = [
        (doc_id, "w w\t" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "a b", "a"),
        (-1, None, "no words"),
        (-2, "w " * 3000, "B"),
    ]
    documents_df = make_documents_df(spark, rows)
    weights_df = assign_cyclic_weights(documents_df, (5, 2, 1))
    plan_df = plan_mix(documents_df, weights_df, 1.5, 2)
    plan_rows = plan_df.collect()

    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 4)), 1.5, 2)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.repeats - row.target / max(1, row.source_size)) < 1
        assert row.taken == row.repeats * row.size <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert len(plan_rows) == len(rows)
    for source in SOURCES:
        max_doc_size = max(row.size for row in plan_rows if row.source == source)
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_size / 2

    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)
    repartitioned_rows = plan_mix(
        documents_df.repartition(5), weights_df, 1.5, 2
    ).collect()
    reseeded_rows = plan_mix(documents_df, weights_df, 1.5, 2, seed=1).collect()
    assert Counter(repartitioned_rows) == Counter(plan_rows) != Counter(reseeded_rows)


def test_mix_repeats_full_rows_and_skips_unweighted_sources(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, "d", "x"),
        (3, "e", "y"),
    ]
    documents_df = make_documents_df(spark, rows)
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("x", None)], "source string, weight double"
    )
    mixed_df = mix_documents(documents_df, weights_df, budget_ratio=5, max_epochs=3)
    assert mixed_df.columns == documents_df.columns
    assert Counter(collect_tuples(mixed_df)) == Counter(
        collect_tuples(documents_df.filter("source IS NULL")) * 3
    )


def test_handles_empty_input(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        mix_documents(
            documents_df, assign_cyclic_weights(documents_df, [1]), 1.5, 2
        ).count()
        == 0
    )
