"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from limnostar.llm.arrays import mix64
from limnostar.llm.jaccard import JaccardJoin, drop_near_duplicates
from limnostar.llm.linking import find_connected_components
from limnostar.llm.prefixes import PrefixScheme
from tests.llm.corpora import (
    mutate_words,
    generate_random_words,
    create_text_df,
    words_of,
)
from tests.support import collect_tuples


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicates():
    """Generate clusters spanning the threshold, a transitive chain, boundary pairs and edge cases."""
    rng = random.Random(7)
    base_doc, passage, chain, long_doc = (
        generate_random_words(rng, size) for size in (90, 40, 400, 15_000)
    )
    word_lists = [mutate_words(rng, base_doc, rng.randrange(6)) for _ in range(150)]
    word_lists += [
        passage + generate_random_words(rng, rng.randrange(16)) for _ in range(80)
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    word_lists += [
        generate_random_words(rng, rng.randrange(40, 90), vocabulary=2)
        for _ in range(60)
    ]
    word_lists += [
        long_doc,
        mutate_words(rng, long_doc, 400),
        mutate_words(rng, long_doc, 900),
    ]
    for size in (4, 8, 16, 64, 128):
        full_doc = generate_random_words(rng, size + 4)
        word_lists += [
            full_doc,
            full_doc[: 3 * size // 4 + 4],
            full_doc[size // 4 + 1 :],
        ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        "One two",
        "one\tTWO",
        "one two one",
        "É",
        "é",
        "",
        "",
        " ",
        None,
        None,
        "a " * 9,
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize("threshold", ["1/2", "3/4", "9/10", "1"])
def test_similar_sets_always_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    scheme = PrefixScheme(Fraction(threshold), (4, 16))
    for _ in range(400):
        n_shared = int(rng.integers(1, 150))
        n_unshared = int(n_shared / scheme.threshold) - n_shared
        tokens = mix64(rng.integers(2**62, size=n_shared + n_unshared))
        # Worst case: unshared tokens are less frequent than shared tokens.
        counts = np.sort(
            rng.choice([2, 5, 20], len(tokens), p=rng.dirichlet([0.3] * 3))
        )
        split = rng.integers(n_unshared // 2 + 1)
        token_sets = []
        for indices in (
            np.r_[:split, n_unshared : len(tokens)],
            np.r_[split : len(tokens)],
        ):
            indices = indices[np.argsort(tokens[indices])]
            token_sets.append(
                (*scheme.arrange(tokens[indices], counts[indices]), len(indices))
            )
        smaller, larger = token_sets
        assert set(scheme.indexed(*smaller)) & set(scheme.probing(*larger))
        assert set(scheme.indexed(*smaller)) <= set(scheme.probing(*smaller))
        assert len(scheme.probing(*larger)) <= 60 * larger[2]


def test_frequent_tokens_are_not_standalone_signatures():
    scheme = PrefixScheme(Fraction(3, 4), (4, 16))
    tokens = np.sort(mix64(np.arange(100)))
    rare, frequent = (
        set(scheme.probing(*scheme.arrange(tokens, np.full(100, count)), 100))
        for count in (2, 9)
    )
    assert rare == set(tokens[:26])
    assert frequent and not frequent & set(tokens)


@pytest.mark.parametrize("options", [{}, {"class_bounds": (2, 8), "block_members": 6}])
def test_matches_brute_force_with_and_without_oversized_buckets(spark, options):
    texts = generate_near_duplicates()
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    similarity = {
        (a, b): len(sets[a] & sets[b])
        / (len(sets[a]) + len(sets[b]) - len(sets[a] & sets[b]))
        for a, b in combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    }
    edges = {pair: value for pair, value in similarity.items() if value >= 0.75}
    canonical_ids = brute_force_components(
        sets, (pair for pair in edges if edges[pair] == 1)
    )
    components = brute_force_components(sets, edges)

    join = JaccardJoin(create_text_df(spark, texts.items()), **options)
    expected = [
        (key, len(sets[key]), canonical_ids[key], components[key])
        for key in sorted(sets)
    ]
    assert sorted(collect_tuples(join.components())) == expected
    expected_pairs = [
        (a, b, edges[a, b])
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(collect_tuples(join.pairs())) == expected_pairs


def test_connected_components_when_graph_exceeds_single_task_limit(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(200), 2)) for _ in range(120)]
    labels_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), 25
    )
    assert dict(collect_tuples(labels_df)) == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )


def test_keeps_one_doc_id_per_component_and_preserves_columns(spark, as_if_large):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    documents_df = create_text_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        1,
        3,
        4,
        None,
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(create_text_df(spark, []))
    assert join.components().count() == join.pairs().count() == 0
