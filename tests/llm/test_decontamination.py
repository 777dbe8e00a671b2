"""Tests for spaced-seed overlap detection against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from limnostar.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import mutate_words, generate_random_words, create_text_df
from tests.support import collect_tuples


def brute_force_contamination(documents, items, rule):
    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    for item_id, item_text in items:
        item_hashes = hash_words(item_text)
        size = min(rule.window, len(item_hashes))
        max_substitutions = rule.substitutions if size == rule.window else 0
        for doc_id, text in documents:
            doc_hashes = hash_words(text)
            if rule.min_words <= size <= len(doc_hashes):
                pairs = sliding_window_view(doc_hashes, size)[
                    :, None
                ], sliding_window_view(item_hashes, size)
                min_distances = np.not_equal(*pairs).sum(axis=2).min(axis=1)
                if len(starts := np.flatnonzero(min_distances <= max_substitutions)):
                    yield doc_id, item_id, starts[0], starts[
                        -1
                    ] + size, min_distances.min()


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(20, 4, 6), OverlapRule(8, 0, 8)]
)
def test_masks_cover_all_allowed_substitutions(rule):
    for substituted_positions in combinations(range(rule.window), rule.substitutions):
        window = "".join(
            "x" if i in substituted_positions else "#" for i in range(rule.window)
        )
        assert any(re.search(mask.replace("-", "."), window) for mask in rule.masks)


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_join_strategies_match_brute_force(
    spark, as_if_large, max_broadcast_bytes
):
    rng = random.Random(5)
    passages = [generate_random_words(rng, size) for size in (5, 8, 12, 13, 14, 30, 60)]
    passages += [["señal"] * 20, generate_random_words(rng, 40, vocabulary=2)]
    texts = [
        None,
        "",
        " ".join(generate_random_words(rng, 20_000) + passages[5]),
        "SEÑAL!! " * 2000,
    ]
    for _ in range(200):
        passage = rng.choice([*passages, *[passages[4]] * 4])
        passage = mutate_words(rng, passage, rng.randrange(5))[rng.randrange(3) :]
        words = (
            generate_random_words(rng, rng.randrange(9))
            + passage
            + generate_random_words(rng, rng.randrange(9))
        )
        texts.append(rng.choice([" ", ", ", "\n", "’ "]).join(words).title())
    documents = [*enumerate(texts)]
    items = [*enumerate([*map(" ".join, passages), None, ""])]

    input_dfs = create_text_df(spark, documents), create_text_df(
        spark, items * 2, "item_id"
    )
    actual = collect_tuples(
        find_overlaps(*input_dfs, max_broadcast_bytes=max_broadcast_bytes)
    )
    assert sorted(actual) == sorted(
        brute_force_contamination(documents, items, OverlapRule())
    )
    assert {row[-1] for row in actual} == {0, 1, 2}


def test_flag_and_drop_handle_nulls_and_duplicates(spark):
    passage = " ".join(generate_random_words(random.Random(1), 13))
    documents_df = create_text_df(
        spark, [(1, passage), (1, passage), (None, passage), (2, None)]
    )
    benchmark_df = create_text_df(
        spark, [(7, passage), (8, passage), (None, passage)], "item_id"
    )
    flags = sorted(
        collect_tuples(flag_contaminated(documents_df, benchmark_df)), key=str
    )
    assert flags == [(1, True, 2), (1, True, 2), (2, False, 0), (None, False, 0)]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {2, None}


def test_handles_empty_inputs(spark):
    rows = [(1, "some words " * 10)]
    assert (
        find_overlaps(
            create_text_df(spark, []), create_text_df(spark, rows, "item_id")
        ).count()
        == 0
    )
    assert (
        find_overlaps(
            create_text_df(spark, rows), create_text_df(spark, [], "item_id")
        ).count()
        == 0
    )
