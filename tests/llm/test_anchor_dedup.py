"""Tests for passage deduplication against a brute-force reference."""

from itertools import groupby

import pytest

from limnostar.llm.anchor_dedup import remove_repeated_passages
from tests.llm.corpora import generate_overlapping_corpus, create_text_df, words_of
from tests.support import collect_tuples


def brute_force_dedup(texts, window):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = [False] * len(words)
        for i, passage in enumerate(windows):
            if passage in seen:
                removed[i : i + window] = [True] * window
        seen.update(windows)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        retained_words = [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
        results[doc_id] = (len(words), sum(removed), spans, retained_words)
    return results


@pytest.mark.parametrize("window, home_bytes", [(50, 1 << 20), (50, 4000), (7, 1500)])
def test_matches_brute_force_with_and_without_bucket_splitting(
    spark, window, home_bytes
):
    texts = generate_overlapping_corpus(window + home_bytes, unit=window)
    rows = collect_tuples(
        remove_repeated_passages(
            create_text_df(spark, texts.items()), window, home_bytes
        )
    )
    actual = {doc_id: (*stats, words_of(text)) for doc_id, *stats, text in rows}
    assert len(rows) == len(texts)
    assert actual == brute_force_dedup(texts, window)


def test_handles_edge_case_rows_and_preserves_whitespace(spark, as_if_large):
    rows = [(1, "a b c a b c")] * 2 + [(2, "x\n\na  b\tc\ny")] * 2
    rows += [(None, "a b c"), (3, "A b c")]
    assert sorted(
        collect_tuples(remove_repeated_passages(create_text_df(spark, rows), 3)),
        key=str,
    ) == [
        *[(1, 6, 0, [], "a b c a b c")] * 2,
        *[(2, 5, 3, [(1, 4)], "x\n\n\ny")] * 2,
        (3, 3, 0, [], "A b c"),
        (None, 3, 0, [], "a b c"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_text_df(spark, [])).count() == 0
