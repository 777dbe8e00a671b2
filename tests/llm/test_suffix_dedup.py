"""Tests for the run-length index and substring deduplication against brute-force references."""

import os
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnostar.llm.batches import unpack_column
from limnostar.llm.run_length_index import RunLengthIndex
from limnostar.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import generate_overlapping_corpus, create_text_df
from tests.support import collect_tuples


def build_index(texts):
    return RunLengthIndex(*unpack_column(pa.array(texts, pa.binary()), np.uint8))


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_mask[offset : offset + length] = [True] * length
            seen.add(data[offset : offset + length])
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (len(data), sum(duplicate_mask), spans, deduped)
    return results


@given(st.lists(st.text("\0aaab", max_size=40).map(str.encode), min_size=1, max_size=4))
def test_index_matches_naive_suffix_array(texts):
    texts = texts * 2
    suffixes = [text[pos:] for text in texts for pos in range(len(text) + 1)]
    prev_symbols = [
        text[pos - 1] if pos else -1 for text in texts for pos in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)

    index = build_index(texts)
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        prev_symbols[pos] for pos in suffix_array
    ]
    assert index.last_samples.tolist() == [
        suffix_array[end - 1] for end in np.cumsum(index.run_lengths)
    ]
    ((_, matches, lengths),) = index.matching_statistics()
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert matches[pos] == prev_pos
        assert lengths[pos] == len(
            os.path.commonprefix([suffixes[prev_pos], suffixes[pos]])
        )


def test_duplicate_texts_add_few_runs():
    text = bytes(np.random.default_rng(0).integers(97, 123, 500, dtype=np.uint8))
    assert (
        len(build_index([text] * 100).run_lengths)
        < len(build_index([text]).run_lengths) + 100
    )


@pytest.mark.parametrize(
    "length, home_bytes", [(100, 1 << 20), (100, 4000), (21, 1500)]
)
def test_dedup_matches_brute_force_with_and_without_bucket_splitting(
    spark, length, home_bytes
):
    texts = generate_overlapping_corpus(length + home_bytes, unit=length // 5)
    rows = collect_tuples(
        remove_repeated_bytes(create_text_df(spark, texts.items()), length, home_bytes)
    )
    assert len(rows) == len(texts)
    assert {row[0]: row[1:] for row in rows} == brute_force_dedup(texts, length)


def test_dedup_handles_edge_case_rows(spark, as_if_large):
    rows = (
        [(1, "abcd")] * 2
        + [(2, "xabcdy")] * 2
        + [(None, "abcd"), (3, "zzzzz"), (4, "cdxa")]
    )
    assert sorted(
        collect_tuples(remove_repeated_bytes(create_text_df(spark, rows), 4)), key=str
    ) == [
        *[(1, 4, 0, [], b"abcd")] * 2,
        *[(2, 6, 4, [(1, 5)], b"xy")] * 2,
        (3, 5, 4, [(1, 5)], b"z"),
        (4, 4, 0, [], b"cdxa"),
        (None, 4, 0, [], b"abcd"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_text_df(spark, [])).count() == 0
