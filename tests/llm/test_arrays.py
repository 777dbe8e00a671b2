"""Tests for task-level primitives against pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnostar.llm.arrays import (
    HashLookupTable,
    distinct_per_row,
    mix64,
    lengths_to_offsets,
    sliding_reduce,
    window_hashes,
)
from limnostar.llm.batches import rebatch_by_group
from limnostar.llm.census import DistributedKeyCounter
from limnostar.llm.tokens import split_words
from tests.llm.corpora import generate_overlapping_corpus, create_text_df, words_of
from tests.support import get_executed_plan, collect_tuples

SMALL_NUMBERS = st.lists(st.integers(0, 3), max_size=30)


@given(st.lists(st.none() | st.text("ab\0é \x1c \t\n\x0b\r", max_size=40), max_size=6))
def test_split_words_tokenizes_and_hashes_by_bytes(texts):
    tokens = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    indices = np.arange(len(tokens))
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert tokens.cut(indices, indices + 1).to_pylist() == [
        word.encode() for word in words
    ]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


@given(SMALL_NUMBERS, st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(symbols, size):
    hashes = window_hashes(mix64(np.array(symbols, dtype=np.int64)), size)
    windows = [tuple(symbols[i : i + size]) for i in range(len(symbols))]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@given(SMALL_NUMBERS, st.integers(1, 12))
def test_sliding_minimum(values, size):
    expected = [min(values[i : i + size]) for i in range(len(values))]
    assert sliding_reduce(np.minimum, np.array(values), size).tolist() == expected


@given(st.lists(SMALL_NUMBERS, max_size=5))
def test_distinct_values_per_row(rows):
    values, offsets = distinct_per_row(
        np.array(sum(rows, [])), lengths_to_offsets([*map(len, rows)])
    )
    actual = [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [sorted(set(row)) for row in rows]


@given(
    st.dictionaries(st.integers(0, 500), st.integers(0, 9)),
    st.lists(st.integers(0, 500)),
)
def test_hash_lookup_table_matches_dict(entries, lookup_keys):
    keys = np.array(sorted(entries), dtype=np.uint64)
    table = HashLookupTable(
        keys, np.array([entries[key] for key in keys], dtype=np.int64)
    )
    assert table.get(np.array(lookup_keys, np.uint64), -1).tolist() == [
        entries.get(k, -1) for k in lookup_keys
    ]


def test_rebatching_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    groups = [group["key"].to_pylist() for group in rebatch_by_group(batches, ["key"])]
    assert groups == [[1, 1], [2, 2, 2], [3]]


@pytest.mark.parametrize("n_packs, fan_out", [(5, 4096), (40, 7), (8, 2)])
def test_key_counter_is_exact_for_any_fan_out_and_reuses_shuffle(
    spark, n_packs, fan_out
):
    texts = generate_overlapping_corpus(0, unit=6)

    def get_word_counts(batch, lookup_counts):
        words = split_words(batch["text"])
        indices = np.arange(len(words))
        return {
            "word": words.cut(indices, indices + 1),
            "count": lookup_counts(words.hashes),
        }

    documents_df = create_text_df(spark, texts.items()).select("doc_id", "text")
    counter = DistributedKeyCounter(documents_df, "text", n_packs, fan_out)
    schema = pa.schema([("word", pa.string()), ("count", pa.int64())])
    counts_df = counter.with_counts(
        lambda batch: split_words(batch["text"]).hashes, get_word_counts, schema
    )
    expected = Counter(word for text in texts.values() for word in words_of(text))
    assert set(collect_tuples(counts_df)) == set(expected.items())
    assert "ReusedExchange" in get_executed_plan(counts_df)
