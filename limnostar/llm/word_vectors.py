"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every word has a fixed, sparse index vector: a +1 and a -1 at positions derived from its hash. A
word's context vector is the sum of the index vectors of its neighbours across the corpus. Integer
addition is order-independent, so each task computes a partial sum and Spark merges the results.
Words are hashed into a fixed-size table, so it is always small enough to broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from limnostar.llm.arrays import distinct_per_row, mix64, window_hashes
from limnostar.llm.batches import (
    pack_column,
    iter_text_slices,
    slice_batches,
    unpack_column,
)
from limnostar.llm.tokens import Tokens, split_words
from limnostar.operators.sizing import shuffle_partitions

TABLE_ROWS = 1 << 15
CONTEXT_DIMENSIONS = 32
SPELLING_DIMENSIONS = 96

# Word n-gram sizes whose repetition ratio is used as a feature.
_REPEAT_LENGTHS = (1, 4)
# Down-weight the many vector dimensions so they do not dominate the few scalar features.
FEATURE_SCALES = np.repeat(
    [0.25, 1.0], [CONTEXT_DIMENSIONS + SPELLING_DIMENSIONS, len(_REPEAT_LENGTHS) + 3]
)
N_FEATURES = len(FEATURE_SCALES)

# Each table partition is summed in two stages: first by several tasks, then by one.
_TABLE_PARTITIONS = 64
# Letters and digits map to their character class; other ASCII symbols map to themselves.
_BYTE_CLASSES = np.arange(256).clip(max=0x80)
for _first, _last in ("az", "AZ", "09"):
    _BYTE_CLASSES[ord(_first) : ord(_last) + 1] = ord(_first)


def learn_context_vectors(documents: DataFrame) -> np.ndarray:
    """Build the table of L2-normalised context vectors. Unseen words get a zero vector."""
    partial_sums = documents.select("text").mapInArrow(
        _count_contexts, "part int, sums binary"
    )
    n_salts = math.isqrt(shuffle_partitions(documents.sparkSession))
    sums_df = partial_sums.withColumn("lane", pmod(xxhash64("sums"), lit(n_salts)))
    for keys in (["part", "lane"], ["part"]):
        sums_df = sums_df.groupBy(*keys).applyInArrow(
            _merge_partial_sums, partial_sums.schema
        )

    table = np.zeros(
        (_TABLE_PARTITIONS, TABLE_ROWS * CONTEXT_DIMENSIONS // _TABLE_PARTITIONS)
    )
    for partition_id, sums in sums_df.collect():
        table[partition_id] = np.frombuffer(sums, np.int64)
    table = table.reshape(TABLE_ROWS, CONTEXT_DIMENSIONS)
    return (table / np.linalg.norm(table, axis=1, keepdims=True).clip(min=1)).astype(
        np.float32
    )


def pool_text_features(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Compute ``N_FEATURES`` features per text from all its words. Nulls are treated as empty.

    Each word's context vector is concatenated with the index vectors of its spelling, which also
    cover words too rare to have a context. The word vectors are mean-pooled. Pooling loses text
    length and repetition, so those are appended as separate features.
    """
    features = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
    for rows in iter_text_slices(texts):
        words = split_words(texts[rows])
        n_words = words.counts.clip(min=1)
        sums = np.hstack(
            (_sum_context_vectors(words, context_vectors), _sum_spelling_vectors(words))
        )
        repeat_ratios = [
            _adjacent_repeat_ratio(words),
            *(_repeated_ngram_ratio(words, n) for n in _REPEAT_LENGTHS),
        ]
        length_stats = [np.log1p(words.counts), n_words**-0.5]
        features[rows] = np.column_stack(
            (sums / n_words[:, None], *repeat_ratios, *length_stats)
        )
    return features


def _table_row_indices(words: Tokens) -> np.ndarray:
    return words.hashes.view(np.int64) & (TABLE_ROWS - 1)


def _index_vectors(hashes: np.ndarray, dimensions: int) -> list[tuple[np.ndarray, int]]:
    """Return ``(indices, sign)`` pairs for the +1 and -1 entries of each hash's index vector."""
    signed = hashes.view(np.int64)
    return [
        (((signed >> shift) & 0xFFFF) * dimensions >> 16, sign)
        for shift, sign in ((32, 1), (48, -1))
    ]


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(TABLE_ROWS * CONTEXT_DIMENSIONS, dtype=np.int64)
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        row_offsets = _table_row_indices(words) * CONTEXT_DIMENSIONS
        bigram_starts = np.flatnonzero(words.fits(2))
        for indices, sign in _index_vectors(words.hashes, CONTEXT_DIMENSIONS):
            np.add.at(sums, (row_offsets[:-1] + indices[1:])[bigram_starts], sign)
            np.add.at(sums, (row_offsets[1:] + indices[:-1])[bigram_starts], sign)
    partition_ids = np.arange(_TABLE_PARTITIONS + 1, dtype=np.int32)
    offsets = partition_ids * (len(sums) // _TABLE_PARTITIONS)
    yield pa.record_batch(
        {"part": partition_ids[:-1], "sums": pack_column(sums, offsets)}
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            unpack_column(batch["sums"], np.int64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    yield pa.record_batch({"part": batch["part"][:1], "sums": [total.tobytes()]})


def _sum_context_vectors(words: Tokens, context_vectors: np.ndarray) -> np.ndarray:
    row_indices = _table_row_indices(words)
    sums = np.zeros((len(words.counts), CONTEXT_DIMENSIONS))
    for text_idx, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        for chunk_start in range(start, end, TABLE_ROWS):
            chunk = row_indices[chunk_start : min(end, chunk_start + TABLE_ROWS)]
            sums[text_idx] += np.einsum("ij->j", context_vectors.take(chunk, axis=0))
    return sums


def _sum_spelling_vectors(words: Tokens) -> np.ndarray:
    lengths = words.ends - words.starts
    step = lengths > 1
    first, second, second_last, last = (
        _BYTE_CLASSES.take(words.data[pos])
        for pos in (
            words.starts,
            words.starts + step,
            words.ends - 1 - step,
            words.ends - 1,
        )
    )
    codes = (
        first << 8 | second,
        1 << 16 | second_last << 8 | last,
        2 << 16 | lengths.clip(0, 20),
    )

    sums = np.zeros(len(words.counts) * SPELLING_DIMENSIONS)
    row_offsets = words.per_token(np.arange(len(words.counts)) * SPELLING_DIMENSIONS)
    for code in codes:
        for indices, sign in _index_vectors(mix64(code), SPELLING_DIMENSIONS):
            sums += sign * np.bincount(row_offsets + indices, minlength=len(sums))
    return sums.reshape(-1, SPELLING_DIMENSIONS)


def _adjacent_repeat_ratio(words: Tokens) -> np.ndarray:
    """Return the fraction of words in each text that are immediately repeated."""
    repeat_indices = np.flatnonzero(
        (words.hashes[1:] == words.hashes[:-1]) & words.fits(2)[:-1]
    )
    return np.diff(np.searchsorted(repeat_indices, words.offsets)) / words.counts.clip(
        min=1
    )


def _repeated_ngram_ratio(words: Tokens, n: int) -> np.ndarray:
    ngram_starts = np.flatnonzero(words.fits(n))
    offsets = np.searchsorted(ngram_starts, words.offsets)
    _, distinct_offsets = distinct_per_row(
        window_hashes(words.hashes, n)[ngram_starts], offsets
    )
    return np.diff(offsets - distinct_offsets) / np.diff(offsets).clip(min=1)
