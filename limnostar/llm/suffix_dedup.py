"""Exact substring deduplication (Lee et al., 2022) using a run-length index.

Candidate duplicate segments are bucketed by their minimizers. Each task therefore receives highly
repetitive text, which keeps its run-length index small. The index's matching statistics link every
long match to another occurrence, and all but the earliest of the linked occurrences are marked as
duplicates.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from limnostar.llm.arrays import find_roots, run_offsets, sliding_reduce, window_hashes
from limnostar.llm.census import KeyLookup
from limnostar.llm.repeats import BUCKET_BYTES, Segments, DedupStrategy, remove_repeats
from limnostar.llm.run_length_index import RunLengthIndex
from limnostar.llm.tokens import Tokens, split_bytes


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document,
    including overlaps. Substrings are compared on the UTF-8 input and never span documents.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as half-open byte ranges, and the ``kept`` bytes. ``kept`` is binary because a removal
    can split a multi-byte character.

    Null text is treated as empty. Rows with a null id are left intact and excluded from matching.
    Rows that share an id are treated as copies of one document: they have the same spans removed
    and are not deduplicated against each other. Other columns are ignored, and empty input returns
    an empty result.

    Args:
        bucket_bytes: Bytes of text covered by one index. Affects memory use but not the result.
    """
    strategy = DedupStrategy(
        min_length, split_bytes, MinimizerSeeding(min_length), mark_long_matches
    )
    return remove_repeats(documents, strategy, bucket_bytes).withColumnRenamed(
        "n_tokens", "n_bytes"
    )


@dataclass(frozen=True)
class MinimizerSeeding:
    """Seeds each window with its minimizer: the minimum hash of its half-length substrings."""

    window: int

    @property
    def _n_choices(self) -> int:
        return self.window - self.window // 2 + 1

    def seeds(self, pieces: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all hashes, and the minimizer positions (including ties) to probe and to index."""
        hashes, minimizers = self._lowest(pieces.tokens)
        minimizers[~pieces.tokens.fits(self.window)] = 0
        max_covering_minimizers = sliding_reduce(
            np.maximum, minimizers[::-1], self._n_choices
        )[::-1]
        positions = np.flatnonzero(hashes == max_covering_minimizers)
        return hashes, positions, positions

    def homes(self, tokens: Tokens, bucket_lookup: KeyLookup) -> np.ndarray:
        """Return the bucket of each window's minimizer."""
        _, minimizers = self._lowest(tokens)
        offsets = run_offsets(minimizers)
        return np.repeat(bucket_lookup(minimizers[offsets[:-1]]), np.diff(offsets))

    def _lowest(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(tokens.hashes, self.window // 2)
        return hashes, sliding_reduce(np.minimum, hashes, self._n_choices)


def mark_long_matches(pieces: Segments, min_length: int) -> np.ndarray:
    """Flag positions whose ``min_length``-byte substring also occurs earlier in the segments."""
    offsets = pieces.tokens.offsets
    index = RunLengthIndex(pieces.tokens.data, offsets)
    parents = [
        np.where(lengths >= min_length, matches, positions)
        for positions, matches, lengths in index.matching_statistics()
    ]
    terminators = offsets[1:] + np.arange(len(offsets) - 1)
    substring_ids = np.delete(find_roots(np.concatenate(parents)), terminators)

    _, doc_ranks = np.unique(pieces.doc_ids, return_inverse=True)
    sort_keys = pieces.tokens.per_token(doc_ranks) << 32 | pieces.places()
    earliest = np.full(index.size, np.iinfo(np.int64).max)
    np.minimum.at(earliest, substring_ids, sort_keys)
    return sort_keys > earliest[substring_ids]
