"""Deduplicate passages across documents using fixed-block anchors, keeping the earliest copy.

Documents are split into anchors: non-overlapping blocks of half a window. Any duplicated window
must contain an anchor from its source, so only anchors need to be indexed. Every rolling block in
the corpus probes the index, and hits are extended word by word in both directions to a maximal
repeat.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from limnostar.llm.arrays import (
    common_prefix_lengths,
    span_coverage_mask,
    positions_in_rows,
    run_offsets,
    sliding_reduce,
    window_hashes,
)
from limnostar.llm.census import KeyLookup
from limnostar.llm.repeats import BUCKET_BYTES, Segments, DedupStrategy, remove_repeats
from limnostar.llm.tokens import Tokens, split_words


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, whitespace is ignored, and windows are matched against the original
    input. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal
    removed ``spans`` as half-open word ranges, and the remaining ``text`` with its layout intact.

    Null text is treated as empty. Rows with a null id are unchanged and do not affect other rows.
    Rows sharing an id are treated as copies of one document: they have the same spans removed and
    are not deduplicated against each other. Other columns are ignored, and empty input gives empty
    output.

    Args:
        bucket_bytes: Bytes of text matched per bucket. Affects memory use but not the result.
    """
    strategy = DedupStrategy(
        window, split_words, AnchorSeeding(_block_size(window)), extend_hits
    )
    return remove_repeats(documents, strategy, bucket_bytes).select(
        "doc_id",
        col("n_tokens").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


@dataclass(frozen=True)
class AnchorSeeding:
    """Indexes the blocks that start at a multiple of their size, and probes with all blocks."""

    size: int

    def seeds(self, pieces: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-position block hashes, rolling block positions and anchor positions."""
        block_starts = np.flatnonzero(pieces.tokens.fits(self.size))
        anchors = block_starts[pieces.places()[block_starts] % self.size == 0]
        return window_hashes(pieces.tokens.hashes, self.size), block_starts, anchors

    def homes(self, tokens: Tokens, lookup_bucket: KeyLookup) -> np.ndarray:
        """Return the lowest bucket id among each window's possible first anchor hits."""
        return sliding_reduce(
            np.minimum,
            lookup_bucket(window_hashes(tokens.hashes, self.size)),
            self.size,
        )


def extend_hits(pieces: Segments, window: int) -> np.ndarray:
    """Return a mask of the windows inside a maximal repeat from a document with a smaller id."""
    tokens = pieces.tokens
    word_ids = tokens.exact_ids()
    windows, hits, anchors = _find_candidate_hits(pieces, window)

    # Extending a segment's first hit covers most of its other hits, so start with a small batch.
    is_duplicate = np.zeros(len(tokens), dtype=bool)
    hits_per_segment = 1
    while len(windows):
        diagonal_starts = run_offsets(
            windows - np.arange(len(windows)), hits - anchors
        )[:-1]
        rank_in_segment = positions_in_rows(
            run_offsets(tokens.text_at(windows[diagonal_starts]))
        )
        batch = diagonal_starts[rank_in_segment < hits_per_segment]
        starts, ends = _extend_to_maximal_repeats(
            tokens, word_ids, hits[batch], anchors[batch]
        )
        is_long = ends - starts >= window
        is_duplicate |= span_coverage_mask(
            starts[is_long], ends[is_long] - window + 1, len(tokens)
        )

        is_pending = ~is_duplicate[windows]
        is_pending[batch] = False
        windows = windows[is_pending]
        hits = hits[is_pending]
        anchors = anchors[is_pending]
        hits_per_segment *= 4
    return is_duplicate


def _block_size(window: int) -> int:
    return (window + 1) // 2


def _find_candidate_hits(
    pieces: Segments, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window, hit and matching anchor positions for each candidate duplicate window.

    Thousands of documents can share an anchor, so extending a hit against each would be quadratic.
    Instead, an anchor is indexed by the hash of every window in which it is the first anchor, and
    each window is checked only against the earliest anchor indexed under its own hash.
    """
    windows = np.flatnonzero(pieces.tokens.fits(window))
    doc_ids, doc_positions = pieces.locate(windows)
    hashes = window_hashes(pieces.tokens.hashes, window)[windows]

    order = np.lexsort((doc_ids, hashes))
    offsets = run_offsets(hashes[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[offsets[:-1]], np.diff(offsets))

    is_later = doc_ids > doc_ids[earliest]
    sources = earliest[is_later]
    anchor_offsets = -doc_positions[sources] % _block_size(window)
    return (
        windows[is_later],
        windows[is_later] + anchor_offsets,
        windows[sources] + anchor_offsets,
    )


def _extend_to_maximal_repeats(
    tokens: Tokens, word_ids: np.ndarray, hits: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.stack((hits, anchors))
    segment_indices = tokens.text_at(positions)
    max_left = (positions - tokens.offsets[segment_indices]).min(axis=0)
    max_right = (tokens.offsets[segment_indices + 1] - positions).min(axis=0)
    left_lengths = common_prefix_lengths(
        word_ids, hits - 1, anchors - 1, max_left, step=-1
    )
    return hits - left_lengths, hits + common_prefix_lengths(
        word_ids, hits, anchors, max_right
    )
