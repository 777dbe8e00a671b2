"""Vectorized word and byte tokenization that avoids creating a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from limnostar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    positions_in_rows,
    concat_ranges,
)
from limnostar.llm.batches import pack_column, unpack_column

# Spark regular expression for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_HASHES = mix64(np.arange(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    Token ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` delimits the tokens of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its tokens."""
        return np.repeat(values, self.counts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def fits(self, window: int) -> np.ndarray:
        """Return a mask of the start positions where ``window`` tokens fit within one text."""
        mask = np.ones(len(self), dtype=bool)
        tail_lengths = np.minimum(self.counts, window - 1)
        mask[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the bytes of each half-open token range. Ranges must be non-empty."""
        byte_starts = self.starts[starts]
        lengths = self.ends[stops - 1] - byte_starts
        return pack_column(
            self.data[concat_ranges(byte_starts, lengths)], lengths_to_offsets(lengths)
        )

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the tokens, so two share an id exactly when their bytes are equal."""
        positions = np.arange(len(self))
        return pc.dictionary_encode(
            self.cut(positions, positions + 1)
        ).indices.to_numpy()


def split_bytes(texts: pa.Array) -> Tokens:
    """Tokenize texts into UTF-8 bytes. Null text is treated as empty."""
    data, offsets = unpack_column(texts, np.uint8)
    bounds = np.arange(len(data) + 1)
    return Tokens(data, bounds[:-1], bounds[1:], offsets, _BYTE_HASHES.take(data))


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize texts by ``WORD_PATTERN``, without normalization. Null text is treated as empty."""
    data, offsets = unpack_column(texts, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(data, starts, ends - starts)
    return Tokens(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) from each start offset as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = read_uint64_le(data, starts, lengths) + _BYTE_HASHES.take(
        lengths, mode="wrap"
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * (positions_in_rows(lengths_to_offsets(n_chunks)) + 1)
    span_indices = np.repeat(long_spans, n_chunks)
    chunks = read_uint64_le(
        data,
        starts[span_indices] + chunk_offsets,
        lengths[span_indices] - chunk_offsets,
    )
    np.add.at(hashes, span_indices, mix64(chunks + mix64(chunk_offsets)))
    return mix64(hashes)
