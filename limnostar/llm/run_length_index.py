"""A run-length Burrows-Wheeler index, or r-index (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) lists the byte preceding each suffix, in sorted suffix order.
Repetitive text produces few, long runs, and the index samples the suffix array only at run
boundaries.
"""

from collections.abc import Iterator

import numpy as np

from limnostar.llm.arrays import common_prefix_lengths, run_offsets
from limnostar.llm.tokens import read_uint64_le

_TERMINATOR = -1
_STREAM_POSITIONS = 1 << 16


class RunLengthIndex:
    """An index over multiple texts, given as a flat byte array and offsets.

    Positions refer to the concatenated texts with a terminator after each. A terminator sorts
    before every byte and never compares equal, so matches cannot cross text boundaries.

    Attributes:
        run_symbols, run_lengths: The run-length encoded BWT, with -1 for a terminator.
        first_samples, last_samples: The suffix array samples at the start and end of each run.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        text = np.insert(data, offsets[1:], 0)
        terminators = offsets[1:] + np.arange(len(offsets) - 1)
        self.size = len(text)
        suffix_lengths = np.repeat(terminators, np.diff(offsets) + 1) - np.arange(
            self.size
        )

        suffix_array = build_suffix_array(text, suffix_lengths)
        symbols = text.astype(np.int16)
        symbols[terminators] = _TERMINATOR
        bwt = symbols[suffix_array - 1]
        runs = run_offsets(bwt, np.cumsum(bwt == _TERMINATOR))
        self.run_symbols = bwt[runs[:-1]]
        self.run_lengths = np.diff(runs)
        self.first_samples = suffix_array[runs[:-1]]
        self.last_samples = suffix_array[runs[1:] - 1]

        # Only a run's first suffix needs a byte comparison, against the previous run's last suffix.
        by_position = np.argsort(self.first_samples)
        self._sampled = self.first_samples[by_position]
        self._matches = self.last_samples[by_position - 1]
        max_lengths = np.minimum(
            suffix_lengths[self._sampled], suffix_lengths[self._matches]
        )
        self._lengths = common_prefix_lengths(
            text, self._sampled, self._matches, max_lengths
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream each position's longest match among the suffixes that sort before it.

        Yields batches of positions, match starts and match lengths. Adjacent suffixes within a
        run are preceded by the same byte, so an unsampled position reuses the previous position's
        match, advanced by one byte and one byte shorter.
        """
        for start in range(0, self.size, _STREAM_POSITIONS):
            positions = np.arange(start, min(start + _STREAM_POSITIONS, self.size))
            sample_indices = np.searchsorted(self._sampled, positions, side="right") - 1
            shifts = positions - self._sampled[sample_indices]
            yield positions, self._matches[sample_indices] + shifts, self._lengths[
                sample_indices
            ] - shifts


def build_suffix_array(text: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling; suffix ``i`` has ``suffix_lengths[i]`` bytes.

    Equal suffixes are ordered by position. Each pass sorts only the suffixes that are still tied.
    """
    size, prefix_length = len(text), 7
    active = slots = np.arange(size)
    key_lengths = suffix_lengths.clip(max=prefix_length)
    keys = read_uint64_le(text, active, key_lengths).byteswap() | key_lengths.astype(
        np.uint64
    )
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    while len(active):
        order = np.argsort(keys, kind="stable")
        suffix_array[slots] = active = active[order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[active] = group_ranks = np.repeat(slots[group_offsets[:-1]], group_sizes)

        is_tied = np.repeat(group_sizes > 1, group_sizes)
        active, slots = active[is_tied], slots[is_tied]
        next_ranks = ranks.take(active + prefix_length, mode="clip")
        keys = group_ranks[is_tied] * size + np.where(
            suffix_lengths[active] < prefix_length, active, next_ranks
        )
        prefix_length *= 2
    return suffix_array
