"""NumPy building blocks for work inside tasks.

Rows of differing lengths are held as one flat array plus ``offsets``, as in Arrow: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, joined into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    is_edge = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def positions_in_rows(offsets: np.ndarray) -> np.ndarray:
    """Each value's position within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, dtype=bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    kept = np.flatnonzero(is_new[:-1])
    return values[kept], np.searchsorted(kept, offsets)


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of the ``size`` symbols from each position on, with zeros past the end."""
    block = np.concatenate((symbols, np.zeros(size, dtype=np.uint64)))
    hashes = np.zeros(len(symbols), dtype=np.uint64)
    hashed = 0
    width = 1
    while True:
        power = np.uint64(pow(_GOLDEN_GAMMA, width, 2**64))
        if size & width:
            hashes *= power
            hashes += block[hashed : hashed + len(symbols)]
            hashed += width
        if hashed == size:
            return hashes
        block = block[:-width] * power + block[width:]
        width *= 2


def sliding_reduce(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of up to ``size`` values from each position on."""
    picked, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        picked[:-step] = pick(picked[:-step], picked[step:])
        width += step
    return picked


def common_prefix_lengths(
    symbols: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    limits: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """How many symbols agree from each pair of positions on, walking by ``step`` to a limit."""
    lengths = np.zeros(len(first), dtype=np.int64)
    going, width = np.flatnonzero(limits > 0), 4
    while len(going):
        walk = (lengths[going, None] + np.arange(width)) * step
        ours = symbols.take(first[going, None] + walk, mode="clip")
        differs = ours != symbols.take(second[going, None] + walk, mode="clip")
        ended = differs.any(axis=1)
        lengths[going] += np.where(ended, differs.argmax(axis=1), width)
        going = going[~ended & (lengths[going] < limits[going])]
        width = min(2 * width, 128)
    return np.minimum(lengths, limits)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """The root of every node of a forest in which a root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


class HashLookupTable:
    """A map from sorted, distinct hashes to integers, for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._keys, self._values = keys, values
        self._mask = (1 << (len(keys).bit_length() + 3)) - 1
        self._occupied = np.zeros(self._mask + 1, dtype=bool)
        self._occupied[self._slots(keys)] = True

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        """The value of each key, or ``default``."""
        values = np.full(len(keys), default, dtype=np.int64)
        likely = np.flatnonzero(self._occupied[self._slots(keys)])
        at = np.searchsorted(self._keys, keys[likely]).clip(max=len(self._keys) - 1)
        found = self._keys[at] == keys[likely]
        values[likely[found]] = self._values[at[found]]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) & self._mask
