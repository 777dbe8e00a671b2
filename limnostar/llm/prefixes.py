"""Token-combination prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

When tokens are sorted in a global order, rarest first, two similar sets must share a token within
a short prefix. Frequent tokens would generate many false-positive candidates, so tokens are grouped
into frequency classes, and class k tokens are indexed in combinations of k. Two sets can share
k - 1 such tokens without sharing a combination, so the prefix is extended to compensate. There are
no false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from limnostar.llm.arrays import mix64, positions_in_rows, concat_ranges, run_offsets


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures for a Jaccard ``threshold``.

    Tokens that occur in at least ``class_bounds[0]`` sets are indexed in pairs, those in at least
    ``class_bounds[1]`` sets in triples, and so on. The methods represent a set by its total
    ``size``, the ``tokens`` it shares with other sets (ordered by :meth:`arrange`), and their
    frequency ``classes``.
    """

    threshold: Fraction
    class_bounds: tuple[int, ...]

    def min_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size shares with any similar set."""
        return math.ceil(self.threshold * size)

    def arrange(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared tokens in global order, with their frequency classes.

        ``tokens`` must be sorted ascending. Counts are compared only by binary order of magnitude,
        so near-duplicates agree on the order of their shared tokens.
        """
        shared = np.flatnonzero(counts > 1)
        order = shared[np.argsort(np.frexp(counts[shared])[1], kind="stable")]
        classes = np.searchsorted(self.class_bounds, counts[order], side="right") + 1
        return tokens[order], classes.astype(np.int8)

    def indexed(self, tokens: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
        """Return the index signatures, which let similar sets of equal or larger size find this set."""
        overlap = math.ceil(2 * self.threshold / (1 + self.threshold) * size)
        return self._signatures(tokens, classes, overlap, size.bit_length())

    def probing(self, tokens: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
        """Return the probe signatures, which find all similar sets of equal or smaller size.

        These are a superset of the index signatures.
        """
        overlap = self.min_overlap(size)
        levels = range(overlap.bit_length(), size.bit_length() + 1)
        signatures = np.sort(
            np.concatenate(
                [self._signatures(tokens, classes, overlap, level) for level in levels]
            )
        )
        return signatures[run_offsets(signatures)[:-1]]

    def _signatures(
        self, tokens: np.ndarray, classes: np.ndarray, overlap: int, level: int
    ) -> np.ndarray:
        """Return the signatures of the shortest prefix that guarantees a match at this overlap.

        Each frequency class is hash-partitioned, and tokens are combined only within a partition.
        The partition count depends on ``level``, the bit length of the size of a pair's smaller
        set. It is the maximum that such a set allows, which keeps the number of combinations
        proportional to the set size.
        """
        n_classes = len(self.class_bounds) + 1
        slack = self.min_overlap(1 << level - 1) - 1
        n_partitions = slack // max(1, math.comb(n_classes, 2))
        min_prefix_length = len(tokens) - overlap + 1
        if (
            min_prefix_length <= 0
            or not n_partitions
            or classes[:min_prefix_length].max() == 1
        ):
            return tokens[: max(0, min_prefix_length)]

        partitions = (tokens % np.uint64(n_partitions)).astype(
            np.int64
        ) * n_classes + classes
        order = np.argsort(partitions, kind="stable")
        completes_combination = np.empty(len(tokens), dtype=bool)
        completes_combination[order] = (
            positions_in_rows(run_offsets(partitions[order])) + 1 >= classes[order]
        )
        prefix = order[
            order <= np.flatnonzero(completes_combination)[min_prefix_length - 1]
        ]
        return _token_combinations(
            tokens[prefix], classes[prefix], run_offsets(partitions[prefix])
        )


def _token_combinations(
    tokens: np.ndarray, classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    partition_ends = np.repeat(offsets[1:], np.diff(offsets))
    last_indices = np.arange(len(tokens))
    hashes = tokens
    signatures = []
    while len(last_indices):
        is_complete = classes[last_indices] == len(signatures) + 1
        signatures.append(hashes[is_complete])
        n_extensions = np.where(
            is_complete, 0, partition_ends[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = np.repeat(mix64(hashes), n_extensions) + tokens[last_indices]
    return np.concatenate(signatures)
