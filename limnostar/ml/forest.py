"""Random forest training on aggregated cells, following MLlib's ``RandomForestClassifier``.

Each tree has its own bootstrap sample of the rows. Each node uses the split with the highest Gini
gain among a random subset of sqrt(n_features) features. The bootstrap samples each row Poisson(1)
times, so the total for a cell of n rows is Poisson(n), and one weight per cell and tree suffices.

MLlib's estimator stores two numbers per row and tree and scans them at every level. Passing it
weighted rows is not equivalent, since it would sample or drop all rows of a cell together.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from limnostar.ml.cells import BinnedCells, CandidateSplits
from limnostar.ml.dataset import PREDICTORS

# A tree is an array of nodes, parents first. The right child follows the left one, and a leaf is
# its own left child. ``counts`` holds the number of sampled rows per class.
_NODE_DTYPE = np.dtype(
    [("left", "i4"), ("split", "i4"), ("gain", "f8"), ("counts", "f8", 2)]
)
_BEST_SPLIT_DTYPE = np.dtype([("split", "i4"), ("gain", "f8"), ("sides", "f8", (2, 2))])
_CELL_WIDTH = len(PREDICTORS) + 2
_BOOTSTRAP_DRAWS, _SLOT_DRAWS = 1, 2


@dataclass(frozen=True)
class _Frontier:
    """The tree state that tasks need to evaluate candidate splits for its ``open_nodes``."""

    tree: int
    seed: int
    depth: int
    slots_per_node: int
    left: np.ndarray
    split: np.ndarray
    open_nodes: np.ndarray

    def candidates(self, splits: CandidateSplits) -> tuple[np.ndarray, np.ndarray]:
        """Return the (open node position, split) pairs to evaluate. Split 0 gives node totals."""
        rng = _make_rng(self.seed, _SLOT_DRAWS, self.tree, self.depth)
        shuffled = rng.random((len(self.open_nodes), splits.n_slots)).argsort()
        candidate_mask = (shuffled < self.slots_per_node)[:, splits.slot]
        candidate_mask[:, 0] = True
        return np.nonzero(candidate_mask)

    def places(self, split_masks: np.ndarray, n_cells: int) -> np.ndarray:
        """Map each cell to its node's position in ``open_nodes``, or one past the end if absent.

        A node's cells are stored as a bitmask, as in :func:`_build_split_bitmasks`, so a split is
        applied to many cells at once without looking up their bin codes again.
        """
        left = self.left.astype(np.intp)
        leaf_mask = is_leaf(self.left)
        level = np.zeros(1, np.intp)
        node_masks = split_masks[:1]
        node_ids = np.zeros(n_cells, np.intp)
        for _ in range(self.depth):
            parents = level[~leaf_mask[level]]
            node_masks = node_masks[~leaf_mask[level]]
            right_masks = node_masks & split_masks[self.split[parents]]
            node_ids = left[node_ids]
            node_ids += np.unpackbits(np.bitwise_or.reduce(right_masks), count=n_cells)
            level = np.concatenate([left[parents], left[parents] + 1])
            node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
        positions = np.full(len(left), len(self.open_nodes))
        positions[self.open_nodes] = np.arange(len(self.open_nodes))
        return positions[node_ids]


def grow_trees(
    cells: BinnedCells, n_trees: int, max_depth: int, seed: int
) -> list[np.ndarray]:
    """Grow all trees together, with one pass over the cells per level.

    Tasks compute class counts for the right side of each candidate split. The counts are summed
    by tree across the cluster, and only the best splits are collected to the driver.
    """
    if n_trees < 1 or max_depth < 0:
        raise ValueError(
            "a forest needs at least one tree and a depth that is not negative"
        )
    bootstrap = partial(_draw_bootstrap_samples, n_trees, seed)
    samples = cells.blocks.mapInArrow(
        bootstrap, "cells binary, drawn binary, dtype string"
    ).persist()
    try:
        return [
            _prune(nodes)
            for nodes in _grow_trees(samples, cells.splits, n_trees, max_depth, seed)
        ]
    finally:
        samples.unpersist()


def _grow_trees(
    samples: DataFrame, splits: CandidateSplits, n_trees: int, max_depth: int, seed: int
) -> list[np.ndarray]:
    slots_per_node = (
        math.ceil(math.sqrt(splits.n_slots)) if n_trees > 1 else splits.n_slots
    )
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    trees = [np.zeros(1, _NODE_DTYPE) for _ in range(n_trees)]
    open_nodes = [np.zeros(1, np.intp)] * n_trees
    # Even trees of depth 0 need one pass to compute the class counts of their roots.
    for depth in range(max(1, max_depth)):
        frontiers = {
            tree_id: _Frontier(
                tree_id,
                seed,
                depth,
                slots_per_node,
                nodes["left"],
                nodes["split"],
                node_ids,
            )
            for tree_id, (nodes, node_ids) in enumerate(zip(trees, open_nodes))
            if len(node_ids)
        }
        if not frontiers:
            break
        count_classes = partial(_count_classes, frontiers, splits)
        find_best_splits = partial(_find_best_splits, frontiers, splits)
        best_splits_df = (
            samples.mapInArrow(count_classes, "tree int, counts binary")
            .repartitionById(min(parallelism, len(frontiers)), "tree")
            .mapInArrow(find_best_splits, "tree int, choices binary")
        )
        for tree_id, packed in best_splits_df.collect():
            best_splits = np.frombuffer(packed, _BEST_SPLIT_DTYPE)
            trees[tree_id]["counts"][open_nodes[tree_id]] = best_splits["sides"].sum(
                axis=1
            )
            if max_depth:
                trees[tree_id], open_nodes[tree_id] = _split_nodes(
                    trees[tree_id], open_nodes[tree_id], best_splits
                )
    return trees


def is_leaf(left: np.ndarray) -> np.ndarray:
    """Return a boolean mask of a tree's leaves, given each node's left child index."""
    return left == np.arange(len(left))


def draw_bootstrap_counts(
    n_rows: np.ndarray, seed: int, tree_id: int, block_id: int
) -> np.ndarray:
    """Draw a tree's Poisson bootstrap count for each cell in a block."""
    return _make_rng(seed, _BOOTSTRAP_DRAWS, tree_id, block_id).poisson(n_rows)


def _make_rng(seed: int, *stream: int) -> np.random.Generator:
    return np.random.default_rng([*stream, seed % 2**64])


def _draw_bootstrap_samples(
    n_trees: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's cells with per-tree bootstrap weights in the smallest dtype that fits."""
    for batch in batches:
        for block_id, flat_cells in zip(batch["block"].to_pylist(), batch["cells"]):
            cells = flat_cells.values.to_numpy().reshape(-1, _CELL_WIDTH)
            weights = np.array(
                [
                    draw_bootstrap_counts(cells[:, -1], seed, i, block_id)
                    for i in range(n_trees)
                ]
            )
            weights = weights.astype(np.min_scalar_type(weights.max()))
            yield pa.record_batch(
                {
                    "cells": [cells.tobytes()],
                    "drawn": [weights.tobytes()],
                    "dtype": [weights.dtype.str],
                }
            )


def _count_classes(
    frontiers: dict[int, _Frontier],
    splits: CandidateSplits,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's weighted class counts to the right of each candidate split, by tree."""
    cells, block_weights = [], []
    for block in (block for batch in batches for block in batch.to_pylist()):
        cells.append(np.frombuffer(block["cells"], np.int64).reshape(-1, _CELL_WIDTH))
        block_weights.append(
            np.frombuffer(block["drawn"], block["dtype"]).reshape(-1, len(cells[-1]))
        )
    if not cells:
        return
    cells = np.concatenate(cells)
    codes = np.ascontiguousarray(cells[:, :-2].T)
    split_masks = _build_split_bitmasks(codes, splits)
    # A node's histogram has two class counts per bin code, after a zero pair for the prefix sums.
    bin_offsets = 2 * (codes + 1) + cells[:, -2]
    width = 2 * (len(splits.slot) + 1)
    for tree_id, frontier in frontiers.items():
        node_offsets = frontier.places(split_masks, len(cells)) * width
        weights = np.concatenate(
            [by_tree[tree_id] for by_tree in block_weights], dtype=float
        )
        histograms = np.zeros((len(frontier.open_nodes) + 1) * width)
        for predictor_offsets in bin_offsets:
            np.add.at(histograms, node_offsets + predictor_offsets, weights)
        prefix_sums = histograms.reshape(-1, width // 2, 2).cumsum(axis=1)
        node_pos, split = frontier.candidates(splits)
        yield _to_record_batch(
            tree_id,
            "counts",
            prefix_sums[node_pos, splits.end[split]] - prefix_sums[node_pos, split],
        )


def _build_split_bitmasks(codes: np.ndarray, splits: CandidateSplits) -> np.ndarray:
    """Build a packed bitmask of the cells that go right at each split, shared by all trees."""
    rules = enumerate(zip(splits.column, splits.end))
    return np.array(
        [np.packbits((i <= codes[col]) & (codes[col] < end)) for i, (col, end) in rules]
    )


def _find_best_splits(
    frontiers: dict[int, _Frontier],
    splits: CandidateSplits,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the partial class counts by tree and yield the best split for each open node."""
    totals = {}
    for batch in batches:
        for tree_id, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
            totals[tree_id] = totals.get(tree_id, 0) + np.frombuffer(
                counts.as_py()
            ).reshape(-1, 2)
    for tree_id, right in totals.items():
        node_pos, split = frontiers[tree_id].candidates(splits)
        node_starts = np.flatnonzero(split == 0)
        left = right[node_starts][node_pos] - right
        gain = _gini_gain(left, right)
        best_idx = np.lexsort((-gain, node_pos))[node_starts]
        best_splits = np.empty(len(best_idx), _BEST_SPLIT_DTYPE)
        best_splits["split"], best_splits["gain"] = split[best_idx], gain[best_idx]
        best_splits["sides"] = np.stack([left[best_idx], right[best_idx]], axis=1)
        yield _to_record_batch(tree_id, "choices", best_splits)


def _to_record_batch(tree_id: int, name: str, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": pa.array([tree_id], pa.int32()), name: [values.tobytes()]}
    )


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's Gini gain; exactly 0 if a side is empty or the class ratios match."""
    n_left = left.sum(axis=1)
    n_right = right.sum(axis=1)
    determinant = left[:, 0] * right[:, 1] - left[:, 1] * right[:, 0]
    return (
        2 * determinant**2 / np.maximum(n_left * n_right * (n_left + n_right) ** 2, 1)
    )


def _split_nodes(
    nodes: np.ndarray, open_nodes: np.ndarray, best_splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the splits with positive gain; return the tree and the IDs of its new impure nodes."""
    has_gain = best_splits["gain"] > 0
    parents = open_nodes[has_gain]
    best_splits = best_splits[has_gain]
    children = np.zeros(2 * len(parents), _NODE_DTYPE)
    children["left"] = child_ids = len(nodes) + np.arange(len(children))
    children["counts"] = best_splits["sides"].reshape(-1, 2)
    tree = np.concatenate([nodes, children])
    tree["left"][parents] = child_ids[::2]
    tree["split"][parents], tree["gain"][parents] = (
        best_splits["split"],
        best_splits["gain"],
    )
    return tree, child_ids[children["counts"].all(axis=1)]


def _prune(nodes: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same class, from the bottom up."""
    left = nodes["left"].copy()
    prediction = nodes["counts"].argmax(axis=1)
    keep_mask = np.ones(len(nodes), bool)
    while True:
        leaf_mask = is_leaf(left)
        parents = np.flatnonzero(~leaf_mask)
        left_ids = left[parents]
        right_ids = left[parents] + 1
        mergeable = (
            leaf_mask[left_ids]
            & leaf_mask[right_ids]
            & (prediction[left_ids] == prediction[right_ids])
        )
        if not mergeable.any():
            break
        keep_mask[left_ids[mergeable]] = keep_mask[right_ids[mergeable]] = False
        left[parents[mergeable]] = parents[mergeable]
    pruned = nodes[keep_mask]
    pruned["left"] = (np.cumsum(keep_mask) - 1)[left[keep_mask]]
    return pruned
