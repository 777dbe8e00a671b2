"""Fit the weights of MLlib's multilayer perceptron on deduplicated feature vectors.

The loss is the mean cross-entropy over all rows. Identical vectors contribute identical terms, so
each is evaluated once per pass and weighted by its row count, which MLlib's estimator cannot do.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count_if

from limnostar.sources.scratch import materialize, scratch_scope

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MIN_VECTORS_PER_TASK = 10_000
_MAX_VECTORS_PER_TASK = 200_000
_PACKED_BLOCK_SCHEMA = "n_rows long, first binary, places binary, values binary"
# These settings match MLlib's L-BFGS.
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 20


def fit_weights(
    train: DataFrame,
    layers: Sequence[int],
    start: np.ndarray,
    max_iterations: int,
    block_size: int,
) -> np.ndarray:
    """Minimise the loss on ``features`` and ``label`` by L-BFGS, from initial weights ``start``."""
    spark = train.sparkSession
    class_counts = array(
        *(count_if(col("label") == label).cast("double") for label in (0, 1))
    )
    vector_counts = train.groupBy("features").agg(class_counts.alias("counts"))
    row = concat(vector_to_array("features"), "counts").alias("row")
    with scratch_scope(spark):
        rows = materialize(vector_counts.select(row))
        n_vectors = rows.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_vectors // _MIN_VECTORS_PER_TASK
        )
        n_partitions = max(parallelism, math.ceil(n_vectors / _MAX_VECTORS_PER_TASK))
        # A deterministic row order keeps the floating-point sums reproducible across runs.
        sorted_df = rows.repartition(n_partitions, "row").sortWithinPartitions("row")
        packed_df = sorted_df.mapInArrow(_pack, _PACKED_BLOCK_SCHEMA).persist()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            partial_sums = packed_df.mapInArrow(
                partial(_sum_loss_and_gradient, layers, weights, block_size),
                "sums binary",
            )
            sums = sum(np.frombuffer(part.sums) for part in partial_sums.collect())
            return sums[1] / sums[0], sums[2:] / sums[0]

        try:
            return _minimise(objective, start, max_iterations)
        finally:
            packed_df.unpersist()


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as its first row plus the indices and values that differ from that row.

    Every pass reads all blocks, and two rows differ in at most two one-hot features, regardless of cardinality.
    """
    for batch in batches:
        rows = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
        diff_indices = np.flatnonzero(rows != rows[0]).astype(np.int32)
        yield pa.record_batch(
            {
                "n_rows": [len(rows)],
                "first": [rows[0].tobytes()],
                "places": [diff_indices.tobytes()],
                "values": [rows.ravel()[diff_indices].tobytes()],
            }
        )


def _unpack_block(
    n_rows: int, first: bytes, places: bytes, values: bytes
) -> np.ndarray:
    rows = np.tile(np.frombuffer(first), n_rows)
    rows[np.frombuffer(places, np.int32)] = np.frombuffer(values)
    return rows.reshape(n_rows, -1)


def _unflatten_weights(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Return per-layer views of flat weights in MLlib's layout: a row per input, then biases."""
    layer_ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        part.reshape(-1, n)
        for part, n in zip(np.split(weights, layer_ends[:-1]), layers[1:])
    ]


def _sum_loss_and_gradient(
    layers: Sequence[int],
    weights: np.ndarray,
    block_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the row count, total loss and gradient for one partition."""
    sums = np.zeros(2 + len(weights))
    matrices = _unflatten_weights(layers, weights)
    gradients = _unflatten_weights(layers, sums[2:])
    for packed in (packed for batch in batches for packed in batch.to_pylist()):
        rows = _unpack_block(**packed)
        for block in np.split(rows, range(block_size, len(rows), block_size)):
            activations = [block[:, :-2]]
            class_counts = block[:, -2:]
            for matrix in matrices[:-1]:
                activations.append(
                    (1 + np.tanh((activations[-1] @ matrix[:-1] + matrix[-1]) / 2)) / 2
                )
            logits = activations[-1] @ matrices[-1][:-1] + matrices[-1][-1]
            log_probs = logits - np.logaddexp(logits[:, :1], logits[:, 1:])
            sums[:2] += class_counts.sum(), -(class_counts * log_probs).sum()
            delta = (
                np.exp(log_probs) * class_counts.sum(axis=1, keepdims=True)
                - class_counts
            )
            for layer in reversed(range(len(matrices))):
                gradients[layer][:-1] += activations[layer].T @ delta
                gradients[layer][-1] += delta.sum(axis=0)
                if layer:
                    delta = (
                        delta
                        @ matrices[layer][:-1].T
                        * activations[layer]
                        * (1 - activations[layer])
                    )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    loss, gradient = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([loss], _LOSS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= max(_TOLERANCE * loss, 1e-8):
            break
        result = _wolfe_line_search(
            objective,
            weights,
            loss,
            gradient,
            _compute_search_direction(gradient, history),
        )
        if not result:
            if not history:
                break
            history.clear()
            continue
        step, loss, new_gradient = result
        history.append((step, new_gradient - gradient))
        weights, gradient = weights + step, new_gradient
        if max(losses) - loss <= _TOLERANCE * loss:
            break
        losses.append(loss)
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _wolfe_line_search(
    objective: Objective,
    weights: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a step satisfying the Wolfe conditions with its new loss and gradient, or None."""
    slope = gradient @ direction
    step_size = 1.0
    low = 0.0
    high = math.inf
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        new_loss, new_gradient = objective(weights + step_size * direction)
        if not new_loss <= loss + 1e-4 * step_size * slope:
            high = step_size
        elif new_gradient @ direction < 0.9 * slope:
            low = step_size
        else:
            return step_size * direction, new_loss, new_gradient
        step_size = min(2 * step_size, (low + high) / 2)
    return None
