"""Exact top-k search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into blocks. Each block holds one list per dimension, sorted by
descending magnitude, and scans all lists from the top. The scanned entries give every candidate a
partial score, and the next entry in each list bounds the remaining contribution. A query stops
early once no candidate outside its top k has an upper bound that reaches the k-th best lower
bound. Exact scores are then computed for the top k only. Spark pairs every candidate block with
every query block and merges the per-block results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from limnostar.llm.documents import group_round_robin
from limnostar.operators.ranking import top_per_key
from limnostar.sources.scratch import materialize

# Scan depths, as fractions of the list length, at which the bounds are checked.
_SCAN_DEPTH_FRACTIONS = (1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)
# Number of queries evaluated per scan of the lists.
_QUERY_BATCH_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    Both inputs have a ``vec_id`` and an integer ``vector``. The output has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and a query never matches
    its own id. If there are fewer than ``k`` candidates, all are returned, so empty input returns
    an empty result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded, and scores that overflow
    64 bits are clamped to the long range.
    """
    queries, n_query_blocks = _assign_blocks(queries, block_size)
    candidates, n_candidate_blocks = _assign_blocks(candidates, block_size)
    n_tiles = n_query_blocks * n_candidate_blocks
    first_tile = col("block") * n_candidate_blocks
    query_tiles = sequence(first_tile, first_tile + n_candidate_blocks - 1)
    candidate_tiles = sequence("block", lit(n_tiles - 1), lit(n_candidate_blocks))
    grouped_queries, grouped_candidates = (
        group_round_robin(df.withColumn("tile", explode(tiles)), "tile", n_tiles)
        for df, tiles in ((queries, query_tiles), (candidates, candidate_tiles))
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(queries, candidates.sort_by("vec_id"), k)

    tile_results = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k = top_per_key(
        tile_results, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


class SortedLists:
    """A block of vectors stored as one sorted list per dimension, scanned once for all queries."""

    def __init__(self, vectors: np.ndarray) -> None:
        n_rows, n_dimensions = vectors.shape
        rows = np.argsort(-np.abs(vectors.T), axis=1, kind="stable")
        entries = np.take_along_axis(vectors.T, rows, axis=1)
        dimensions = np.arange(n_dimensions)[:, None]

        seen = np.zeros_like(entries)
        unseen = np.ones_like(entries)
        self._readings, start = [], 0
        for stop in sorted(
            {math.ceil(fraction * n_rows) for fraction in _SCAN_DEPTH_FRACTIONS}
        ):
            seen[dimensions, rows[:, start:stop]] = entries[:, start:stop]
            unseen[dimensions, rows[:, start:stop]] = 0
            next_entries = np.abs(entries[:, stop, None]) if stop < n_rows else 0
            self._readings.append((seen.copy(), unseen * next_entries))
            start = stop

    def best_rows(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and the number of bound checks it needed.

        Ties are broken by the lower row index.
        """
        top_rows = np.zeros((len(queries), k), dtype=np.int64)
        n_checks = np.zeros(len(queries), dtype=np.int64)
        active = np.arange(len(queries))
        for seen, unseen_bounds in self._readings:
            partial_scores = queries[active] @ seen
            error_bounds = np.abs(queries[active]) @ unseen_bounds
            lower = partial_scores - error_bounds
            upper = partial_scores + error_bounds
            kth_lower = np.partition(lower, -k, axis=1)[:, -k, None]
            n_candidates = np.count_nonzero(upper >= kth_lower, axis=1)
            is_done = (n_candidates == k) | (error_bounds.max(axis=1) == 0)
            top_rows[active[is_done]] = _top_k_by_lower_bound(
                lower[is_done], kth_lower[is_done], k
            )
            n_checks[active] += 1
            active = active[~is_done]
        return top_rows, n_checks

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the exact scores of each query's rows from the fully scanned lists."""
        all_entries, _ = self._readings[-1]
        return (all_entries.T[rows] * queries[:, None]).sum(axis=2)


def _top_k_by_lower_bound(
    lower: np.ndarray, kth_lower: np.ndarray, k: int
) -> np.ndarray:
    query_indices, rows = np.nonzero(lower >= kth_lower)
    order = np.lexsort(
        (rows, lower[query_indices, rows] == kth_lower[query_indices, 0], query_indices)
    )
    query_offsets = np.searchsorted(query_indices, np.arange(len(lower)))
    return rows[order][query_offsets[:, None] + np.arange(k)]


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    vectors = materialize(
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("long"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )
    n_blocks = max(1, math.ceil(vectors.count() / block_size))
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return vectors.withColumn("block", block), n_blocks


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    # Fetch k + 1 results because a query may match itself.
    n_results = min(k + 1, len(candidates))
    rows = np.zeros((len(queries), n_results), dtype=np.int64)
    scores = np.zeros_like(rows)
    if rows.size:
        query_matrix, candidate_matrix = _to_exact_matrices(
            queries["vector"], candidates["vector"]
        )
        index = SortedLists(candidate_matrix)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows[batch], _ = index.best_rows(query_matrix[batch], n_results)
            scores[batch] = index.scores(query_matrix[batch], rows[batch]).clip(
                _INT64_INFO.min, _INT64_INFO.max
            )
    query_ids = np.repeat(queries["vec_id"].to_numpy(), n_results)
    vec_ids = candidates["vec_id"].to_numpy()[rows.ravel()]
    results = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores.ravel()}
    )
    return results.filter(query_ids != vec_ids)


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices in the fastest dtype that keeps sums exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices, sum_bound = [], 2 * width
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(length), width), dtype=np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
        sum_bound *= max(1, int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    dtype = (
        np.float32 if sum_bound < 2**24 else np.float64 if sum_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
