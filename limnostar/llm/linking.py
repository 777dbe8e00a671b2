"""Candidate pair verification within a tile, and connected components over the resulting edges."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnostar.llm.arrays import lengths_to_offsets, concat_ranges, find_roots
from limnostar.llm.batches import unpack_column
from limnostar.operators.components import contract_graph, propagate_labels, relabel
from limnostar.sources.scratch import materialize

EDGE_SCHEMA = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("jaccard", pa.float64())]
)
# Distributed graph contraction runs until at most this many edges (8 MB) remain.
MAX_EDGES_PER_TASK = 500_000


def verify_tile(
    members: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[tuple]:
    """Yield an edge ``(a, b, jaccard)`` for each candidate pair that meets the threshold.

    Candidates share a signature and belong to different components. With ``spanning``, each edge
    merges its components immediately, and later pairs within that component are skipped. A large
    near-duplicate cluster then costs about one comparison per member.
    """
    doc_ids = members["doc_id"].to_pylist()
    sizes = members["n_shingles"].to_numpy()
    components = members["component"].to_numpy().copy()
    tokens, offsets = unpack_column(members["tokens"], np.uint64)
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    n_shared = np.diff(offsets)
    probe_mask = np.zeros(len(vocabulary), dtype=bool)
    min_ratio = threshold / (1 + threshold)

    def meets_threshold(
        overlaps: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * min_ratio.denominator
            >= (sizes[probe] + sizes[candidates]) * min_ratio.numerator
        )

    for probe, candidates in _iter_earlier_candidates(members["signatures"]):
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[probe], n_shared[candidates]), probe, candidates
            )
        ]
        candidates = candidates[
            np.argsort(sizes[candidates] - n_shared[candidates], kind="stable")
        ]
        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        batch_size = 1
        probe_mask[probe_tokens] = True
        while len(
            candidates := candidates[components[candidates] != components[probe]]
        ):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                8 * batch_size,
            )
            in_probe = probe_mask[
                tokens[concat_ranges(offsets[batch], n_shared[batch])]
            ]
            overlaps = np.add.reduceat(
                in_probe, lengths_to_offsets(n_shared[batch])[:-1], dtype=np.int64
            )
            is_match = meets_threshold(overlaps, probe, batch)
            for candidate, overlap in zip(batch[is_match], overlaps[is_match]):
                if components[candidate] != components[probe]:
                    pair = sorted((doc_ids[probe], doc_ids[candidate]))
                    yield *pair, overlap / (sizes[probe] + sizes[candidate] - overlap)
                    if spanning:
                        components[components == components[probe]] = components[
                            candidate
                        ]
        probe_mask[probe_tokens] = False


def _iter_earlier_candidates(
    column: pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with the earlier rows sharing a signature, using a bitmap index."""
    signatures, offsets = unpack_column(column, np.uint64)
    unique_signatures, signatures = np.unique(signatures, return_inverse=True)
    row_ids = np.repeat(np.arange(len(column)), np.diff(offsets))
    bitmaps = np.zeros((len(unique_signatures), len(column) // 8 + 1), dtype=np.uint8)
    np.bitwise_or.at(
        bitmaps, (signatures, row_ids // 8), (0x80 >> row_ids % 8).astype(np.uint8)
    )
    for row in range(1, len(column)):
        candidate_bits = np.bitwise_or.reduce(
            bitmaps[signatures[offsets[row] : offsets[row + 1]]]
        )
        yield row, np.flatnonzero(np.unpackbits(candidate_bits, count=row))


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with the smallest node in its ``component``."""
    remaining_edges, merges = contract_graph(edges, max_edges_per_task)
    labels = materialize(
        remaining_edges.repartition(1).mapInArrow(_label, "node long, component long")
    )
    if not merges:
        return labels
    labels = propagate_labels(labels, merges)
    min_nodes = materialize(labels.groupBy("component").agg(F.min("node")))
    return materialize(relabel(labels, "component", min_nodes, spread_by="node"))


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes = np.unique(edges)
    edges = np.searchsorted(nodes, edges)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        parents = find_roots(parents)
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
