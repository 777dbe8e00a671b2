"""Benchmark decontamination of training data using spaced seeds (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item if a window of consecutive words matches the item with at most
a few substitutions. Hashing the whole window would miss such approximate matches. A spaced seed
hashes only the words selected by a fixed mask, and the masks are chosen so that at least one avoids
any allowed set of substitutions. Seed hits are then verified by comparing the surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
)

from limnostar.llm.arrays import (
    HashLookupTable,
    mix64,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from limnostar.llm.batches import pack_column, slice_batches, unpack_column
from limnostar.llm.documents import drop_documents
from limnostar.llm.tokens import Tokens, split_words
from limnostar.operators.joins import SkewedKeys, join_lookup
from limnostar.sources.scratch import materialize

# Benchmarks up to this size are broadcast. Each task's index needs about 20 times as much memory.
MAX_BROADCAST_BYTES = 8 << 20

_OVERLAP_SCHEMA = "doc_id long, item_id long, start long, end long, substitutions long"
_BYTES_PER_ITEM = 16
_HIT_BATCH_SIZE = 1 << 15
# Translation table that maps non-alphanumeric ASCII bytes to spaces.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    dtype=np.uint8,
)
# Non-ASCII spaces, quotes and dashes from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{B7}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than ``min_words``
    are skipped because they would match by chance. Matching ignores case and punctuation.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            self.substitutions < 0
            or not 0 < 2 * self._width <= self.min_words <= self.window
        ):
            raise ValueError("min_words must lie between a seed's words and the window")

    @property
    def _width(self) -> int:
        return min(self.window // (self.substitutions + 2), self.min_words // 2)

    @property
    def masks(self) -> list[str]:
        """The seed masks, with ``#`` for a hashed word and ``-`` for an ignored one.

        A window contains ``substitutions + 2`` blocks, so at least two must match exactly.
        There is one mask for each possible gap between those two blocks.
        """
        block = "#" * self._width
        return [
            block + "-" * gap * self._width + block
            for gap in range(self.substitutions + 1)
        ]

    def seeds(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return seed positions and hashes for each mask at every offset where it fits a text."""
        block_hashes = window_hashes(words.hashes, self._width)
        leading_hashes = mix64(block_hashes)
        positions, hashes = [], []
        for mask in self.masks:
            starts = np.flatnonzero(words.fits(len(mask)))
            positions.append(starts)
            hashes.append(
                leading_hashes[starts]
                + block_hashes[starts + len(mask) - self._width]
                + np.uint64(len(mask))
            )
        return np.concatenate(positions), np.concatenate(hashes)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per overlapping (``doc_id``, ``item_id``) pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``start`` and ``end`` are the
    zero-based word offsets spanning the document's overlaps, and ``substitutions`` is the minimum
    over all matching windows. Null and empty texts never match, and the result is empty if either
    input is. Rows with a null ID are ignored, and matches for rows sharing an ID are aggregated.

    A benchmark within ``max_broadcast_bytes`` is broadcast and probed without shuffling the
    documents. A larger one is first joined to the documents on seed, with the same result.
    """
    text = make_valid_utf8("text").alias("text")
    documents = documents.select(col("doc_id").cast("long"), text).dropna()
    items = benchmark.select(col("item_id").cast("long"), text).dropna()
    size_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    probe_fn = _probe_broadcast if size_bytes <= max_broadcast_bytes else _probe_joined
    overlaps = probe_fn(documents, items, rule).groupBy("doc_id", "item_id")
    return overlaps.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("substitutions").alias("substitutions"),
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the matched item count ``n_items`` per input row."""
    counts = find_overlaps(documents, benchmark, rule).groupBy("doc_id").count()
    n_items = coalesce("count", lit(0))
    flagged = documents.select("doc_id").join(counts, "doc_id", "left")
    return flagged.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by :func:`find_overlaps`, preserving all columns."""
    contaminated_ids = find_overlaps(documents, benchmark, rule).select("doc_id")
    return drop_documents(documents, materialize(contaminated_ids))


class SeedIndex:
    """An inverted index of benchmark seeds, with the item tokens needed to verify hits."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: OverlapRule) -> None:
        self._item_ids = item_ids.to_numpy()
        self._words = tokenize_normalized(texts)
        self._rule = rule
        positions, hashes = rule.seeds(self._words)
        order = np.argsort(hashes)
        self._positions = positions[order]
        self._offsets = run_offsets(hashes[order])
        unique_hashes = hashes[order][self._offsets[:-1]]
        self._seeds = HashLookupTable(unique_hashes, np.arange(len(unique_hashes)))

    def overlaps(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield verified overlaps. A document-item pair may appear in more than one batch."""
        words = tokenize_normalized(texts)
        positions, hashes = self._rule.seeds(words)
        seed_ids = self._seeds.get(hashes, -1)
        positions = positions[seed_ids >= 0]
        seed_ids = seed_ids[seed_ids >= 0]
        counts = self._offsets[seed_ids + 1] - self._offsets[seed_ids]

        chunk_offsets = run_offsets(np.cumsum(counts) // _HIT_BATCH_SIZE)
        for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
            doc_pos = np.repeat(positions[chunk], counts[chunk])
            item_pos = self._positions[
                concat_ranges(self._offsets[seed_ids[chunk]], counts[chunk])
            ]
            windows = self._verify(doc_ids.to_numpy(), words, doc_pos, item_pos)
            aggregations = [("start", "min"), ("end", "max"), ("substitutions", "min")]
            pairs = windows.group_by(
                ["doc_id", "item_id"], use_threads=False
            ).aggregate(aggregations)
            renames = {f"{name}_{agg}": name for name, agg in aggregations}
            yield from pairs.rename_columns(renames).select(
                windows.column_names
            ).to_batches()

    def _verify(
        self,
        doc_ids: np.ndarray,
        words: Tokens,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> pa.Table:
        """Return the windows around each hit that fit in both texts and satisfy the overlap rule."""
        rule, items = self._rule, self._words
        doc_idx = words.text_at(doc_pos)
        item_idx = items.text_at(item_pos)
        n_before = np.minimum(
            doc_pos - words.offsets[doc_idx], item_pos - items.offsets[item_idx]
        )
        n_after = np.minimum(
            words.offsets[doc_idx + 1] - doc_pos, items.offsets[item_idx + 1] - item_pos
        )
        window_size = np.minimum(
            items.offsets[item_idx + 1] - items.offsets[item_idx], rule.window
        )[:, None]

        context_offsets = np.arange(-rule.window, rule.window)
        doc_context = words.hashes.take(doc_pos[:, None] + context_offsets, mode="clip")
        mismatches = doc_context != items.hashes.take(
            item_pos[:, None] + context_offsets, mode="clip"
        )
        prefix_sums = np.cumsum(mismatches, axis=1)
        prefix_idx = np.arange(rule.window)
        substitutions = (
            np.take_along_axis(prefix_sums, prefix_idx + window_size, axis=1)
            - prefix_sums[:, prefix_idx]
        )

        shifts = context_offsets[prefix_idx + 1]
        in_bounds = (-shifts <= n_before[:, None]) & (
            shifts + window_size <= n_after[:, None]
        )
        max_substitutions = np.where(window_size == rule.window, rule.substitutions, 0)
        hit_idx, shift_idx = np.nonzero(
            in_bounds
            & (substitutions <= max_substitutions)
            & (window_size >= rule.min_words)
        )
        starts = doc_pos[hit_idx] + shifts[shift_idx] - words.offsets[doc_idx[hit_idx]]
        windows = {
            "doc_id": doc_ids[doc_idx[hit_idx]],
            "item_id": self._item_ids[item_idx[hit_idx]],
            "start": starts,
            "end": starts + window_size[hit_idx, 0],
            "substitutions": substitutions[hit_idx, shift_idx],
        }
        return pa.table(windows)


def tokenize_normalized(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, treating punctuation as whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    data, offsets = unpack_column(normalized, np.uint8)
    return split_words(pack_column(_PUNCTUATION_TO_SPACE.take(data), offsets))


def _probe_broadcast(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    broadcast_items = documents.sparkSession.sparkContext.broadcast(
        items.distinct().toArrow()
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(
            broadcast_items.value["item_id"], broadcast_items.value["text"], rule
        )
        for batch in slice_batches(batches, "text"):
            yield from index.overlaps(batch["doc_id"], batch["text"])

    return documents.mapInArrow(probe, _OVERLAP_SCHEMA)


def _probe_joined(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = tokenize_normalized(batch["text"])
            positions, hashes = rule.seeds(words)
            columns = [
                batch.column(0).take(words.text_at(positions)),
                hashes.view(np.int64),
            ]
            seeds = pa.table(columns, names=["id", "seed"])
            yield from seeds.group_by(["id", "seed"], use_threads=False).aggregate(
                []
            ).to_batches()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            item_ids = batch["item_id"].take(
                pc.list_parent_indices(batch["item_texts"])
            )
            index = SeedIndex(item_ids, batch["item_texts"].flatten(), rule)
            yield from index.overlaps(batch["doc_id"], batch["text"])

    doc_seeds = documents.mapInArrow(extract_seeds, "doc_id long, seed long")
    item_seeds = items.mapInArrow(extract_seeds, "item_id long, seed long")
    n_salts = SkewedKeys(doc_seeds, ["seed"]).salts(["seed"])
    doc_seeds = doc_seeds.withColumn("salt", pmod(F.hash("doc_id"), n_salts))
    item_seeds = item_seeds.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    hits = doc_seeds.join(item_seeds, ["seed", "salt"]).select("doc_id", "item_id")

    item_texts = items.groupBy("item_id").agg(collect_set("text").alias("item_texts"))
    candidates = join_lookup(
        materialize(hits.distinct()), item_texts, ["item_id"], spread_by="doc_id"
    )
    return candidates.join(documents, "doc_id").mapInArrow(
        verify_candidates, _OVERLAP_SCHEMA
    )
