"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Count each shingle's document frequency and prune documents with too few shared shingles to
   reach the threshold. Group identical shingle sets into equivalence classes.
2. Generate prefix signatures for each class representative. A second counting pass assigns every
   shared signature to a bucket (``home``). Each representative is replicated to the buckets of
   its signatures, which co-locates similar sets.
3. Verify the candidate pairs in each bucket against their shingle sets. Oversized buckets are
   split into blocks. A tile is the unit of work compared within a task: one block or a block pair.

Shingles are compared by 64-bit hash, and only within a candidate pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from limnostar.llm.arrays import (
    distinct_per_row,
    mix64,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from limnostar.llm.batches import rebatch_by_group
from limnostar.llm.census import NO_BUCKET, KeyLookup, DistributedKeyCounter
from limnostar.llm.documents import (
    drop_documents,
    select_id_and_text,
    task_count,
    task_size,
    total_bytes,
)
from limnostar.llm.linking import EDGE_SCHEMA, find_connected_components, verify_tile
from limnostar.llm.prefixes import PrefixScheme
from limnostar.llm.tokens import split_words
from limnostar.operators.components import relabel
from limnostar.operators.joins import join_lookup
from limnostar.operators.ranking import first_per_key
from limnostar.sources.scratch import materialize

# Minimum document frequencies at which a shingle is indexed in pairs and in triples, respectively.
FREQUENCY_CLASS_BOUNDS = (16, 4096)
MEMBERS_PER_BLOCK = 1000

# A bucket entry larger than this counts as proportionally more than one block member.
_MEMBER_BYTES = 4096
_TEXT_PARTITION_BYTES = 8 << 20
_TOKEN_PARTITION_BYTES = 2 << 20
# About (block size / this value) entries are replicated to all blocks of their bucket as bridges.
_BRIDGE_RARITY = 8

_SHINGLE_SET_FIELDS = [
    ("doc_id", pa.int64()),
    ("n_shingles", pa.int64()),
    ("tokens", pa.binary()),
]
_SHINGLE_SET_SCHEMA = pa.schema(
    [*_SHINGLE_SET_FIELDS, ("classes", pa.binary()), ("set_key", pa.binary())]
)
_BUCKET_ENTRY_SCHEMA = pa.schema(
    [*_SHINGLE_SET_FIELDS, ("home", pa.int64()), ("signatures", pa.binary())]
)


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text forms a single shingle. A null or blank text has an empty set and
    never matches. Rows with a null ID never match either, and their derived IDs are also null.
    Rows with the same ID are treated as one document. Other columns are ignored, and empty input
    produces empty results.

    The constructor generates candidates, and the methods verify them. ``class_bounds`` and
    ``block_members`` affect performance only, not the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.75,
        class_bounds: tuple[int, ...] = FREQUENCY_CLASS_BOUNDS,
        block_members: int = MEMBERS_PER_BLOCK,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        scheme = PrefixScheme(self._threshold, class_bounds)
        self._sets = materialize(
            _build_shingle_sets(select_id_and_text(documents), shingle_words, scheme)
        )
        self._classes = materialize(
            first_per_key(self._sets.dropna(), ["set_key"], ["doc_id"])
        )

        n_bytes = F.length("tokens") + F.length("signatures")
        weight = greatest(n_bytes / _MEMBER_BYTES, lit(1.0))
        entries = materialize(_visits(self._classes, scheme).withColumn("room", weight))
        total_weight = entries.agg(F.sum("room")).first()[0] or 0
        block_fraction = col("room") / task_size(
            documents.sparkSession, total_weight, block_members
        )
        self._visits = entries.withColumns(
            {
                "blocks": block_fraction,
                "component": col("doc_id"),
                "draw": xxhash64("home", "doc_id"),
            }
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each input row.

        Documents with identical shingle sets form a class, represented by its smallest ID.
        """
        class_ids = self._classes.select("set_key", col("doc_id").alias("class_id"))
        shingle_sets = self._sets.select("doc_id", "n_shingles", "set_key")
        joined = join_lookup(
            shingle_sets, class_ids, ["set_key"], spread_by="doc_id", how="left"
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
        return joined.select("doc_id", "n_shingles", class_id.alias("class_id"))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of class representatives ``a`` < ``b``, with their ``jaccard``.

        The output can be quadratic in the number of near-duplicates; :meth:`components` is not.
        """
        tiles = _assign_tiles(self._visits.withColumn("settled", lit(False)))
        return self._verify(tiles, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return the members with ``component_id``, the smallest ID in their connected component.

        The first pass compares entries within each block, including a few bridge entries that are
        replicated to all blocks of their bucket. This connects a large near-duplicate cluster in
        linear time. The second pass compares across blocks, but only for entries that are still
        outside their bucket's largest component and that pass the bucket's size filter.
        """
        n_blocks = ceil(F.sum("blocks")).alias("n_blocks")
        bucket_stats = self._visits.groupBy("home").agg(
            n_blocks,
            F.min("n_shingles").alias("min_size"),
            F.max(self._largest_partner()).alias("max_partner"),
            max_by("doc_id", self._largest_partner()).alias("hub"),
        )
        oversized_buckets = materialize(bucket_stats.where("n_blocks > 1"))
        labels = find_connected_components(
            self._verify(_assign_blocks(self._visits, oversized_buckets), spanning=True)
        )
        if not oversized_buckets.isEmpty():
            cross_block_edges = materialize(
                self._links_across_blocks(oversized_buckets, labels)
            )
            if not cross_block_edges.isEmpty():
                labels = find_connected_components(
                    cross_block_edges.select("a", "b").union(labels)
                )
        members = materialize(self.members()).withColumn(
            "component_id", col("class_id")
        )
        return relabel(members, "component_id", labels, spread_by="doc_id")

    def _largest_partner(self) -> Column:
        """Return the maximum size of a matching set, assuming it has all the row's shared tokens."""
        numerator, denominator = self._threshold.as_integer_ratio()
        n_shared = F.length("tokens") / np.uint64().itemsize
        return floor(n_shared * (numerator + denominator) / numerator) - col(
            "n_shingles"
        )

    def _links_across_blocks(
        self, oversized_buckets: DataFrame, labels: DataFrame
    ) -> DataFrame:
        entries = (
            join_lookup(self._visits, oversized_buckets, ["home"], spread_by="doc_id")
            .where(self._largest_partner() >= col("min_size"))
            .where(col("n_shingles") <= col("max_partner"))
        )
        entries = materialize(relabel(entries, "component", labels, spread_by="home"))
        sizes = entries.groupBy("home", "component").count()
        largest_components = materialize(
            sizes.groupBy("home").agg(max_by("component", "count").alias("core"))
        )
        entries = join_lookup(entries, largest_components, ["home"], spread_by="doc_id")
        in_largest = col("component") == col("core")
        return self._verify(
            _assign_tiles(entries.withColumn("settled", in_largest)), spanning=True
        )

    def _verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold
        keys = ["home", "tile"]

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for members in rebatch_by_group(batches, keys):
                if edges := list(verify_tile(members, threshold, spanning)):
                    yield pa.record_batch(list(zip(*edges)), schema=EDGE_SCHEMA)

        tiles = tiles.select(
            *_BUCKET_ENTRY_SCHEMA.names, "component", "tile"
        ).repartition(*keys)
        sorted_tiles = tiles.sortWithinPartitions(*keys, "doc_id")
        return sorted_tiles.mapInArrow(verify_partition, from_arrow_schema(EDGE_SCHEMA))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep rows whose ID is null or the smallest in their component, preserving all columns."""
    components = JaccardJoin(documents, shingle_words, threshold).components()
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return drop_documents(documents, materialize(duplicate_ids))


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = window_hashes(words.hashes, shingle_words)
    is_shingle = words.fits(shingle_words)
    for length in range(1, shingle_words):
        starts = words.offsets[:-1][words.counts == length]
        word_hashes = words.hashes[concat_ranges(starts, np.full(len(starts), length))]
        hashes[starts], is_shingle[starts] = (
            window_hashes(word_hashes, length)[::length],
            True,
        )
    positions = np.flatnonzero(is_shingle)
    return distinct_per_row(
        mix64(hashes[positions]), np.searchsorted(positions, words.offsets)
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Return one row per document. Shared tokens and the set key are null if it cannot match."""

    def build_set_columns(batch: pa.RecordBatch, lookup_counts: KeyLookup) -> dict:
        shingles, offsets = shingle_hashes(batch["text"], shingle_words)
        counts = lookup_counts(shingles)
        sizes = np.diff(offsets)
        n_shared = np.diff(np.searchsorted(np.flatnonzero(counts > 1), offsets))
        numerator, denominator = scheme.threshold.as_integer_ratio()

        encoded_sets = [(None, None, None)] * len(batch)
        for row in np.flatnonzero(
            (sizes > 0) & (n_shared * denominator >= sizes * numerator)
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            tokens, classes = scheme.arrange(shingles[row_slice], counts[row_slice])
            set_key = blake2b(shingles[row_slice], digest_size=16).digest()
            encoded_sets[row] = (tokens.tobytes(), classes.tobytes(), set_key)
        return dict(
            zip(
                _SHINGLE_SET_SCHEMA.names, (batch["doc_id"], sizes, *zip(*encoded_sets))
            )
        )

    n_partitions = task_count(
        texts.sparkSession, total_bytes(texts, "text"), _TEXT_PARTITION_BYTES
    )
    counter = DistributedKeyCounter(texts, "text", n_partitions)
    return counter.with_counts(
        lambda batch: shingle_hashes(batch["text"], shingle_words)[0],
        build_set_columns,
        _SHINGLE_SET_SCHEMA,
    )


def _iter_shingle_sets(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    columns = (batch[name].to_pylist() for name in ("tokens", "classes", "n_shingles"))
    for tokens, classes, size in zip(*columns):
        yield np.frombuffer(tokens, np.uint64), np.frombuffer(classes, np.int8), size


def _visits(shingle_sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return one entry per (shingle set, bucket), with the set's signatures in that bucket."""

    def compute_signatures(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probing = [
            scheme.probing(*shingle_set) for shingle_set in _iter_shingle_sets(batch)
        ]
        indexed = [
            scheme.indexed(*shingle_set) for shingle_set in _iter_shingle_sets(batch)
        ]
        buckets = (mix64(batch["doc_id"].to_numpy()) >> np.uint64(2)).view(np.int64)
        return (
            np.concatenate(probing),
            np.concatenate(indexed),
            buckets.repeat([*map(len, indexed)]),
        )

    def build_bucket_entries(batch: pa.RecordBatch, lookup_buckets: KeyLookup) -> dict:
        row_indices = []
        entries = {"home": [], "signatures": []}
        for row, shingle_set in enumerate(_iter_shingle_sets(batch)):
            signatures = scheme.probing(*shingle_set)
            buckets = lookup_buckets(signatures)
            order = np.argsort(buckets)[: np.count_nonzero(buckets != NO_BUCKET)]
            for group_indices in np.split(order, run_offsets(buckets[order])[:-1])[1:]:
                row_indices.append(row)
                entries["home"].append(buckets[group_indices[0]])
                entries["signatures"].append(signatures[group_indices].tobytes())
        replicated_rows = batch.take(pa.array(row_indices, pa.int64()))
        return {
            name: replicated_rows[name] for name, _ in _SHINGLE_SET_FIELDS
        } | entries

    n_partitions = task_count(
        shingle_sets.sparkSession,
        total_bytes(shingle_sets, "tokens"),
        _TOKEN_PARTITION_BYTES,
    )
    return DistributedKeyCounter(
        shingle_sets.drop("set_key"), "tokens", n_partitions
    ).with_homes(compute_signatures, build_bucket_entries, _BUCKET_ENTRY_SCHEMA)


def _assign_blocks(entries: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Assign each entry to its block's tile, replicating bridges to all blocks of their bucket."""
    entries = join_lookup(
        entries, oversized_buckets, ["home"], spread_by="doc_id", how="left"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    is_bridge = (col("doc_id") == col("hub")) | (
        pmod("draw", n_blocks * _BRIDGE_RARITY) == 0
    )
    assigned_block = array(pmod("draw", n_blocks))
    tiles = when(is_bridge, sequence(lit(0), n_blocks - 1)).otherwise(assigned_block)
    return entries.withColumn("tile", explode(tiles))


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate entries so every pair in a bucket shares a tile, unless both are ``settled``."""
    is_settled = col("settled")
    block_counts = entries.groupBy("home").agg(
        ceil(F.sum(when(~is_settled, col("blocks")))).alias("n_open"),
        ceil(F.sum(when(is_settled, col("blocks")).otherwise(0))).alias("n_settled"),
    )
    entries = join_lookup(
        entries,
        materialize(block_counts.where("n_open > 0")),
        ["home"],
        spread_by="doc_id",
    )

    n_open = col("n_open")
    n_blocks = col("n_open") + col("n_settled")
    block = when(is_settled, n_open + pmod("draw", "n_settled")).otherwise(
        pmod("draw", n_open)
    )
    paired_blocks = sequence(lit(0), when(is_settled, n_open).otherwise(n_blocks) - 1)
    tile = least(block, "partner") * n_blocks + greatest(block, "partner")
    return entries.withColumn("partner", explode(paired_blocks)).withColumn(
        "tile", tile
    )
