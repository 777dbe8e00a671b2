"""Co-locate the repeated passages of a corpus so that tasks can match them exactly.

A whole corpus is too large to index in one task. Instead, seeds (hashes shared by identical
windows) identify candidate duplicates, and a distributed count assigns each repeated seed a bucket
(the ``home`` column): a token range of one document that contains the seed. Identical windows map
to the same bucket. Adjacent windows usually do too, so a passage is shuffled as a single segment,
and unique text is never sent to a bucket.

Oversized buckets are salted into slices. The first occurrence of each window within a slice is
then re-bucketed by the hash of the full window, until every bucket fits in one task.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from limnostar.llm.arrays import (
    span_coverage_mask,
    mix64,
    lengths_to_offsets,
    positions_in_rows,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from limnostar.llm.batches import (
    SLICE_BYTES,
    pack_column,
    slice_batches,
    rebatch_by_group,
)
from limnostar.llm.census import NO_BUCKET, KeyLookup, DistributedKeyCounter
from limnostar.llm.documents import (
    select_id_and_text,
    task_count,
    task_size,
    total_bytes,
)
from limnostar.llm.tokens import Tokens
from limnostar.operators.joins import join_lookup
from limnostar.operators.sizing import shuffle_partitions
from limnostar.sources.scratch import materialize

# Maximum bytes of text in a bucket before it is split into slices.
BUCKET_BYTES = 1 << 20

_BUCKET_TOKENS = 1024
_MAX_SEGMENT_WINDOWS = 4096
# Later passes use smaller partitions because every window is a seed.
_FIRST_PASS_PARTITION_BYTES = 8 << 20
_LATER_PASS_PARTITION_BYTES = 1 << 20
_UNSLICED = -1

_POSITION_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64())]
_SEGMENT_SCHEMA = pa.schema(
    [("home", pa.int64()), *_POSITION_FIELDS, ("data", pa.binary())]
)
_MATCH_RESULT_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("end", pa.int64()), ("data", pa.binary())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Segments:
    """Tokenized document segments, each with its document id and starting token offset."""

    tokens: Tokens
    doc_ids: np.ndarray
    starts: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document id and in-document offset of each token position."""
        segment_indices = self.tokens.text_at(positions)
        return (
            self.doc_ids[segment_indices],
            positions
            - self.tokens.offsets[segment_indices]
            + self.starts[segment_indices],
        )

    def places(self) -> np.ndarray:
        """Return every token's offset within its document."""
        return concat_ranges(self.starts, self.tokens.counts)


class SeedingStrategy(Protocol):
    """Selects seeds so that any two identical windows share a seed indexed by one of them."""

    def seeds(self, pieces: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash at every position, the probe positions and the indexed positions."""

    def homes(self, tokens: Tokens, bucket_lookup: KeyLookup) -> np.ndarray:
        """Return each window's bucket, which must depend only on that window's tokens."""


@dataclass(frozen=True)
class DedupStrategy:
    """The window size, tokenizer, seeding and matcher of an exact deduplication method.

    ``match`` takes the segments of one or more buckets and returns, for every position, whether
    the window starting there duplicates an earlier window in those segments.
    """

    window: int
    split: Callable[[pa.Array], Tokens]
    seeding: SeedingStrategy
    match: Callable[[Segments, int], np.ndarray]

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a repeat must be at least two tokens long")

    def pieces(self, rows: pa.RecordBatch | pa.Table) -> Segments:
        """Tokenize rows of ``doc_id``, ``start`` and ``data`` into segments."""
        return Segments(
            self.split(rows["data"]),
            rows["doc_id"].to_numpy(),
            rows["start"].to_numpy(),
        )


@dataclass(frozen=True)
class _FullWindowSeeding:
    window: int

    def seeds(self, pieces: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.flatnonzero(pieces.tokens.fits(self.window))
        return window_hashes(pieces.tokens.hashes, self.window), positions, positions

    def homes(self, tokens: Tokens, bucket_lookup: KeyLookup) -> np.ndarray:
        return bucket_lookup(window_hashes(tokens.hashes, self.window))


def remove_repeats(
    documents: DataFrame, strategy: DedupStrategy, bucket_bytes: int
) -> DataFrame:
    """Remove every token covered by a duplicate window.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_removed``, the maximal removed
    ``spans`` as half-open token ranges, and the ``kept`` bytes.
    """
    texts = select_id_and_text(documents).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    spans = _find_repeated_spans(texts.dropna(), strategy, bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("cut")
    )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data"):
            yield _remove_spans(batch, strategy.split(batch["data"]))

    # Materialized spans compress so well that Spark would broadcast data many times larger than
    # its threshold. A shuffle hash join prevents that and, unlike a sort-merge join, does not sort
    # the texts.
    with_spans = texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return with_spans.mapInArrow(
        deduplicate_partition, from_arrow_schema(_DEDUP_RESULT_SCHEMA)
    )


def _find_repeated_spans(
    texts: DataFrame, strategy: DedupStrategy, bucket_bytes: int
) -> DataFrame:
    spark = texts.sparkSession
    segments = texts.withColumn("start", lit(0).cast("long"))
    seeding = strategy.seeding
    partition_bytes = _FIRST_PASS_PARTITION_BYTES
    spans = []
    # The size limit grows each pass, so the loop ends even if one document overflows a bucket.
    for doublings in itertools.count(step=2):
        n_partitions = task_count(spark, total_bytes(segments, "data"), partition_bytes)
        bucketed = materialize(
            _assign_buckets(
                DistributedKeyCounter(segments, "data", n_partitions), strategy, seeding
            )
        )
        slice_bytes = task_size(
            spark, total_bytes(bucketed, "data"), bucket_bytes << doublings
        )
        match_results = materialize(
            _match_within_buckets(bucketed, strategy, slice_bytes)
        )
        spans.append(match_results.where(col("data").isNull()).drop("data"))
        segments = match_results.where(col("data").isNotNull()).drop("end")
        if segments.isEmpty():
            return reduce(DataFrame.union, spans)
        seeding = _FullWindowSeeding(strategy.window)
        partition_bytes = _LATER_PASS_PARTITION_BYTES


def _assign_buckets(
    key_counter: DistributedKeyCounter,
    strategy: DedupStrategy,
    seeding: SeedingStrategy,
) -> DataFrame:
    def extract_seeds(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments = strategy.pieces(batch)
        hashes, probe_positions, indexed_positions = seeding.seeds(segments)
        doc_ids, doc_offsets = segments.locate(indexed_positions)
        buckets = (mix64(doc_ids) >> np.uint64(2)).view(
            np.int64
        ) + doc_offsets // _BUCKET_TOKENS
        return hashes[probe_positions], hashes[indexed_positions], buckets

    def split_by_bucket(batch: pa.RecordBatch, bucket_lookup: KeyLookup) -> dict:
        segments = strategy.pieces(batch)
        buckets = seeding.homes(segments.tokens, bucket_lookup)
        buckets[~segments.tokens.fits(strategy.window)] = NO_BUCKET
        starts, stops = _find_runs(buckets, without=NO_BUCKET)

        n_chunks = -((starts - stops) // _MAX_SEGMENT_WINDOWS)
        chunk_offsets = (
            positions_in_rows(lengths_to_offsets(n_chunks)) * _MAX_SEGMENT_WINDOWS
        )
        starts = np.repeat(starts, n_chunks) + chunk_offsets
        stops = np.minimum(np.repeat(stops, n_chunks), starts + _MAX_SEGMENT_WINDOWS)
        data = segments.tokens.cut(starts, stops + strategy.window - 1)
        return dict(
            zip(
                _SEGMENT_SCHEMA.names, (buckets[starts], *segments.locate(starts), data)
            )
        )

    return key_counter.with_homes(extract_seeds, split_by_bucket, _SEGMENT_SCHEMA)


def _match_within_buckets(
    segments: DataFrame, strategy: DedupStrategy, slice_bytes: int
) -> DataFrame:
    """Return duplicate spans (null ``data``) and segments for the next pass (non-null ``data``)."""
    n_slices = ceil(F.sum(length("data")) / slice_bytes).alias("n_slices")
    oversized_buckets = materialize(
        segments.groupBy("home").agg(n_slices).where(col("n_slices") > 1)
    )
    slice_id = coalesce(pmod(xxhash64("doc_id", "start"), "n_slices"), lit(_UNSLICED))
    sliced = join_lookup(
        segments, oversized_buckets, ["home"], spread_by="doc_id", how="left"
    )
    sliced = sliced.select(*segments.columns, slice_id.alias("slice"))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["home", "slice"], SLICE_BYTES):
            group = strategy.pieces(rows)
            is_duplicate = strategy.match(group, strategy.window)
            is_sliced = group.tokens.per_token(rows["slice"].to_numpy() != _UNSLICED)
            is_unresolved = (
                is_sliced & ~is_duplicate & group.tokens.fits(strategy.window)
            )
            yield _build_match_batch(
                group, is_duplicate, strategy.window, with_data=False
            )
            yield _build_match_batch(
                group, is_unresolved, strategy.window, with_data=True
            )

    # Send a bucket's slices to consecutive partitions; with hash partitioning they could collide.
    n_partitions = shuffle_partitions(segments.sparkSession)
    partition_id = pmod(F.hash("home") + col("slice"), lit(n_partitions)).cast("int")
    grouped = sliced.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "home", "slice"
    )
    return grouped.mapInArrow(match_partition, from_arrow_schema(_MATCH_RESULT_SCHEMA))


def _find_runs(values: np.ndarray, without: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = run_offsets(values)
    keep_mask = values[offsets[:-1]] != without
    return offsets[:-1][keep_mask], offsets[1:][keep_mask]


def _build_match_batch(
    segments: Segments, mask: np.ndarray, window: int, with_data: bool
) -> pa.RecordBatch:
    starts, stops = _find_runs(mask, without=False)
    stops = stops + window - 1
    doc_ids, doc_offsets = segments.locate(starts)
    data = (
        segments.tokens.cut(starts, stops)
        if with_data
        else pa.nulls(len(starts), pa.binary())
    )
    return pa.record_batch(
        [doc_ids, doc_offsets, doc_offsets + stops - starts, data],
        schema=_MATCH_RESULT_SCHEMA,
    )


def _remove_spans(batch: pa.RecordBatch, tokens: Tokens) -> pa.RecordBatch:
    row_indices, spans = (
        pc.list_parent_indices(batch["cut"]).to_numpy(),
        batch["cut"].flatten(),
    )
    # Pad one position between texts so that spans from adjacent texts do not merge.
    bases = tokens.offsets + np.arange(len(tokens.offsets))
    bounds = (
        np.minimum(bound.to_numpy(), tokens.counts[row_indices])
        for bound in spans.flatten()
    )
    starts, ends = _find_runs(
        span_coverage_mask(
            *(bases[row_indices] + bound for bound in bounds), bases[-1]
        ),
        False,
    )

    span_offsets = np.searchsorted(starts, bases)
    row_indices = np.repeat(np.arange(len(batch)), np.diff(span_offsets))
    merged_spans = pa.StructArray.from_arrays(
        [starts - bases[row_indices], ends - bases[row_indices]], _SPAN_TYPE.names
    )

    removed_starts = tokens.starts[starts - row_indices]
    removed_lengths = tokens.ends[ends - row_indices - 1] - removed_starts
    text_offsets = lengths_to_offsets(
        pc.binary_length(batch["data"]).fill_null(0).to_numpy()
    )
    kept_bytes = np.delete(tokens.data, concat_ranges(removed_starts, removed_lengths))
    columns = [
        batch["doc_id"],
        tokens.counts,
        np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        pa.ListArray.from_arrays(span_offsets, merged_spans),
        pack_column(
            kept_bytes, text_offsets - lengths_to_offsets(removed_lengths)[span_offsets]
        ),
    ]
    return pa.record_batch(columns, schema=_DEDUP_RESULT_SCHEMA)
