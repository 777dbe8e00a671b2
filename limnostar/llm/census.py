"""Distributed detection of duplicate hashes in a corpus, shuffling only a few bytes per hash.

Shuffling one row per hash would move several times the corpus size. Instead, documents are
hash-partitioned into shards. Each shard sends its distinct hashes, truncated to 32 bits and
without positions, as one request row per hash bucket. A bucket responds only for hashes that it
received at least twice, and the shard then rescans its texts to locate them. A shard sends each
hash at most twice, regardless of its frequency.

With a very large number of buckets, the request rows would be nearly empty. In that case they are
routed through several shuffle stages, as in a butterfly network: each stage resolves one digit of
the bucket ID, and responses follow the reverse path.

Truncated hashes can collide, so a few unique hashes are reported as duplicates, consistently
across all shards. Callers must treat the results as candidates and verify them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from limnostar.llm.arrays import HashLookupTable, mix64, run_offsets
from limnostar.llm.batches import pack_column, slice_batches, unpack_column
from limnostar.llm.documents import group_round_robin

# Sentinel bucket for hashes that are unique or not indexed. Any real bucket ID compares lower.
NO_BUCKET = np.iinfo(np.int64).max
# Maximum number of rows a shard's hashes are split across. Two stages support 16 million shards.
FAN_OUT = 4096

KeyLookup = Callable[[np.ndarray], np.ndarray]
BatchFinalizer = Callable[[pa.RecordBatch, KeyLookup], dict]

_REQUEST_SCHEMA = "node int, sender int, base long, keys binary, entry_keys binary, entry_values binary"
_RESPONSE_SCHEMA = "node int, base long, keys binary, values binary"


class DistributedKeyCounter:
    """Counts hashes in rows split by ``doc_id`` into at least ``n_shards``, batched by ``column``."""

    def __init__(
        self, rows: DataFrame, column: str, n_shards: int, fan_out: int = FAN_OUT
    ) -> None:
        n_stages = max(1, math.ceil(math.log(n_shards, fan_out)))
        radix = math.ceil(n_shards ** (1 / n_stages))
        self._hops = [
            _ShuffleStage(radix, radix**digit) for digit in reversed(range(n_stages))
        ]
        self._column = column
        self._n_nodes = radix**n_stages
        partition_hash = xxhash64(coalesce("doc_id", xxhash64(column)))
        node = pmod(partition_hash, lit(self._n_nodes)).cast("int")
        self._packs = self._deliver(rows.withColumn("node", node))

    def with_counts(
        self,
        hashes: Callable[[pa.RecordBatch], np.ndarray],
        finalize: BatchFinalizer,
        schema: pa.Schema,
    ) -> DataFrame:
        """Count ``hashes`` globally, then call ``finalize`` with each batch and a count lookup."""

        def map_shard(
            rows: Iterator[pa.RecordBatch], key_fn: Callable
        ) -> tuple[np.ndarray, ...]:
            keys, counts = _count_keys(
                np.concatenate([key_fn(hashes(batch)) for batch in rows])
            )
            return keys, counts, keys[counts > 2], counts[counts > 2] - 2

        def reduce_entries(
            counts: np.ndarray, indices: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            np.add.at(counts, indices, values)
            return counts

        return self._exchange(map_shard, reduce_entries, 1, finalize, schema)

    def with_homes(
        self,
        seed_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
        finalize: BatchFinalizer,
        schema: pa.Schema,
    ) -> DataFrame:
        """Assign a target bucket to every indexed hash that is probed at least twice.

        ``seed_fn`` returns a batch's probe hashes, the subset that it indexes, and a candidate
        bucket for each indexed hash. The lowest candidate is selected. ``finalize`` is then called
        with each batch and a lookup from hashes to their target buckets.
        """

        def map_shard(
            rows: Iterator[pa.RecordBatch], key_fn: Callable
        ) -> tuple[np.ndarray, ...]:
            probes, indexed, buckets = map(np.concatenate, zip(*map(seed_fn, rows)))
            entry_keys, indices = np.unique(key_fn(indexed), return_inverse=True)
            return (
                *_count_keys(key_fn(probes)),
                entry_keys,
                reduce_entries(entry_keys, indices, buckets),
            )

        def reduce_entries(
            counts: np.ndarray, indices: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            buckets = np.full(len(counts), NO_BUCKET)
            np.minimum.at(buckets, indices, values)
            return buckets

        return self._exchange(map_shard, reduce_entries, NO_BUCKET, finalize, schema)

    def _exchange(
        self,
        map_fn: Callable,
        reduce_fn: Callable,
        default: int,
        finalize: BatchFinalizer,
        schema: pa.Schema,
    ) -> DataFrame:
        """Send each shard's requests to the buckets and finalize its batches with the responses.

        ``map_fn`` returns a shard's keys and their counts, plus key-value entries for a subset of
        those keys. ``reduce_fn`` aggregates the entries into one value per duplicate key.
        """
        column = self._column
        first_stage = self._hops[0]
        last_stage = self._hops[-1]
        key_fn = partial(_bucket_keys, n_buckets=self._n_nodes)

        def build_requests(rows: pa.Table) -> pa.Table:
            keys, counts, *entries = map_fn(
                slice_batches(rows.to_batches(), column), key_fn
            )
            return first_stage.questions(
                rows["node"], np.repeat(keys, counts.clip(max=2)), *entries
            )

        def handle_requests(requests: pa.Table) -> pa.Table:
            keys, counts = _count_keys(last_stage.keys(requests))
            keys = keys[counts > 1]
            counts = counts[counts > 1]
            key_index = HashLookupTable(keys, np.arange(len(keys)))
            indices = key_index.get(last_stage.keys(requests, "entry_keys"), -1)
            entry_values, _ = unpack_column(requests["entry_values"], np.int64)
            values = reduce_fn(
                counts, indices[indices >= 0], entry_values[indices >= 0]
            )
            return last_stage.answers(requests, HashLookupTable(keys, values), default)

        def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            lookup = first_stage.known(responses)
            results = (
                finalize(batch, lambda hashes: lookup.get(key_fn(hashes), default))
                for batch in slice_batches(rows.to_batches(), column)
            )
            return pa.Table.from_batches(
                [pa.record_batch(result, schema) for result in results], schema
            )

        responses = self._consult(
            self._packs.applyInArrow(build_requests, _REQUEST_SCHEMA),
            0,
            handle_requests,
            default,
        )
        return self._packs.cogroup(responses).applyInArrow(
            apply_responses, from_arrow_schema(schema)
        )

    def _consult(
        self, requests: DataFrame, depth: int, handler: Callable, default: int
    ) -> GroupedData:
        """Route one stage's requests and return the responses, grouped by requesting node."""
        grouped = self._deliver(requests)
        if depth == len(self._hops) - 1:
            return self._deliver(grouped.applyInArrow(handler, _RESPONSE_SCHEMA))
        stage, next_stage = self._hops[depth : depth + 2]

        def relay_requests(requests: pa.Table) -> pa.Table:
            entry_keys = stage.keys(requests, "entry_keys")
            order = np.argsort(entry_keys)
            entries = (
                entry_keys[order],
                unpack_column(requests["entry_values"], np.int64)[0][order],
            )
            return next_stage.questions(
                requests["node"], np.sort(stage.keys(requests)), *entries
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return stage.answers(requests, next_stage.known(responses), default)

        responses = self._consult(
            grouped.applyInArrow(relay_requests, _REQUEST_SCHEMA),
            depth + 1,
            handler,
            default,
        )
        return self._deliver(
            grouped.cogroup(responses).applyInArrow(relay_responses, _RESPONSE_SCHEMA)
        )

    def _deliver(self, rows: DataFrame) -> GroupedData:
        return group_round_robin(rows, "node", self._n_nodes)


@dataclass(frozen=True)
class _ShuffleStage:
    """Partitions a node's keys across ``radix`` nodes, each covering ``stride`` buckets.

    Keys are stored as offsets from the ``base`` of those buckets, so the last stage needs 32 bits.
    """

    radix: int
    stride: int

    @property
    def _key_type(self) -> type:
        return np.uint32 if self.stride == 1 else np.int64

    def questions(
        self,
        node: pa.ChunkedArray,
        keys: np.ndarray,
        entry_keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        """Split a node's sorted keys and entries into one request row per receiver."""
        sender = node[0].as_py()
        digit_deltas = np.arange(self.radix) - sender // self.stride % self.radix
        receivers = sender + digit_deltas * self.stride
        bases = (receivers - receivers % self.stride) << 32
        offsets, entry_offsets = (
            np.append(np.searchsorted(array, bases), len(array))
            for array in (keys, entry_keys)
        )
        requests = {
            "node": receivers.astype(np.int32),
            "sender": np.full(self.radix, sender, dtype=np.int32),
            "base": bases,
            "keys": self._pack(keys, offsets, bases),
            "entry_keys": self._pack(entry_keys, entry_offsets, bases),
            "entry_values": pack_column(values, entry_offsets),
        }
        return pa.table(requests).filter(np.diff(offsets) > 0)

    def answers(
        self, requests: pa.Table, lookup: HashLookupTable, default: int
    ) -> pa.Table:
        """Build one response row per sender, omitting keys that have the default value."""
        keys = self.keys(requests)
        values = lookup.get(keys, default)
        non_default = np.flatnonzero(values != default)
        offsets = np.searchsorted(
            non_default, unpack_column(requests["keys"], self._key_type)[1]
        )
        responses = {
            "node": requests["sender"],
            "base": requests["base"],
            "keys": self._pack(keys[non_default], offsets, requests["base"].to_numpy()),
            "values": pack_column(values[non_default], offsets),
        }
        return pa.table(responses).filter(np.diff(offsets) > 0)

    def known(self, responses: pa.Table) -> HashLookupTable:
        """Build a lookup table from the responses received by one node."""
        responses = responses.sort_by("base")
        keys = self.keys(responses)
        run_starts = run_offsets(keys)[:-1]
        return HashLookupTable(
            keys[run_starts],
            unpack_column(responses["values"], np.int64)[0][run_starts],
        )

    def keys(self, rows: pa.Table, column: str = "keys") -> np.ndarray:
        """Decode the base-relative keys in ``column`` into absolute keys."""
        relative_keys, offsets = unpack_column(rows[column], self._key_type)
        return np.repeat(rows["base"].to_numpy(), np.diff(offsets)) + relative_keys

    def _pack(
        self, keys: np.ndarray, offsets: np.ndarray, bases: np.ndarray
    ) -> pa.Array:
        return pack_column(
            (keys - np.repeat(bases, np.diff(offsets))).astype(self._key_type), offsets
        )


def _bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket ID in the high 32 bits and the truncated hash in the low 32."""
    mixed = mix64(hashes).view(np.int64)
    low_mask = 0xFFFFFFFF
    return (((mixed >> 32) & low_mask) * n_buckets & ~low_mask) | (mixed & low_mask)


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)
