"""Join helpers that handle null keys and data skew."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from limnostar.operators.sizing import fits_broadcast, shuffle_partitions

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
# Below this many rows per salt, replicating the lookup row is not worth the cost.
_MIN_ROWS_PER_SALT = 16


class SkewedKeys:
    """Detect hot keys and assign each a salt count based on its row count.

    A key is hot when its row count exceeds half the average shuffle partition size, so there are
    fewer than two hot keys per partition. All ``key_sets`` are counted lazily in a single pass,
    the first time a join needs them.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = [tuple(keys) for keys in key_sets]

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the salt count for each row's key, which is 1 unless the key is hot."""
        # Equal values of different types hash differently, so cast to the types used for counting.
        typed_keys = [
            col(key).try_cast(self._rows.schema[key].dataType) for key in keys
        ]
        n_salts = lit(1)
        for count, hashes in self._hashes_by_salts[
            self._key_sets.index(tuple(keys))
        ].items():
            n_salts = when(xxhash64(*typed_keys).isin(hashes), count).otherwise(n_salts)
        return n_salts

    @cached_property
    def _hashes_by_salts(self) -> list[dict[int, list[int]]]:
        hashes = array(*(xxhash64(*keys) for keys in self._key_sets))
        key_counts = (
            self._rows.select(posexplode(hashes).alias("key_set", "key_hash"))
            .groupBy("key_set", "key_hash")
            .agg(F.count("*").alias("size"))
        )
        n_rows = key_counts.agg(F.sum("size")).scalar() / len(self._key_sets)
        total_salts = shuffle_partitions(self._rows.sparkSession) * _SALTS_PER_PARTITION
        n_salts = col("size") / greatest(n_rows / total_salts, lit(_MIN_ROWS_PER_SALT))
        # Round up to a power of two to keep the expression short, however many keys are hot.
        exponents = key_counts.select(
            "key_set", "key_hash", ceil(log2(n_salts)).alias("doublings")
        )

        hot_hashes = [defaultdict(list) for _ in self._key_sets]
        for key_set, key_hash, exponent in exponents.filter(
            col("doublings") > 1
        ).collect():
            hot_hashes[key_set][2**exponent].append(key_hash)
        return hot_hashes


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    null_safe: bool = False,
    hot_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that has one row per key.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast. A
    larger one uses a salted shuffle join: each hot key is salted in proportion to its row count,
    and only the lookup rows for hot keys are replicated.

    Args:
        spread_by: A column of ``rows`` that varies within a key, ideally an id. It is hashed to
            get a deterministic salt, so a retried task sends each row to the same partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        hot_keys: Key counts shared between joins, or computed from a cheaper table than ``rows``.
            They affect only partition balance, never the join result.
    """
    keys = list(keys)
    if not fits_broadcast(lookup):
        n_salts = (hot_keys or SkewedKeys(rows, keys)).salts(keys)
        rows = rows.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        keys.append("_salt")
    joined = (
        join_null_safe(rows, lookup, keys, how)
        if null_safe
        else rows.join(lookup, keys, how)
    )
    return joined.drop("_salt")
