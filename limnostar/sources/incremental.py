"""Parquet tables that are updated incrementally, one named load at a time.

Each load is an immutable partition folder, ``load=<number>-<name>``, that is committed
atomically. Writes are idempotent by load name, so repeated exports and replayed micro-batches
do not create duplicates.

A table supports one writer at a time, identified by a ``_writer-<id>`` marker folder. While that
marker exists, no other writer has changed the table, so a stream lists the loads only once.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from limnostar.operators.joins import join_null_safe
from limnostar.operators.ranking import last_per_key
from limnostar.operators.shaping import create_empty_df, union_all
from limnostar.sources.filesystem import exists, list_names, make_folder, move
from limnostar.sources.outputs import publishing
from limnostar.sources.tables import table_location

_WRITER_MARKER_PREFIX = "_writer-"
_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_LOAD_FOLDER_PATTERN = re.compile(
    rf"load=(?P<number>\d+)-(?P<name>{_LOAD_NAME_PATTERN.pattern})"
)


class _Load(NamedTuple):
    number: int
    name: str

    @property
    def folder(self) -> str:
        return f"load={self.number:010d}-{self.name}"


class _IncrementalTable:
    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: StructType
    ) -> None:
        self._spark = spark
        self._location = table_location(folder, name)
        self._schema = schema
        self._signature = f"{self._location}/{_WRITER_MARKER_PREFIX}{uuid.uuid4().hex}"
        self._known_loads: list[_Load] | None = None

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial load if the table has no loads yet."""
        if not self.is_started():
            self._write("initial", rows)

    def is_started(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads())

    def has_load(self, load: str) -> bool:
        """Return whether a load with the given name has been committed."""
        return any(committed.name == load for committed in self._loads())

    def _loads(self) -> list[_Load]:
        """Return all committed loads, oldest first."""
        if (cached_loads := self._known_loads) and exists(self._spark, self._signature):
            return cached_loads
        names = list_names(self._spark, self._location)
        matches = [
            _LOAD_FOLDER_PATTERN.fullmatch(name)
            for name in names
            if name[0] not in "_."
        ]
        if not all(matches):
            raise ValueError(
                f"{self._location} is not kept in loads; initialise a copy of it"
            )
        return [_Load(int(match["number"]), match["name"]) for match in matches]

    def _next_number(self) -> int:
        loads = self._loads()
        return loads[-1].number + 1 if loads else 0

    def _read(self, loads: Sequence[_Load]) -> DataFrame:
        folders = [f"{self._location}/{load.folder}" for load in loads]
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _write(self, load: str, rows: DataFrame, skipped_numbers: int = 0) -> None:
        if not _LOAD_NAME_PATTERN.fullmatch(load):
            raise ValueError(
                f"a load name holds only letters, digits, '_', '.' and '-': {load!r}"
            )
        if self.has_load(load):
            return
        loads = [*self._loads(), _Load(self._next_number() + skipped_numbers, load)]
        # Invalidate the cache: after a failure, only a new listing shows if the load committed.
        self._known_loads = None
        self._sign()
        with publishing(self._spark, self._location) as staging_dir:
            rows.select(*self._schema.names).write.parquet(
                f"{staging_dir}/{loads[-1].folder}"
            )
        self._known_loads = loads

    def _sign(self) -> None:
        if exists(self._spark, self._signature):
            return
        for name in list_names(self._spark, self._location):
            if name.startswith(_WRITER_MARKER_PREFIX):
                move(self._spark, f"{self._location}/{name}", self._signature)
                return
        make_folder(self._spark, self._signature)


class AppendTable(_IncrementalTable):
    """An append-only table. Any Parquet reader can read its loads as a single table."""

    def append(self, load: str, rows: DataFrame) -> None:
        """Append the rows, unless a load with this name is already committed."""
        self._write(load, rows)

    def read(self) -> DataFrame:
        """Return the rows of all loads."""
        return self._read(self._loads())

    def last_id(self, column: str) -> int:
        """Return the maximum of an id that increases across loads, or 0 for an empty table.

        Only the latest non-empty load is read.
        """
        for load in reversed(self._loads()):
            max_id = self._read([load]).agg(F.max(column)).first()[0]
            if max_id is not None:
                return max_id
        return 0

    def read_marking(self, load: str) -> DataFrame:
        """Return all rows, with ``is_new`` flagging those added by the given load."""
        loads = self._loads()
        new_df = self._read(
            [committed for committed in loads if committed.name == load]
        )
        existing_df = self._read(
            [committed for committed in loads if committed.name != load]
        )
        return existing_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )


class SnapshotTable(_IncrementalTable):
    """A small table where each load is a full snapshot. Only the latest load is read."""

    def replace(self, load: str, rows: DataFrame) -> None:
        """Write the rows as a new snapshot, unless a load with this name is already committed."""
        self._write(load, rows)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._read(self._loads()[-1:])


class UpsertTable(_IncrementalTable):
    """A table with one row per key, maintained by upserts with null-safe key matching.

    A load writes only changed rows, so its cost does not grow with the table. Every
    ``LOADS_PER_SNAPSHOT``-th load is a full snapshot, which limits the deltas merged on read.
    """

    LOADS_PER_SNAPSHOT = 20

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, name, schema)
        self._keys = keys

    def upsert(self, load: str, rows: DataFrame, is_snapshot: bool = False) -> None:
        """Upsert the rows (one per key), unless a load with this name is already committed.

        Set ``is_snapshot`` if the input also includes all unchanged rows. The load then takes the
        number of the next scheduled snapshot, so readers have no deltas to merge.
        """
        rows = rows.select(*self._schema.names)
        loads_until_snapshot = -self._next_number() % self.LOADS_PER_SNAPSHOT
        if loads_until_snapshot == 0 and not is_snapshot:
            rows = self._overlay(self.read(), rows)
        self._write(
            load, rows, skipped_numbers=loads_until_snapshot if is_snapshot else 0
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        loads = self._loads()
        n_deltas = loads[-1].number % self.LOADS_PER_SNAPSHOT if loads else 0
        if n_deltas == 0:
            return self._read(loads[-1:])
        snapshot, *deltas = loads[-n_deltas - 1 :]
        deltas_df = union_all(
            self._read([load]).withColumn("_load", lit(load.number)) for load in deltas
        )
        latest_df = (
            last_per_key(deltas_df, self._keys, ["_load"])
            if n_deltas > 1
            else deltas_df
        )
        return self._overlay(self._read([snapshot]), latest_df.drop("_load"))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(base_df, updates_df, self._keys, "left_anti").unionByName(
            updates_df
        )
