"""Maintain the current value of each reading as laboratories issue corrected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from limnostar.operators.fingerprint import fingerprint
from limnostar.operators.joins import join_null_safe
from limnostar.operators.ranking import last_per_key
from limnostar.operators.shaping import nans_to_nulls
from limnostar.operators.sizing import fits_broadcast
from limnostar.plans.export.cleaning import clean_readings
from limnostar.plans.star.build import (
    LOCATED_READING_COLUMNS,
    attach_point_ids,
    distinct_locations,
)
from limnostar.plans.star.store import StarStore
from limnostar.schemas import schema_of
from limnostar.sources.incremental import UpsertTable
from limnostar.sources.scratch import materialize, scratch_location, scratch_scope
from limnostar.sources.tables import read_table

# The natural key of a reading, and the value columns that a correction can update.
READING_KEY = (
    "campaign_id",
    "point_id",
    "fecha_pto",
    "hora_pto",
    "parametro",
    "unidad_medida_parametro",
    "tipo_muestra",
)
READING_VALUE_COLUMNS = ("signo_parametro", "resultado")

# ``changed_by`` is the ID of the load that last modified a reading; ``change`` is the change type.
_CURRENT_READINGS_SCHEMA = schema_of(
    *READING_KEY, *READING_VALUE_COLUMNS, changed_by="string", change="string"
)


class CurrentReadings:
    """The ``current_readings`` table, stored in the same folder as its point dimension."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = StarStore(spark, folder)
        self._table = UpsertTable(
            spark, folder, "current_readings", _CURRENT_READINGS_SCHEMA, READING_KEY
        )

    def initialize(self, measurements: DataFrame, points: DataFrame) -> None:
        """Seed the tables with existing points and the latest measurement for each reading key."""
        self._store.points.initialize(nans_to_nulls(points))
        current = last_per_key(
            nans_to_nulls(measurements), READING_KEY, ["measurement_id"]
        )
        null_string = lit(None).cast("string")
        self._table.initialize(
            current.withColumns({"changed_by": null_string, "change": null_string})
        )

    def apply(self, export: DataFrame, load_id: str | None = None) -> str:
        """Idempotently upsert a raw export's readings and return the load ID."""
        load_id = load_id or fingerprint(export)
        if self._table.has_load(load_id):
            return load_id
        with scratch_scope(export.sparkSession):
            readings = materialize(
                clean_readings(export, ["fila", *LOCATED_READING_COLUMNS])
            )
            points = self._store.add_points(
                load_id, distinct_locations(readings, "fila")
            )
            with_point_ids = attach_point_ids(readings, points, "fila")
            incoming = last_per_key(
                with_point_ids.select("fila", *READING_KEY, *READING_VALUE_COLUMNS),
                READING_KEY,
                ["fila"],
            )
            current, is_full_table = _prune_to_incoming_visits(
                self._table.read(), readings
            )
            # If the full table is shuffled anyway, write it merged to avoid a shuffle on every read.
            self._table.upsert(
                load_id,
                _detect_changes(incoming, current, load_id, with_kept=is_full_table),
                is_full_table,
            )
        return load_id

    def read(self, load_id: str) -> DataFrame:
        """Return all current readings with the ``action`` that the given load applied to each."""
        action = when(col("changed_by") == load_id, col("change")).otherwise("kept")
        return self._table.read().select(
            *READING_KEY, *READING_VALUE_COLUMNS, action.alias("action")
        )


def _prune_to_incoming_visits(
    current: DataFrame, readings: DataFrame
) -> tuple[DataFrame, bool]:
    """Filter stored readings to the export's campaign-date pairs, if those can be broadcast.

    An export usually affects a small fraction of the history, so only that subset is shuffled later.
    Also returns a flag that is true if the readings were left unfiltered.
    """
    visits = materialize(readings.select("campaign_id", "fecha_pto").distinct())
    if fits_broadcast(visits):
        return join_null_safe(current, visits, visits.columns, "left_semi"), False
    return current, True


def _detect_changes(
    incoming: DataFrame, current: DataFrame, load_id: str, with_kept: bool
) -> DataFrame:
    """Return the inserted and updated readings, tagged with the load ID.

    If ``with_kept`` is true, also include all other current readings unchanged.
    """
    joined = incoming.alias("new").join(
        current.alias("old"),
        [col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in READING_KEY],
        "full" if with_kept else "left",
    )
    # The sample type is never null in an incoming reading, or in a stored reading that matches one.
    has_new, has_old = (
        col(f"{side}.tipo_muestra").isNotNull() for side in ("new", "old")
    )
    new_value, old_value = (
        struct(*(f"{side}.{name}" for name in READING_VALUE_COLUMNS))
        for side in ("new", "old")
    )
    is_changed = has_new & ~(has_old & new_value.eqNullSafe(old_value))

    update_exprs = {
        name: col(f"new.{name}") for name in (*READING_KEY, *READING_VALUE_COLUMNS)
    }
    update_exprs["changed_by"] = lit(load_id)
    update_exprs["change"] = when(has_old, "updated").otherwise("inserted")
    merged_columns = [
        when(is_changed, value).otherwise(col(f"old.{name}")).alias(name)
        for name, value in update_exprs.items()
    ]
    return (joined if with_kept else joined.filter(is_changed)).select(*merged_columns)


def apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the export into the stored readings, replacing old values with corrected results."""
    readings = CurrentReadings(spark, output or scratch_location(spark))
    readings.initialize(
        read_table(spark, data_dir, "mediciones"), read_table(spark, data_dir, "puntos")
    )
    return readings.read(readings.apply(read_table(spark, data_dir, "lecturas")))
