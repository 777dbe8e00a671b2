"""File-backed deduplication index, organized by day and used in place of streaming state."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from limnostar.operators.shaping import create_empty_df
from limnostar.schemas import schema_of
from limnostar.sources.filesystem import list_names
from limnostar.sources.scratch import materialize

_ENTRIES_SCHEMA = schema_of(dia="date", digest="binary", load="string")
_UNDATED_PARTITION = "none"


class DailyDedupIndex:
    """Append-only index of rows, keyed by day (``dia``) and content hash (``digest``).

    The index is partitioned by month and its files are sorted by day. Each batch reads only the
    partitions containing its days, and Parquet statistics skip the other days within them.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    def read(self, days: Collection[date | None]) -> DataFrame:
        """Return the entries for the given days, including the ``load`` that wrote each one."""
        partitions = {
            f"month={day.isoformat()[:7] if day else _UNDATED_PARTITION}"
            for day in days
        }
        existing_partitions = partitions.intersection(
            list_names(self._spark, self._location)
        )
        if not existing_partitions:
            return create_empty_df(self._spark, _ENTRIES_SCHEMA)
        paths = [f"{self._location}/{partition}" for partition in existing_partitions]
        day_filter = col("dia").isin([day for day in days if day])
        if None in days:
            day_filter |= col("dia").isNull()
        return (
            self._spark.read.schema(_ENTRIES_SCHEMA).parquet(*paths).filter(day_filter)
        )

    def add(self, load_id: str, distinct_df: DataFrame) -> DataFrame:
        """Append and return the rows of ``distinct_df`` not already indexed by another load.

        The lookup excludes entries with the same load ID, so replaying a load returns the same
        result, even after a partial write.
        """
        days = [day for (day,) in distinct_df.select("dia").distinct().collect()]
        existing_df = self.read(days).filter(col("load") != load_id)
        new_df = materialize(distinct_df.join(existing_df, "digest", "left_anti"))

        month = coalesce(
            col("dia").cast("string").substr(1, 7), lit(_UNDATED_PARTITION)
        )
        entries_df = new_df.select(
            month.alias("month"), "dia", "digest", lit(load_id).alias("load")
        )
        sorted_df = entries_df.orderBy("month", "dia", "digest")
        sorted_df.write.parquet(self._location, mode="append", partitionBy="month")
        return new_df
