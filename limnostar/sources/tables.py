"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from limnostar.schemas import TABLE_SCHEMAS
from limnostar.sources.filesystem import exists

STAR_TABLES = ("puntos", "campanas", "mediciones")


class Star(NamedTuple):
    """The star schema used by the reports and models: two dimensions and a fact table."""

    points: DataFrame
    campaigns: DataFrame
    measurements: DataFrame

    def register_views(self) -> None:
        """Register the tables as the temp views ``puntos``, ``campanas`` and ``mediciones``."""
        for name, df in zip(STAR_TABLES, self):
            df.createOrReplaceTempView(name)


def table_location(folder: str, name: str) -> str:
    """Return a table's path under ``folder``, either a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in the folder."""
    return exists(spark, table_location(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its schema from ``TABLE_SCHEMAS`` if one is declared."""
    location = table_location(folder, name)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(location)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read ``puntos``, ``campanas`` and ``mediciones``."""
    return Star(*(read_table(spark, folder, name) for name in STAR_TABLES))
