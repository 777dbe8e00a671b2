"""Publish job outputs so that readers never see a partially written table.

Tables are written to a staging folder and renamed into place once complete. Previous versions
are archived in a ``_superseded`` folder, so a failed or incorrect run causes no data loss.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from limnostar.sources.filesystem import TemporaryFolder, exists, list_names, move
from limnostar.sources.tables import table_location

SUPERSEDED_FOLDER = "_superseded"


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and move its entries into ``folder`` if the block succeeds.

    All existing entries with the same names are archived before any new one is moved in, so
    tables published together are never a mix of two runs.
    """
    with TemporaryFolder(spark, folder, "_staging") as staging_dir:
        yield staging_dir
        names = list_names(spark, staging_dir)
        version_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        for name in names:
            if exists(spark, f"{folder}/{name}"):
                move(
                    spark,
                    f"{folder}/{name}",
                    f"{folder}/{SUPERSEDED_FOLDER}/{version_id}/{name}",
                )
        for name in names:
            move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    spark.catalog.refreshByPath(folder)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish the DataFrame as ``<folder>/<name>.parquet`` and return the stored table."""
    spark = df.sparkSession
    with publishing(spark, folder) as staging_dir:
        df.write.parquet(
            table_location(staging_dir, name), partitionBy=list(partition_by)
        )
    published_df = spark.read.schema(df.schema).parquet(table_location(folder, name))
    return published_df.select(*df.columns)
