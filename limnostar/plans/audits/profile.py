"""Table profiling: row counts, column types and completeness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, StructField

from limnostar.functions.numbers import is_present
from limnostar.operators.shaping import union_all
from limnostar.sources.tables import STAR_TABLES, read_star, table_location


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's position, type and count of non-null, non-NaN values in one pass."""
    profiles = [
        struct(
            lit(table_name).alias("tabla"),
            lit(field.name).alias("columna"),
            lit(position).cast("bigint").alias("posicion"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("tipo"),
            count("*").alias("n_rows"),
            _count_present(field).alias("n_present"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def _count_present(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType | FloatType):
        return count_if(is_present(col(field.name)))
    return count(field.name)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export and star schema tables using their stored, not declared, schemas."""
    return union_all(
        profile_columns(
            spark.read.parquet(table_location(data_dir, table_name)), table_name
        )
        for table_name in ("lecturas", *STAR_TABLES)
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table as ``n_rows``."""
    return union_all(
        df.agg(lit(name).alias("tabla"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per star schema table without reading any columns, as a quick post-load check."""
    return count_rows(dict(zip(STAR_TABLES, read_star(spark, data_dir))))
