"""Helpers to create, union, fill and filter DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, StructType

from limnostar.functions.numbers import is_present, nan_to_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from plan literals, so that reading it starts no Python workers."""
    records = array(*(struct(*_typed_literals(row, schema)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are eliminated."""
    nulls = _typed_literals([None] * len(schema), schema)
    return spark.range(1).select(*nulls).limit(0)


def _typed_literals(values: Sequence, schema: StructType) -> list:
    return [
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(values, schema)
    ]


def fill_missing_labels(
    counts: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Ensure a small counts table has a row for each of ``labels``; missing counts become 0."""
    schema = StructType().add(label_col, "string")
    expected = create_literal_df(
        counts.sparkSession, [(label,) for label in labels], schema
    )
    padded = counts.unionByName(expected, allowMissingColumns=True)
    measures = [F.max(name).alias(name) for name in counts.columns if name != label_col]
    return padded.groupBy(label_col).agg(*measures).fillna(0)


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    existing = set(df.columns)
    return df.select(
        "*",
        *(
            lit(None).cast("string").alias(name)
            for name in columns
            if name not in existing
        )
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(col(name)) for name in double_cols})


def drop_missing_values(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with null or NaN in any of the given double columns."""
    for name in columns:
        df = df.filter(is_present(col(name)))
    return df
