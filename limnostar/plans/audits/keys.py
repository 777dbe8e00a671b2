"""Integrity checks for the star schema, whose key constraints are not enforced on write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from limnostar.operators.shaping import nans_to_nulls, union_all
from limnostar.schemas import LOCATION_COLUMNS
from limnostar.sources.tables import Star, read_star


def check_keys(star: Star) -> DataFrame:
    """Run six integrity checks, returning each ``check_name`` and its failure count ``n_rows``."""
    ref_count = col("uses")
    in_dimension = col("stored").isNotNull()
    has_id = col("campaign_id").isNotNull()
    campaign_checks = {
        "null_campaign": when(~has_id, ref_count),
        "unknown_campaign": when(has_id & ~in_dimension, ref_count),
        "unused_campaign": when(has_id & ref_count.isNull(), 1),
    }
    point_checks = {
        "unknown_point": when(~in_dimension, ref_count),
        "unused_point": when(ref_count.isNull(), 1),
    }
    location_counts = nans_to_nulls(star.points).groupBy(*LOCATION_COLUMNS).count()
    return union_all(
        [
            _count_check_failures(
                _count_key_usage(star.measurements, star.campaigns, "campaign_id"),
                campaign_checks,
            ),
            _count_check_failures(
                _count_key_usage(star.measurements, star.points, "point_id"),
                point_checks,
            ),
            _count_check_failures(
                location_counts, {"repeated_location": col("count") - 1}
            ),
        ]
    )


def _count_key_usage(
    measurements: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count references to every key in either table, aggregating before the join to avoid skew."""
    ref_counts = measurements.groupBy(key).agg(count("*").alias("uses"))
    return ref_counts.join(
        dimension.select(key, lit(True).alias("stored")), key, "full"
    )


def _count_check_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    sums = [
        coalesce(F.sum(failures), lit(0)).alias(name)
        for name, failures in checks.items()
    ]
    return df.agg(*sums).unpivot([], list(checks), "check_name", "n_rows")


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned measurements and unreferenced or duplicate dimension rows."""
    return check_keys(read_star(spark, data_dir))
