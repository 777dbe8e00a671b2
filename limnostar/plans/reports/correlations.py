"""Pairwise correlations between total metals measured in the same samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from limnostar.plans.star.harmonization import MILLIGRAMS_PER_LITRE, harmonize
from limnostar.plans.star.joins import filter_total_metals
from limnostar.schemas import BELOW_DETECTION_LIMIT
from limnostar.sources.tables import read_table

SAMPLE_KEY = ("campaign_id", "point_id", "fecha_pto", "hora_pto")
MIN_SHARED_SAMPLES = 3
# Values within this ratio differ only by rounding error from unit conversion.
_CONSTANT_RATIO = 1.000000001


def correlate_metals(
    harmonized: DataFrame, min_samples: int = MIN_SHARED_SAMPLES
) -> DataFrame:
    """Compute the Pearson correlation of log values per analyte pair, over their shared samples.

    Readings below the detection limit are excluded, and the rest are deduplicated per sample and
    analyte, keeping the highest ``measurement_id``. The correlation is null if either analyte is
    constant. A sample has at most one value per analyte, and its pairs are partially aggregated
    before the shuffle.
    """
    deduplicated = (
        filter_total_metals(harmonized)
        .filter(col("unidad_medida_parametro") == MILLIGRAMS_PER_LITRE)
        .filter(col("resultado") > 0)
        .filter(~col("signo_parametro").eqNullSafe(BELOW_DETECTION_LIMIT))
        .dropna(subset=["campaign_id", "fecha_pto", "parametro"])
        .groupBy(*SAMPLE_KEY, "parametro")
        .agg(max_by("resultado", "measurement_id").alias("value"))
    )
    reading = struct("parametro", "value", log("value").alias("log"))
    samples = deduplicated.groupBy(*SAMPLE_KEY).agg(
        sort_array(collect_list(reading)).alias("readings")
    )
    pairs = samples.select(
        "readings", posexplode("readings").alias("index", "b")
    ).select(explode(F.slice("readings", 1, col("index"))).alias("a"), "b")

    def has_variance(side: str) -> Column:
        return F.max(f"{side}.value") > _CONSTANT_RATIO * F.min(f"{side}.value")

    stddev_product = stddev_pop("a.log") * stddev_pop("b.log")
    correlation = greatest(
        lit(-1), least(lit(1), covar_pop("a.log", "b.log") / stddev_product)
    )
    return (
        pairs.groupBy(
            *(col(f"{side}.parametro").alias(f"parametro_{side}") for side in "ab")
        )
        .agg(
            count("*").alias("n_samples"),
            when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("n_samples") >= min_samples)
    )


def metal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations between total metals, which can indicate a common source."""
    return correlate_metals(harmonize(read_table(spark, data_dir, "mediciones")))
