"""Mean estimates for left-censored data (readings below the detection limit)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log1p, when

from limnostar.operators.numbering import with_running_totals
from limnostar.plans.star.joins import filter_total_metals
from limnostar.schemas import ANALYTE_AND_UNIT, BELOW_DETECTION_LIMIT
from limnostar.sources.tables import read_table


def estimate_censored_means(measurements: DataFrame) -> DataFrame:
    """Compute the naive mean and the Kaplan-Meier mean ``km_mean`` per total metal and unit.

    A reading below the detection limit is stored as that limit, which inflates the naive mean.
    Kaplan-Meier instead redistributes its weight equally among the readings below it, including
    values detected exactly at the limit. The minimum value keeps its weight even if it is
    censored, so the estimate is biased upward.
    """
    value = col("resultado")
    is_censored = col("signo_parametro") == BELOW_DETECTION_LIMIT
    value_counts = (
        filter_total_metals(measurements)
        .groupBy(*ANALYTE_AND_UNIT, "resultado")
        .agg(count("*").alias("n"), count_if(is_censored).alias("n_below"))
    )
    cumulative_counts = with_running_totals(
        value_counts, ANALYTE_AND_UNIT, value.asc(), ["n"]
    )

    # In descending order, each value takes (detected / at risk) of the remaining probability mass.
    is_lowest = col("n") == col("n_so_far")
    hazard = when(is_lowest, 1.0).otherwise(
        (col("n") - col("n_below")) / col("n_so_far")
    )
    log_factors = cumulative_counts.withColumn(
        "log_passed", when(is_lowest, 0.0).otherwise(log1p(-hazard))
    )
    log_survival = with_running_totals(
        log_factors, ANALYTE_AND_UNIT, value.desc(), ["log_passed"]
    )
    weight = hazard * exp(col("log_passed_so_far") - col("log_passed"))
    return log_survival.groupBy(*ANALYTE_AND_UNIT).agg(
        F.sum("n").alias("n_registros"),
        F.sum("n_below").alias("n_below_limit"),
        (F.sum(value * col("n")) / F.sum("n")).alias("promedio"),
        F.sum(value * weight).alias("km_mean"),
    )


def censored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each total metal's mean without counting detection limits as measured values."""
    return estimate_censored_means(read_table(spark, data_dir, "mediciones"))
