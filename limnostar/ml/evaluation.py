"""Binary classification metrics, with a high reading (class 1) as the positive class.

All metrics for any number of model runs come from a single aggregation over the predictions.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    sequence,
    try_divide,
    when,
)

from limnostar.operators.numbering import with_running_totals
from limnostar.sources.tables import read_table

# Keeps the log loss finite when the true class has a predicted probability of 0.
PROBABILITY_FLOOR = 1e-15
MODEL_RUN_KEYS = ("modelo", "run_tag")
METRIC_COLUMNS = ("accuracy", "recall_pos", "f1_pos", "log_loss")


def with_probability_array(predictions: DataFrame) -> DataFrame:
    """Convert ``probability`` to an array if it is an MLlib vector."""
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        return predictions.withColumn("probability", vector_to_array("probability"))
    return predictions


def with_log_loss(predictions: DataFrame) -> DataFrame:
    """Add ``p_true``, the predicted probability of the true class, and its ``log_loss``."""
    p_true = get("probability", (col("label") == 1).cast("int"))
    loss = lit(0.0) - log(greatest("p_true", lit(PROBABILITY_FLOOR)))
    scored = with_probability_array(predictions).withColumn("p_true", p_true)
    return scored.withColumn("log_loss", loss)


def evaluate(
    predictions: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute confusion counts, accuracy, class-1 recall and F1, and mean log loss per group.

    Recall and F1 are null if there are no positive rows, and 0 if all positives are missed.
    ``weight`` names a column with the number of rows that each prediction represents.
    """
    row_weight = col(weight) if weight else lit(1)
    n_rows = coalesce(F.sum(row_weight), lit(0))
    log_loss = try_divide(F.sum(row_weight * col("log_loss")), n_rows)
    counts = _confusion_counts(called_high=col("prediction") == 1, weight=row_weight)
    return (
        with_log_loss(predictions)
        .groupBy(*keys)
        .agg(n_rows.alias("n_rows"), *counts, log_loss.alias("log_loss"))
        .select(
            *keys,
            "n_rows",
            "tp",
            "fp",
            "fn",
            "tn",
            *_classification_metrics(),
            "log_loss"
        )
    )


def sweep_cutoffs(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics at probability cutoffs of 1%, 2% ... 99%.

    A row is predicted positive if it exceeds the cutoff. Rows are pre-aggregated by how many
    cutoffs they exceed, so only that histogram, not every prediction, is exploded per cutoff.
    """
    p_positive = get("probability", 1)
    nearest_pct = rint(p_positive * 100)
    n_exceeded = when(p_positive > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histogram = with_probability_array(predictions).groupBy(
        *keys, "label", n_exceeded.alias("n_exceeded")
    )
    counts = _confusion_counts(
        col("n_exceeded") >= col("cutoff_pct"), weight=col("count")
    )
    return (
        histogram.count()
        .withColumn("cutoff_pct", explode(sequence(lit(1).cast("bigint"), lit(99))))
        .groupBy(*keys, "cutoff_pct")
        .agg(*counts)
        .select("*", *_classification_metrics())
    )


def measure_calibration(
    predictions: DataFrame, keys: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate per zero-based probability bin."""
    p_positive = get("probability", 1)
    bin_idx = least(floor(p_positive * n_bins), lit(n_bins - 1))
    return (
        with_probability_array(predictions)
        .groupBy(*keys, bin_idx.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg(p_positive).alias("mean_probability"),
            avg("label").alias("share_high"),
        )
    )


def measure_ranking(
    predictions: DataFrame, keys: Sequence[str] = MODEL_RUN_KEYS
) -> DataFrame:
    """Compute class counts, ROC AUC and average precision per group.

    Both metrics are exact. Ties count as half for AUC and are included in precision. AUC is null
    unless both classes are present, and average precision is null if there are no positive rows.
    """
    is_positive = col("label") == 1
    scores = (
        with_probability_array(predictions)
        .groupBy(*keys, get("probability", 1).alias("score"))
        .agg(count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg"))
    )
    pos = col("pos")
    neg = col("neg")
    cumulative_pos = col("pos_so_far")
    concordant_pairs = F.sum(neg * (cumulative_pos - pos / 2))
    precision = cumulative_pos / (cumulative_pos + col("neg_so_far"))
    return (
        with_running_totals(scores, keys, desc("score"), ["pos", "neg"])
        .groupBy(*keys)
        .agg(
            F.sum(pos).alias("n_pos"),
            F.sum(neg).alias("n_neg"),
            try_divide(try_divide(concordant_pairs, F.sum(pos)), F.sum(neg)).alias(
                "roc_auc"
            ),
            try_divide(F.sum(pos * precision), F.sum(pos)).alias("average_precision"),
        )
    )


def _confusion_counts(called_high: Column, weight: Column) -> list[Column]:
    is_positive = col("label") == 1
    outcomes = {
        "tp": is_positive & called_high,
        "fp": ~is_positive & called_high,
        "fn": is_positive & ~called_high,
        "tn": ~is_positive & ~called_high,
    }
    return [
        F.sum(when(cond, weight).otherwise(0)).alias(name)
        for name, cond in outcomes.items()
    ]


def _classification_metrics() -> list[Column]:
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    has_positives = tp + fn > 0
    return [
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
        when(has_positives, tp / (tp + fn)).alias("recall_pos"),
        when(has_positives, 2 * tp / (2 * tp + fp + fn)).alias("f1_pos"),
    ]


def row_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each stored prediction, to identify high-confidence errors."""
    losses = with_log_loss(read_table(spark, data_dir, "predicciones"))
    return losses.select("prediction_id", "p_true", "log_loss")


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each stored model run."""
    return evaluate(read_table(spark, data_dir, "predicciones"), MODEL_RUN_KEYS)


def metrics_by_point_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by point type to show where each stored model run underperforms."""
    return evaluate(
        read_table(spark, data_dir, "predicciones"), [*MODEL_RUN_KEYS, "tipo_punto"]
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run's metrics vary with the probability cutoff."""
    return sweep_cutoffs(read_table(spark, data_dir, "predicciones"), MODEL_RUN_KEYS)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each run's predicted probabilities are calibrated."""
    return measure_calibration(
        read_table(spark, data_dir, "predicciones"), MODEL_RUN_KEYS
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each run ranks high readings above the others, independent of the cutoff."""
    return measure_ranking(read_table(spark, data_dir, "predicciones"))
