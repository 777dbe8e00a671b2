"""Build the modelling dataset, split it into training and test sets, and label it."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    desc,
    lit,
    md5,
    percentile_approx,
    substring,
    when,
)

from limnostar.functions.numbers import is_present
from limnostar.functions.text import fill_blank
from limnostar.operators.distribution import Distribution
from limnostar.operators.joins import SkewedKeys, join_lookup
from limnostar.operators.shaping import drop_missing_values, fill_missing_labels
from limnostar.plans.reports.high_readings import HIGH_QUANTILE
from limnostar.plans.star.joins import join_star, filter_total_metals
from limnostar.schemas import COORDINATE_COLUMNS, PERIOD_COLUMNS, TOTAL_METALS
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import Star, read_star

logger = logging.getLogger(__name__)

SEED = 42
TRAIN_FRACTION = 0.8
UNKNOWN_POINT_TYPE = "DESCONOCIDO"
# The approximate threshold has a rank error of at most n / THRESHOLD_ACCURACY.
THRESHOLD_ACCURACY = 1_000

NUMERIC_PREDICTORS = (*COORDINATE_COLUMNS, *PERIOD_COLUMNS)
PREDICTORS = (*NUMERIC_PREDICTORS, "tipo_punto")


class NoTrainingRowsError(ValueError):
    """Raised when there are no training rows to compute a threshold or fit a model from."""


def select_model_inputs(readings: DataFrame, id_col: str) -> DataFrame:
    """Select the ID, the result and the five predictors in the format the models expect."""
    return readings.select(
        id_col,
        "resultado",
        *(col(name).cast("double") for name in NUMERIC_PREDICTORS),
        fill_blank(col("tipo_punto"), UNKNOWN_POINT_TYPE).alias("tipo_punto"),
    )


def modelling_rows(star: Star) -> DataFrame:
    """Return total-metals readings that have a value, a campaign and a point with coordinates."""
    valid_points = drop_missing_values(star.points, *COORDINATE_COLUMNS)
    filtered_star = Star(
        valid_points, star.campaigns, filter_total_metals(star.measurements)
    )
    readings = join_star(
        filtered_star, [*COORDINATE_COLUMNS, "tipo_punto"], PERIOD_COLUMNS
    )
    return select_model_inputs(readings, "measurement_id")


def split_rows(
    df: DataFrame,
    by: Sequence[str] = ("measurement_id",),
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) by hashing the seed and the ``by`` columns.

    ``randomSplit`` would reassign rows whenever the partitioning or the data changes.
    """
    key = concat_ws(":", lit(str(seed)), *(col(name).cast("string") for name in by))
    key_hash = conv(substring(md5(key), 1, 8), 16, 10).cast("bigint")
    return df.withColumn(
        "split", when(key_hash < train_fraction * 2**32, "train").otherwise("test")
    )


def is_training() -> Column:
    """Return whether a row is in the training set."""
    return col("split") == "train"


def is_complete() -> Column:
    """Return whether all numeric predictors are non-null. Campaigns can lack a year or month."""
    return reduce(and_, (col(name).isNotNull() for name in NUMERIC_PREDICTORS))


def approx_threshold(df: DataFrame) -> DataFrame:
    """Return one row with ``n_train`` and the approximate training ``q75`` across all analytes."""
    return df.filter(is_training()).agg(
        count("*").alias("n_train"),
        percentile_approx("resultado", HIGH_QUANTILE, THRESHOLD_ACCURACY).alias("q75"),
    )


def exact_threshold(df: DataFrame) -> float | None:
    """Return the exact 75th percentile of the training set, or None if the set is empty."""
    distribution = Distribution(df.filter(is_training()), ["split"], "resultado")
    threshold = distribution.quantile(HIGH_QUANTILE, "q75").first()
    return threshold["q75"] if threshold else None


def build_labeller(q75: float | None) -> SQLTransformer:
    """Build a persistable stage that adds ``q75`` and ``label`` (1.0 at or above q75, else 0.0)."""
    threshold = "CAST(NULL AS DOUBLE)" if q75 is None else f"CAST('{q75!r}' AS DOUBLE)"
    label = f"CAST(resultado >= {threshold} AS DOUBLE)"
    return SQLTransformer(
        statement=f"SELECT *, {threshold} AS q75, {label} AS label FROM __THIS__"
    )


@dataclass(frozen=True)
class LabelledRows:
    """Materialized modelling rows with ``split``, ``q75`` and ``label``, plus row counts.

    ``n_train`` and ``n_test`` count complete rows; ``n_incomplete`` counts the rest of both splits.
    """

    rows: DataFrame
    q75: float
    n_train: int
    n_test: int
    n_incomplete: int


def label_rows(df: DataFrame, exact: bool = False) -> LabelledRows:
    """Label both splits using the training set's 75th percentile, and log the class counts.

    Raises:
        NoTrainingRowsError: If the training set is empty.
    """
    df = materialize(df)
    q75 = exact_threshold(df) if exact else approx_threshold(df).first()["q75"]
    if q75 is None:
        raise NoTrainingRowsError(
            "the training split is empty, so no threshold can be learned"
        )
    labelled = build_labeller(q75).transform(df)

    class_counts = (
        labelled.groupBy("split", "label")
        .agg(count("*").alias("n_rows"), count_if(is_complete()).alias("n_complete"))
        .collect()
    )
    n_rows, n_complete = Counter(), Counter()
    for group in sorted(class_counts):
        logger.info(
            "%s split, label %.0f: %d rows", group.split, group.label, group.n_rows
        )
        n_rows[group.split] += group.n_rows
        n_complete[group.split] += group.n_complete
    logger.info(
        "%d training and %d test rows, q75 = %r", n_rows["train"], n_rows["test"], q75
    )
    n_incomplete = n_rows.total() - n_complete.total()
    return LabelledRows(
        labelled, q75, n_complete["train"], n_complete["test"], n_incomplete
    )


def read_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modelling rows from the star schema in ``data_dir`` and add a ``split`` column."""
    return split_rows(modelling_rows(read_star(spark, data_dir)))


def write_modelling_table(star: Star, output: str) -> DataFrame:
    """Write the modelling rows to ``modelling_table`` under ``output`` and log the row count."""
    table = write_table(modelling_rows(star), output, "modelling_table")
    logger.info("the modelling table has %d rows", table.count())
    return table


def modelling_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the modelling table: each result with its location, period and point type."""
    return write_modelling_table(
        read_star(spark, data_dir), output or scratch_location(spark)
    )


def point_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the modelling rows per point type, most frequent first."""
    df = modelling_rows(read_star(spark, data_dir))
    counts = df.groupBy("tipo_punto").agg(count("*").alias("n_rows"))
    return counts.orderBy(desc("n_rows"), "tipo_punto")


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling rows 80/20, with assignments stable across clusters and as data grows."""
    return read_split_rows(spark, data_dir).select("measurement_id", "split")


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training 75th percentile that separates high readings from the rest."""
    return approx_threshold(read_split_rows(spark, data_dir))


def labelled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling rows 80/20 and label both splits using the training threshold."""
    return label_rows(read_split_rows(spark, data_dir)).rows


def count_classes(df: DataFrame) -> DataFrame:
    """Return the count and share of each label per split, using the exact training threshold."""
    df = materialize(df)
    q75 = exact_threshold(df)
    labelled = build_labeller(q75).transform(df).filter(col("label").isNotNull())
    class_counts = labelled.groupBy("split", "label", "q75").agg(
        count("*").alias("n_rows")
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    return class_counts.select("split", "label", "n_rows", share.alias("share"), "q75")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high and other readings in each split; empty if there are no training rows."""
    return count_classes(read_split_rows(spark, data_dir))


def count_exclusion_reasons(star: Star) -> DataFrame:
    """Count measurements by their first matching exclusion reason, or ``used`` if none applies."""
    is_metal = col("tipo_muestra") == TOTAL_METALS
    has_value = is_present(col("resultado"))
    pre_join_reasons = {"other_type": ~is_metal, "no_value": ~has_value}
    post_join_reasons = {
        "no_point": col("located").isNull(),
        "no_campaign": col("dated").isNull(),
        "no_coordinates": ~col("located"),
        "no_period": ~col("dated"),
        "used": lit(True),
    }

    # Null the join keys of already excluded rows so they aggregate to two rows before the joins.
    keys = [
        when(is_metal & has_value, col(k)).alias(k) for k in ("point_id", "campaign_id")
    ]
    grouped = star.measurements.groupBy(
        _first_matching_reason(pre_join_reasons).alias("early"), *keys
    ).count()

    has_coordinates = is_present(col("coord_norte")) & is_present(col("coord_este"))
    has_period = col("anho").isNotNull() & col("mes_num").isNotNull()
    points = star.points.select("point_id", has_coordinates.alias("located"))
    campaigns = star.campaigns.select("campaign_id", has_period.alias("dated"))
    options = {
        "how": "left",
        "hot_keys": SkewedKeys(star.measurements, ["point_id"], ["campaign_id"]),
    }
    grouped = join_lookup(
        grouped, points, ["point_id"], spread_by="campaign_id", **options
    )
    grouped = join_lookup(
        grouped, campaigns, ["campaign_id"], spread_by="point_id", **options
    )

    outcome = coalesce("early", _first_matching_reason(post_join_reasons)).alias(
        "outcome"
    )
    counts = grouped.groupBy(outcome).agg(F.sum("count").alias("n_rows"))
    return fill_missing_labels(
        counts, "outcome", [*pre_join_reasons, *post_join_reasons]
    )


def _first_matching_reason(reasons: dict[str, Column]) -> Column:
    return coalesce(*(when(condition, name) for name, condition in reasons.items()))


def modelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored measurements are excluded from modelling, by reason."""
    return count_exclusion_reasons(read_star(spark, data_dir))
