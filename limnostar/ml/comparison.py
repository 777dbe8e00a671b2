"""Train the classifiers and evaluate them on the test set, individually or in a comparison."""

import logging
import uuid
from collections.abc import Sequence
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession

from limnostar.ml.dataset import NoTrainingRowsError, label_rows, read_split_rows
from limnostar.ml.evaluation import MODEL_RUN_KEYS, METRIC_COLUMNS, evaluate
from limnostar.ml.features import LENIENT_OPTIONS, STRICT_OPTIONS
from limnostar.ml.scoring import score
from limnostar.ml.training import (
    CLASSIFIERS,
    DEFAULT_SETTINGS,
    FOREST,
    PERCEPTRON,
    ModelSettings,
    TrainingData,
    prepare,
    read_training_data,
)
from limnostar.operators.shaping import create_empty_df, create_literal_df, union_all
from limnostar.schemas import schema_of
from limnostar.sources.incremental import AppendTable
from limnostar.sources.scratch import materialize, scratch_location, scratch_scope

logger = logging.getLogger(__name__)

DEFAULT_RUN_TAG = "cluster"
DURATION_COLUMNS = ("prep_sec", "fit_sec", "pred_sec", "total_sec")

_ACCURACY_SCHEMA = schema_of(
    modelo="string",
    n_train="long",
    n_test="long",
    n_rejected="long",
    n_features="long",
    q75="double",
    accuracy="double",
)
COMPARISON_SCHEMA = schema_of(
    modelo="string",
    run_tag="string",
    n_train="long",
    n_test="long",
    **dict.fromkeys(("q75", *DURATION_COLUMNS, *METRIC_COLUMNS), "double"),
)


def measure_accuracy(
    data: TrainingData, classifier: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the named classifier and return one row with the dataset sizes and test accuracy."""
    model = CLASSIFIERS[classifier](data, settings)
    predictions = model.transform(_aggregate_test_rows(data, classifier))
    accuracy = evaluate(predictions, weight="n_alike").first()["accuracy"]
    labelled = data.labelled
    sizes = (labelled.n_train, labelled.n_test, labelled.n_incomplete, data.n_features)
    row = (classifier, *sizes, labelled.q75, accuracy)
    return create_literal_df(data.test.sparkSession, [row], _ACCURACY_SCHEMA)


def _aggregate_test_rows(data: TrainingData, classifier: str) -> DataFrame:
    """Collapse test rows that the classifier cannot distinguish, with counts in ``n_alike``."""
    return data.binned_test if classifier == FOREST else data.counted_test


def mlp_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural network on strict features and measure its test accuracy."""
    return measure_accuracy(
        read_training_data(spark, data_dir, STRICT_OPTIONS), PERCEPTRON
    )


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on strict features and measure its test accuracy."""
    return measure_accuracy(read_training_data(spark, data_dir, STRICT_OPTIONS), FOREST)


def compare_classifiers(
    df: DataFrame,
    run_tag: str = DEFAULT_RUN_TAG,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train both classifiers on the same split and features; return one row of metrics per model.

    ``prep_sec`` is the time spent on the shared features. ``total_sec`` covers fitting, scoring
    and evaluation. The models run sequentially so that their timings are comparable. The quality
    and duration reports are logged. The result is empty if there are no training rows.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        try:
            labelled = label_rows(df)
            start = perf_counter()
            data = prepare(labelled, LENIENT_OPTIONS, settings).stored()
            prep_sec = perf_counter() - start
        except NoTrainingRowsError as error:
            logger.warning("no models to compare: %s", error)
            return create_empty_df(spark, COMPARISON_SCHEMA)
        run_info = (run_tag, labelled.n_train, labelled.n_test, labelled.q75, prep_sec)
        results = [
            (name, *run_info, *_benchmark_classifier(data, name, settings))
            for name in CLASSIFIERS
        ]

    comparison = create_literal_df(spark, results, COMPARISON_SCHEMA)
    for title, view in (("quality", quality_view), ("duration", duration_view)):
        for row in view(comparison).collect():
            logger.info("%s report: %s", title, row.asDict())
    return comparison


def _benchmark_classifier(
    data: TrainingData, classifier: str, settings: ModelSettings
) -> tuple:
    """Return a classifier's fit, scoring and total times in seconds, followed by its metrics."""
    start = perf_counter()
    model = CLASSIFIERS[classifier](data, settings)
    fit_end = perf_counter()
    predictions = materialize(
        score(model, _aggregate_test_rows(data, classifier), "n_alike")
    )
    score_end = perf_counter()
    metrics = evaluate(predictions, weight="n_alike").select(*METRIC_COLUMNS).first()
    return (fit_end - start, score_end - fit_end, perf_counter() - start, *metrics)


def quality_view(comparisons: DataFrame) -> DataFrame:
    """Select the quality metrics from any number of tagged comparisons, sorted by model."""
    return comparisons.select(*MODEL_RUN_KEYS, *METRIC_COLUMNS).orderBy(*MODEL_RUN_KEYS)


def duration_view(comparisons: DataFrame) -> DataFrame:
    """Select the durations from comparison rows, sorted by model."""
    return comparisons.select(*MODEL_RUN_KEYS, *DURATION_COLUMNS).orderBy(
        *MODEL_RUN_KEYS
    )


def run_history(spark: SparkSession, history_dir: str) -> AppendTable:
    """Return the ``model_runs`` table of recorded comparisons in ``history_dir``."""
    return AppendTable(spark, history_dir, "model_runs", COMPARISON_SCHEMA)


def record_comparison(comparison: DataFrame, history_dir: str) -> DataFrame:
    """Append a comparison to the run history and return all recorded runs."""
    history = run_history(comparison.sparkSession, history_dir)
    history.append(uuid.uuid4().hex, comparison)
    return history.read()


def compare_models(
    spark: SparkSession,
    data_dir: str,
    run_tag: str = DEFAULT_RUN_TAG,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train both classifiers on the same features and compare their quality and durations."""
    return compare_classifiers(read_split_rows(spark, data_dir), run_tag, settings)


def duration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_tag: str = DEFAULT_RUN_TAG,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Time a tagged comparison and report it alongside earlier runs recorded under ``output``.

    Running this on clusters of different sizes, each under its own tag, shows how training scales.
    """
    comparison = compare_models(spark, data_dir, run_tag, settings)
    return duration_view(
        record_comparison(comparison, output or scratch_location(spark))
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    run_tags: Sequence[str] = ("single", DEFAULT_RUN_TAG),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the comparison once per tag and report each model's metrics across the runs.

    Tags are only labels: all runs share the same data, split and seed, so their metrics should
    match. To report on previously recorded runs, use :func:`quality_view` directly.
    """
    df = read_split_rows(spark, data_dir)
    return quality_view(
        union_all(compare_classifiers(df, tag, settings) for tag in run_tags)
    )
