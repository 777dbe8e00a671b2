"""Modelling jobs avoid redundant per-row work and match row-by-row results."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import spark_partition_id

from limnostar.ml import comparison, forest_studies, scoring
from limnostar.ml.cells import MAX_BINS
from limnostar.ml.dataset import PREDICTORS, is_complete, select_model_inputs
from limnostar.ml.evaluation import METRIC_COLUMNS, evaluate
from limnostar.ml.features import CENTRED_OPTIONS, LENIENT_OPTIONS, STRICT_OPTIONS
from limnostar.ml.training import FOREST, ModelSettings, fit_forest, prepare
from limnostar.plans.export.cleaning import clean_total_metals
from limnostar.sources.tables import read_table
from tests.repeated_samples import N_SAMPLES, make_synthetic_samples
from tests.support import assert_same_rows, collect_dicts
from tests.test_forest import make_synthetic_rows

SMALL_MODEL_SETTINGS = ModelSettings(max_iterations=2, n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def data(spark):
    return prepare(make_synthetic_samples(spark), LENIENT_OPTIONS)


@pytest.fixture(scope="module")
def forest(data):
    return fit_forest(data, SMALL_MODEL_SETTINGS)


@pytest.fixture
def walks(monkeypatch):
    """Record the model and input row count of each forest `transform` call."""
    original_transform = RandomForestClassificationModel.transform
    calls = []

    def spy_transform(model, df):
        calls.append((model, df.count()))
        return original_transform(model, df)

    monkeypatch.setattr(RandomForestClassificationModel, "transform", spy_transform)
    return calls


@pytest.fixture
def studied(monkeypatch):
    """Record the training data returned by each `forest_studies.prepare` call."""
    datasets = []

    def spy_prepare(*args):
        datasets.append(prepare(*args))
        return datasets[-1]

    monkeypatch.setattr(forest_studies, "prepare", spy_prepare)
    return datasets


def compute_row_by_row_metrics(transform_calls, data, group_keys=()):
    """Assert the job deduplicated by sample and label, then evaluate its forest row by row."""
    ((model, n_scored),) = transform_calls
    assert n_scored <= 2 * N_SAMPLES < data.labelled.n_test
    return evaluate(model.transform(data.test), group_keys)


def test_duplicate_predictors_are_scored_once(
    spark, data, forest, walks, monkeypatch, as_if_large
):
    monkeypatch.setattr(scoring, "read_training_data", lambda *_: data)
    monkeypatch.setattr(scoring, "fit_forest", lambda _: forest)
    scored = collect_dicts(scoring.score_forest(spark, "unused"))
    assert walks == [(forest, N_SAMPLES)]
    assert_same_rows(scored, collect_dicts(scoring.score(forest, data.test)))


def test_spatial_holdout_scores_once_per_sample_and_label(data, walks, studied):
    actual = forest_studies.evaluate_spatial_holdout(
        data.labelled.rows.drop("q75", "label"), SMALL_MODEL_SETTINGS
    )
    expected = (
        compute_row_by_row_metrics(walks, *studied)
        .select("n_rows", *METRIC_COLUMNS)
        .first()
    )
    assert list(actual.select("n_test", *METRIC_COLUMNS).first()) == pytest.approx(
        list(expected)
    )


def test_model_comparison_scores_once_per_sample_and_label(data, walks):
    df = data.labelled.rows.drop("q75", "label")
    _, actual = comparison.compare_classifiers(
        df, settings=SMALL_MODEL_SETTINGS
    ).collect()
    expected = (
        compute_row_by_row_metrics(walks, data)
        .select("n_rows", *METRIC_COLUMNS)
        .first()
    )
    assert [actual[name] for name in ("n_test", *METRIC_COLUMNS)] == pytest.approx(
        list(expected)
    )


def test_training_rows_are_not_repartitioned_or_materialized_before_aggregation(data):
    assert data.train.inputFiles() == data.labelled.rows.inputFiles()
    assert data.train.select(spark_partition_id()).distinct().count() == 1


def test_materializing_feature_vectors_does_not_change_forest(data, forest):
    assert (
        fit_forest(data.stored(), SMALL_MODEL_SETTINGS).featureImportances
        == forest.featureImportances
    )


def test_export_is_scored_once_per_sample(spark, small_data, data, forest, walks):
    model = scoring.build_pipeline_model(data, forest)
    export_df = read_table(spark, small_data, "lecturas")
    scored = collect_dicts(scoring.score_export(model, export_df))
    ((_, n_scored),) = walks

    readings_df = clean_total_metals(export_df, ["fila", "resultado", *PREDICTORS])
    readings_df = select_model_inputs(readings_df, "fila").filter(is_complete())
    assert n_scored == readings_df.select(*PREDICTORS).distinct().count() < len(scored)
    assert_same_rows(scored, collect_dicts(scoring.score(model, readings_df, "fila")))


def test_measure_accuracy_scores_once_per_sample_and_label(data, walks):
    actual = comparison.measure_accuracy(data, FOREST, SMALL_MODEL_SETTINGS).first()
    expected = compute_row_by_row_metrics(walks, data).first()
    assert (actual.n_test, actual.accuracy) == (expected.n_rows, expected.accuracy)


@pytest.mark.parametrize("options", [STRICT_OPTIONS, CENTRED_OPTIONS])
def test_binning_bounds_scored_row_count_for_distinct_test_rows(spark, walks, options):
    data = prepare(make_synthetic_rows(spark, 30_000), options)
    actual = comparison.measure_accuracy(
        data, FOREST, ModelSettings(n_trees=1, max_depth=7)
    ).first()
    ((model, n_scored),) = walks
    assert n_scored <= MAX_BINS * 3 * 2 * 3 * 2 < data.labelled.n_test

    predictions_df = model.transform(data.test)
    assert actual.accuracy == evaluate(predictions_df).first().accuracy
    assert_same_rows(
        collect_dicts(
            evaluate(model.transform(data.binned_test), ["anho"], weight="n_alike")
        ),
        collect_dicts(evaluate(predictions_df, ["anho"])),
    )


def test_backtest_scores_once_per_sample_and_label(data, walks, studied):
    df = data.labelled.rows.drop("q75", "label")
    actual = forest_studies.backtest_forest(df, settings=SMALL_MODEL_SETTINGS)
    expected = compute_row_by_row_metrics(walks, *studied, ["anho"]).withColumnRenamed(
        "n_rows", "n_test"
    )
    columns = ["anho", "n_test", "tp", "fp", "accuracy"]
    assert sorted(actual.select(columns).collect()) == sorted(
        expected.select(columns).collect()
    )
