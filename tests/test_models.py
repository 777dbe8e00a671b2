"""Labels, features and classifiers: data leakage checks and held-out accuracy."""

import logging
import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from limnostar.cli import main
from limnostar.ml.comparison import (
    compare_models,
    duration_report,
    forest_accuracy,
    mlp_accuracy,
    quality_report,
)
from limnostar.ml.dataset import (
    PREDICTORS,
    NoTrainingRowsError,
    is_training,
    label_rows,
    label_threshold,
    labelled_splits,
    read_split_rows,
    split_rows,
)
from limnostar.ml.evaluation import METRIC_COLUMNS, evaluate
from limnostar.ml.features import (
    LENIENT_OPTIONS,
    STRICT_OPTIONS,
    IncompleteRowsError,
    compute_scaler_stats,
    build_feature_vectors,
    fit_feature_pipeline,
    rank_point_types,
    strict_features,
)
from limnostar.ml.forest_studies import (
    cross_validate_forest_sizes,
    forest_importance,
    forest_later_years,
    forest_size_search,
    forest_unseen_places,
    evaluate_spatial_holdout,
)
from limnostar.ml.scoring import (
    load_model,
    save_model,
    score,
    score_centred_mlp,
    score_forest,
    score_new_readings,
)
from limnostar.ml.training import ModelSettings, fit_forest, prepare, read_training_data
from limnostar.operators.shaping import create_literal_df
from limnostar.schemas import COORDINATE_COLUMNS, schema_of
from limnostar.sql_files import duckdb_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    rank_distance,
    run_sql,
    read_parquet_rows,
    collect_tuples,
)

SMALL_MODEL_SETTINGS = ModelSettings(max_iterations=3, n_trees=5, max_depth=4)


@pytest.fixture(scope="module")
def expected_rows(medium_data):
    return run_sql(medium_data, duckdb_sql("split_rows")).to_pylist()


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return read_training_data(spark, medium_data, LENIENT_OPTIONS)


def filter_complete_rows(rows, split):
    return [
        r for r in rows if r["split"] == split and None not in (r["anho"], r["mes_num"])
    ]


def majority_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def compute_baseline_accuracy(expected_rows, q75):
    return majority_share(
        row["resultado"] >= q75 for row in filter_complete_rows(expected_rows, "test")
    )


def compute_gain_over_majority(scored):
    """Validate scored rows and return their accuracy gain over the majority-class baseline."""
    for row in scored:
        p_low, p_high = row["probability"]
        assert min(p_low, p_high) >= 0 and p_low + p_high == pytest.approx(1)
        assert row["prediction"] == float(p_high > p_low)
    accuracy = sum(row["label"] == row["prediction"] for row in scored) / len(scored)
    return accuracy - majority_share(row["label"] for row in scored)


def make_modelling_df(spark, *rows):
    """Build a modelling DataFrame from (split, point type, year) tuples."""
    schema = schema_of(
        "measurement_id", split="string", tipo_punto="string", anho="double"
    )
    df = create_literal_df(
        spark, [(index, *row) for index, row in enumerate(rows)], schema
    )
    return df.withColumns(
        dict.fromkeys(["coord_norte", "coord_este", "mes_num"], lit(0.1))
    )


@pytest.mark.parametrize("tables", ["odd_data", "medium_data"])
def test_both_splits_are_labelled_with_training_threshold(
    spark, request, tables, caplog
):
    data_dir = request.getfixturevalue(tables)
    with caplog.at_level(logging.INFO, "limnostar"):
        labelled_df = labelled_splits(spark, data_dir)
    assert_matches_sql(
        labelled_df.drop("q75", "label"), data_dir, duckdb_sql("split_rows")
    )

    rows = collect_dicts(labelled_df)
    train_values = [row["resultado"] for row in rows if row["split"] == "train"]
    (q75,) = {row["q75"] for row in rows}
    n_train, estimate = label_threshold(spark, data_dir).first()
    assert all(row["label"] == float(row["resultado"] >= q75) for row in rows)
    assert (
        n_train
        == len(train_values)
        == pytest.approx(0.8 * len(rows), abs=2 * math.sqrt(len(rows)))
    )
    for threshold in (q75, estimate):
        assert (
            rank_distance(train_values, threshold, 0.75 * n_train) <= 0.01 * n_train + 1
        )
    assert f"{n_train} training" in caplog.text and "test split, label 1" in caplog.text


def test_labelling_raises_on_empty_training_split(spark, empty_data):
    with pytest.raises(NoTrainingRowsError, match="training split is empty"):
        labelled_splits(spark, empty_data)
    assert collect_tuples(label_threshold(spark, empty_data)) == [(0, None)]
    assert forest_later_years(spark, empty_data).isEmpty()


def test_held_out_rows_do_not_leak_into_threshold_or_scaler_stats(spark, small_data):
    df = read_split_rows(spark, small_data)
    overrides = {"resultado": 1e9, "coord_norte": -5.0, "tipo_punto": "Mar"}
    perturbed_df = df.withColumns(
        {
            name: when(is_training(), col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )
    assert label_rows(perturbed_df).q75 == label_rows(df).q75
    assert_same_rows(
        collect_dicts(compute_scaler_stats(perturbed_df)),
        collect_dicts(compute_scaler_stats(df)),
    )


def test_unseen_categories_share_an_index_and_constant_features_are_zero(spark):
    # In code point order the full-width letter precedes the emoji; in UTF-16 order it follows.
    df = make_modelling_df(
        spark,
        ("train", "😀", 2020.0),
        ("train", "Ｒ", 2022.0),
        ("test", "Mar", 2021.0),
        ("test", "Lago", None),
    )
    indexes_df = rank_point_types(df).select("tipo_punto", "tipo_punto_idx")
    assert dict(collect_tuples(indexes_df)) == {"Ｒ": 0, "😀": 1, "Mar": 2, "Lago": 2}

    sqrt2 = math.sqrt(2)
    for options, unseen_slot in ((STRICT_OPTIONS, []), (LENIENT_OPTIONS, [0])):
        assert sorted(collect_tuples(build_feature_vectors(df, options))) == [
            (
                0,
                "train",
                1,
                pytest.approx([0, 0, 2020 / sqrt2, 0, 0, sqrt2, *unseen_slot]),
            ),
            (
                1,
                "train",
                0,
                pytest.approx([0, 0, 2022 / sqrt2, 0, sqrt2, 0, *unseen_slot]),
            ),
            (2, "test", 2, pytest.approx([0, 0, 2021 / sqrt2, 0, 0, 0, *unseen_slot])),
        ]


def test_one_hot_encoding_handles_high_cardinality_point_types(spark):
    point_types = explode(sequence(lit(1), lit(10_001)).cast("array<string>"))
    df = make_modelling_df(spark, ("train", "", 2020.0)).withColumn(
        "tipo_punto", point_types
    )
    assert len(fit_feature_pipeline(df, STRICT_OPTIONS).slot_names) == 4 + 10_001


def test_scaler_stats_are_null_without_complete_training_rows(spark):
    df = make_modelling_df(spark, ("train", "Río", None), ("test", "Río", 2020.0))
    assert collect_tuples(compute_scaler_stats(df))[3:] == [
        (3, "mes_num", None, None),
        (4, "tipo_punto=Río", None, None),
    ]
    assert collect_tuples(build_feature_vectors(df, STRICT_OPTIONS)) == [
        (1, "test", 0, [0] * 5)
    ]


def test_fail_on_invalid_writes_incomplete_rows_and_raises(spark, odd_data, output):
    with pytest.raises(IncompleteRowsError):
        strict_features(spark, odd_data, output, fail_on_invalid=True)
    query = f"FROM ({duckdb_sql('split_rows')}) WHERE anho IS NULL OR mes_num IS NULL"
    expected = run_sql(odd_data, query).to_pylist()
    assert_same_rows(read_parquet_rows(output, "incomplete_rows"), expected)


@pytest.mark.parametrize(
    ("job", "margin"), [(forest_accuracy, 0.02), (mlp_accuracy, -0.02)]
)
def test_held_out_accuracy(spark, medium_data, expected_rows, job, margin):
    (result,) = job(spark, medium_data).collect()
    sizes = [
        len(filter_complete_rows(expected_rows, split)) for split in ("train", "test")
    ]
    assert [result.n_train, result.n_test, result.n_rejected] == [
        *sizes,
        len(expected_rows) - sum(sizes),
    ]
    point_types = {
        row["tipo_punto"] for row in expected_rows if row["split"] == "train"
    }
    assert result.n_features == 4 + len(point_types)
    assert (
        result.accuracy >= compute_baseline_accuracy(expected_rows, result.q75) + margin
    )


def test_model_comparison_shares_data_and_leaves_nothing_cached(
    spark, medium_data, expected_rows
):
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    mlp, forest = compare_models(spark, medium_data).collect()
    assert (mlp.modelo, forest.modelo) == ("MLPC", "RandomForest")
    assert mlp[1:6] == forest[1:6]
    assert all(row.total_sec >= row.fit_sec + row.pred_sec > 0 for row in (mlp, forest))
    baseline = compute_baseline_accuracy(expected_rows, forest.q75)
    assert forest.accuracy >= baseline + 0.02 and forest.log_loss < 0.55
    assert mlp.accuracy >= baseline - 0.02
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_duration_report_lists_every_recorded_run(spark, odd_data, output, capsys):
    duration_report(spark, odd_data, output, "single", SMALL_MODEL_SETTINGS)
    report_df = duration_report(
        spark, odd_data, output, "cluster", SMALL_MODEL_SETTINGS
    )
    assert collect_tuples(report_df.select("modelo", "run_tag")) == [
        (model, tag)
        for model in ("MLPC", "RandomForest")
        for tag in ("cluster", "single")
    ]
    main(["runs", output])
    stdout = capsys.readouterr().out
    assert "f1_pos" in stdout and stdout.count("RandomForest") == 2


def test_quality_report_lists_metrics_per_run(spark, small_data, empty_data):
    report = quality_report(spark, small_data, settings=SMALL_MODEL_SETTINGS).collect()
    assert [row[:2] for row in report] == [
        (model, tag)
        for model in ("MLPC", "RandomForest")
        for tag in ("cluster", "single")
    ]
    data = read_training_data(spark, small_data, LENIENT_OPTIONS)
    metrics = evaluate(
        fit_forest(data, SMALL_MODEL_SETTINGS).transform(data.test)
    ).first()
    for row in report[2:]:
        assert list(row[2:]) == pytest.approx(
            [metrics[name] for name in METRIC_COLUMNS]
        )
    assert quality_report(spark, empty_data).isEmpty()


@pytest.mark.parametrize("job", [score_forest, score_centred_mlp])
def test_predictions_cover_test_split_and_beat_baseline(
    spark, medium_data, expected_rows, job
):
    scored = collect_dicts(job(spark, medium_data))
    test_by_id = {
        row["measurement_id"]: row
        for row in filter_complete_rows(expected_rows, "test")
    }
    assert sorted(row["measurement_id"] for row in scored) == sorted(test_by_id)
    assert compute_gain_over_majority(scored) >= 0.02

    probability_by_predictors = {}
    for row in scored:
        predictors = tuple(
            test_by_id[row["measurement_id"]][name] for name in PREDICTORS
        )
        assert (
            probability_by_predictors.setdefault(predictors, row["probability"])
            == row["probability"]
        )


def test_new_export_is_scored_and_written(spark, medium_data, output):
    scored = collect_dicts(score_new_readings(spark, medium_data, output))
    query = f"""
        SELECT fila, (resultado >= {scored[0]["q75"]!r}::DOUBLE)::DOUBLE AS label
        FROM ({duckdb_sql("cleaned_readings")})
        WHERE tipo_muestra = 'metales_totales'
            AND coord_norte + coord_este + anho + mes_num IS NOT NULL
    """
    labels = [{"fila": row["fila"], "label": row["label"]} for row in scored]
    assert_same_rows(labels, run_sql(medium_data, query).to_pylist())
    assert_same_rows(read_parquet_rows(output, "scored_readings"), scored)
    assert compute_gain_over_majority(scored) > 0


def test_reloaded_model_matches_original_predictions(spark, medium_data, data, output):
    forest = fit_forest(data, SMALL_MODEL_SETTINGS)
    save_model(data, forest, output)
    raw_df = data.test.select("measurement_id", "resultado", *PREDICTORS)
    assert_same_rows(
        collect_dicts(score(load_model(output), raw_df)),
        collect_dicts(score(forest, data.test)),
    )


def test_forest_training_algorithm_is_independent_of_row_count(data):
    large_data = replace(data, labelled=replace(data.labelled, n_train=10**12))
    scores = [
        collect_dicts(score(fit_forest(dataset, SMALL_MODEL_SETTINGS), data.test))
        for dataset in (data, large_data)
    ]
    assert_same_rows(*scores)


def test_max_training_rows_does_not_affect_scaler_or_test_split(data):
    settings = ModelSettings(n_trees=20, max_training_rows=4000)
    downsampled = prepare(data.labelled, LENIENT_OPTIONS, settings)
    assert (
        downsampled.train.count() == 4000 < data.train.count() == data.labelled.n_train
    )
    assert downsampled.steps.model.stages[-1].std == data.steps.model.stages[-1].std
    scored = collect_dicts(score(fit_forest(downsampled, settings), downsampled.test))
    assert (
        len(scored) == data.labelled.n_test
        and compute_gain_over_majority(scored) >= 0.02
    )


def test_metrics_match_mllib(data):
    predictions_df = fit_forest(data, SMALL_MODEL_SETTINGS).transform(data.test)
    metrics = evaluate(predictions_df).first()
    mllib_names = {
        "accuracy": "accuracy",
        "recall_pos": "recallByLabel",
        "f1_pos": "fMeasureByLabel",
        "log_loss": "logLoss",
    }
    for column, mllib_name in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_name, metricLabel=1.0
        )
        assert metrics[column] == pytest.approx(evaluator.evaluate(predictions_df))


def test_spatial_features_are_more_important_than_temporal_features(spark, medium_data):
    rows = forest_importance(spark, medium_data).collect()
    importances = {row.predictor: row.importance for row in rows}
    assert set(importances) == set(PREDICTORS) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert [row.ranking for row in sorted(rows, key=lambda row: -row.importance)] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert importances["coord_norte"] + importances["coord_este"] > 1.5 * (
        importances["anho"] + importances["mes_num"]
    )


def test_forest_backtest_beats_baseline_on_later_years(
    spark, medium_data, expected_rows
):
    rows = filter_complete_rows(expected_rows, "train") + filter_complete_rows(
        expected_rows, "test"
    )
    train_values = sorted(row["resultado"] for row in rows if row["anho"] < 2020)
    q75 = train_values[math.ceil(0.75 * len(train_values)) - 1]
    test_counts = Counter(
        (row["anho"], row["resultado"] >= q75) for row in rows if row["anho"] >= 2020
    )

    yearly_metrics = sorted(forest_later_years(spark, medium_data).collect())
    assert [row[:5] for row in yearly_metrics] == [
        (
            year,
            len(train_values),
            q75,
            test_counts[year, False] + test_counts[year, True],
            test_counts[year, True],
        )
        for year in sorted({year for year, _ in test_counts})
    ]
    correct_counts = [
        row.tp + row.n_test - row.n_high - row.fp for row in yearly_metrics
    ]
    assert [row.accuracy * row.n_test for row in yearly_metrics] == pytest.approx(
        correct_counts
    )
    assert sum(correct_counts) / test_counts.total() > majority_share(
        is_high for _, is_high in test_counts.elements()
    )


def test_spatial_holdout_has_disjoint_train_and_test_locations(spark, odd_data):
    df = read_split_rows(spark, odd_data)
    rows = collect_dicts(split_rows(df, by=COORDINATE_COLUMNS))
    train = filter_complete_rows(rows, "train")
    test = filter_complete_rows(rows, "test")
    locations = [
        {(row["coord_norte"], row["coord_este"]) for row in split}
        for split in (train, test)
    ]
    assert all(locations) and locations[0].isdisjoint(locations[1])
    result = evaluate_spatial_holdout(df, SMALL_MODEL_SETTINGS).first()
    assert (result.n_train, result.n_test) == (len(train), len(test))


def test_regional_signal_generalizes_to_unseen_locations_but_local_signal_does_not(
    spark,
):
    location = col("id") % 400
    df = spark.range(4000).select(
        col("id").alias("measurement_id"),
        *(location.cast("double").alias(name) for name in COORDINATE_COLUMNS),
        *(lit(1.0).alias(name) for name in ("anho", "mes_num")),
        lit("Río").alias("tipo_punto"),
    )
    regional, local = (
        evaluate_spatial_holdout(
            df.withColumn("resultado", signal.cast("double")), SMALL_MODEL_SETTINGS
        ).first()
        for signal in (df.coord_norte, xxhash64(df.coord_norte))
    )
    assert regional.accuracy >= regional.majority_share + 0.15
    assert local.accuracy <= local.majority_share + 0.03


def test_forest_beats_baseline_on_unseen_locations(spark, medium_data):
    result = forest_unseen_places(spark, medium_data).first()
    assert result.accuracy >= result.majority_share + 0.01


def test_cross_validation_scores_each_training_row_once_per_size(data):
    stump, deeper = cross_validate_forest_sizes(
        data, tree_counts=[5], max_depths=[1, 6]
    ).collect()
    assert stump.n_scored == deeper.n_scored == data.labelled.n_train
    assert deeper.log_loss < stump.log_loss
    assert (stump.is_best, deeper.is_best) == (False, True)


def test_grid_search_breaks_ties_by_smallest_forest(data):
    single_class_data = replace(
        data, train=data.train.filter("label = 0 AND measurement_id % 20 = 0")
    )
    results_df = cross_validate_forest_sizes(
        single_class_data, tree_counts=[3, 2], max_depths=[2, 1], n_folds=2
    )
    assert collect_tuples(
        results_df.select("n_trees", "max_depth", "log_loss", "is_best")
    ) == [
        (n_trees, depth, 0, (n_trees, depth) == (2, 1))
        for n_trees in (2, 3)
        for depth in (1, 2)
    ]


def test_grid_search_selects_forest_that_beats_baseline(spark, medium_data, data):
    results = forest_size_search(spark, medium_data).collect()
    assert [row[:2] for row in results] == [(20, 5), (20, 10), (200, 5), (200, 10)]
    assert {row.n_scored for row in results} == {data.labelled.n_train}
    (best,) = (row for row in results if row.is_best)
    assert best.log_loss == min(row.log_loss for row in results)
    assert (
        best.accuracy
        >= majority_share(collect_tuples(data.train.select("label"))) + 0.02
    )
