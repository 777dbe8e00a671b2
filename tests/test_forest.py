"""Random forest training on aggregated cells: the same trees as on rows, at lower cost."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, pmod, xxhash64

from limnostar.ml import forest_studies, training
from limnostar.ml.cells import MAX_BINS, count_cells
from limnostar.ml.dataset import SEED, NoTrainingRowsError, label_rows, split_rows
from limnostar.ml.evaluation import evaluate
from limnostar.ml.features import CENTRED_OPTIONS, LENIENT_OPTIONS
from limnostar.ml.forest import (
    _Frontier,
    _build_split_bitmasks,
    draw_bootstrap_counts,
    grow_trees,
    is_leaf,
)
from limnostar.ml.scoring import score
from limnostar.ml.training import ModelSettings, fit_forest, prepare
from limnostar.operators.shaping import union_all
from tests.support import assert_same_rows, collect_dicts


def make_synthetic_rows(spark, n_rows):
    """Generate synthetic modelling rows, each with unique coordinates."""

    def hash_bucket(salt, n_buckets):
        return pmod(xxhash64("id", lit(salt)), lit(n_buckets)).cast("double")

    north = col("id").cast("double")
    east = hash_bucket("east", 3)
    point_type = hash_bucket("kind", 3)
    df = spark.range(n_rows).select(
        col("id").alias("measurement_id"),
        (
            north / n_rows
            + east / 4
            + point_type / 3
            + hash_bucket("noise", 1000) / 600
        ).alias("resultado"),
        north.alias("coord_norte"),
        east.alias("coord_este"),
        (2019 + hash_bucket("year", 2)).alias("anho"),
        lit(5.0).alias("mes_num"),
        point_type.cast("string").alias("tipo_punto"),
    )
    return label_rows(split_rows(df))


@pytest.fixture(scope="module")
def data(spark):
    return prepare(make_synthetic_rows(spark, 30_000), LENIENT_OPTIONS)


@pytest.fixture(scope="module")
def cells(data):
    return count_cells(data.train, data.n_features)


def collect_blocks(cells):
    return {row.block: np.reshape(row.cells, (-1, 7)) for row in cells.blocks.collect()}


def test_binning_bounds_cell_count_and_preserves_row_counts(data, cells):
    table = np.concatenate(list(collect_blocks(cells).values()))
    splits = cells.splits
    assert len(table) <= MAX_BINS * 3 * 2 * 3 * 2
    rows_per_bin = np.bincount(table[:, 0], table[:, -1])
    assert list(rows_per_bin) == pytest.approx(
        [data.labelled.n_train / MAX_BINS] * MAX_BINS, abs=1
    )

    rows = data.train.collect()
    vectors = np.array([row.features.toArray() for row in rows])
    labels = np.array([int(row.label) for row in rows])
    for split, (slot, threshold) in enumerate(zip(splits.slot, splits.threshold)):
        code = table[:, splits.column[split]]
        right_cells = table[(split <= code) & (code < splits.end[split])]
        expected = np.bincount(labels[vectors[:, slot] > threshold], minlength=2)
        assert list(np.bincount(right_cells[:, -2], right_cells[:, -1], 2)) == list(
            expected
        )


def test_tree_matches_mllib_on_same_bootstrap_sample(spark, data, cells):
    splits, sample = cells.splits, []
    above_threshold = np.nextafter(np.maximum(splits.threshold, -1e6), math.inf)
    for block, table in collect_blocks(cells).items():
        for (*codes, label, _), n_drawn in zip(
            table, draw_bootstrap_counts(table[:, -1], SEED, 0, block)
        ):
            vector = np.zeros(splits.n_slots)
            vector[splits.slot[codes]] = above_threshold[codes]
            sample += [(float(label), Vectors.dense(vector))] * n_drawn
    sample = spark.createDataFrame(sample, ["label", "features"])

    forest = fit_forest(data, ModelSettings(n_trees=1, max_depth=6), cells)
    mllib_tree = DecisionTreeClassifier(maxDepth=6, maxBins=1000).fit(sample)
    assert forest.totalNumNodes == mllib_tree.numNodes > 20
    assert forest.featureImportances.toArray() == pytest.approx(
        mllib_tree.featureImportances.toArray()
    )
    actual, expected = (
        [
            row.probability[1]
            for row in model.transform(sample).select("probability").collect()
        ]
        for model in (forest, mllib_tree)
    )
    assert actual == pytest.approx(expected)


def test_bootstrap_samples_rows_and_nodes_subsample_features(data, cells):
    trees = grow_trees(cells, n_trees=400, max_depth=3, seed=SEED)
    sample_sizes = np.array([nodes["counts"][0].sum() for nodes in trees])
    # Sampling whole cells instead of rows would inflate the variance about 30x.
    assert sample_sizes.mean() == pytest.approx(data.labelled.n_train, rel=0.002)
    assert sample_sizes.var() == pytest.approx(data.labelled.n_train, rel=0.25)
    assert (
        len({cells.splits.slot[nodes["split"][0]] for nodes in trees if len(nodes) > 1})
        > 2
    )


@pytest.mark.parametrize("n_cells", [1, 8, 501])
def test_split_bitmasks_route_cells_to_nodes(cells, n_cells):
    splits = cells.splits
    codes = np.concatenate(list(collect_blocks(cells).values()))[:n_cells, :-2]
    bitmasks = _build_split_bitmasks(codes.T, splits)
    assert bitmasks.nbytes == len(splits.slot) * math.ceil(n_cells / 8)

    def find_leaf(cell, nodes):
        node = 0
        while (left := nodes["left"][node]) != node:
            split = nodes["split"][node]
            node = left + (split <= cell[splits.column[split]] < splits.end[split])
        return node

    for tree, nodes in enumerate(grow_trees(cells, n_trees=8, max_depth=5, seed=SEED)):
        open_nodes = np.flatnonzero(is_leaf(nodes["left"]))[::2]
        node_to_index = {node: index for index, node in enumerate(open_nodes)}
        expected = [
            node_to_index.get(find_leaf(cell, nodes), len(node_to_index))
            for cell in codes
        ]
        frontier = _Frontier(
            tree, SEED, 5, 1, nodes["left"], nodes["split"], open_nodes
        )
        assert list(frontier.places(bitmasks, n_cells)) == expected


def test_forest_is_invariant_to_partitioning_and_centring(data, cells):
    settings = ModelSettings(n_trees=5, max_depth=4)
    centred = prepare(data.labelled, CENTRED_OPTIONS)
    centred = replace(centred, train=centred.train.repartition(3))
    assert_same_rows(
        collect_dicts(score(fit_forest(centred, settings), centred.test)),
        collect_dicts(score(fit_forest(data, settings, cells), data.test)),
    )


def test_zero_depth_trees_predict_class_priors(data, cells):
    forest = fit_forest(data, ModelSettings(n_trees=3, max_depth=0), cells)
    assert forest.totalNumNodes == 3 and not forest.featureImportances.toArray().any()
    assert score(forest, data.test).first().probability == pytest.approx(
        [0.75, 0.25], abs=0.01
    )


def test_fit_forest_raises_on_empty_training_set(data):
    with pytest.raises(NoTrainingRowsError):
        fit_forest(replace(data, train=data.train.limit(0)))


def test_grid_search_aggregates_each_fold_once_and_matches_row_level_metrics(
    data, monkeypatch
):
    duplicates_df = data.train.withColumn("measurement_id", -1 - col("measurement_id"))
    data = replace(data, train=data.train.union(duplicates_df.filter("label = 1")))
    count_calls, fit_calls = [], []

    def spy_count_cells(*args):
        count_calls.append(args)
        return count_cells(*args)

    def spy_fit_forest(fold_data, settings, *args):
        fit_calls.append(
            (
                settings.n_trees,
                fold_data,
                forest := fit_forest(fold_data, settings, *args),
            )
        )
        return forest

    for module in (forest_studies, training):
        monkeypatch.setattr(module, "count_cells", spy_count_cells)
    monkeypatch.setattr(forest_studies, "fit_forest", spy_fit_forest)
    results = forest_studies.cross_validate_forest_sizes(
        data, [2, 3], [3], n_folds=2
    ).collect()
    assert (len(count_calls), len(fit_calls)) == (2, 4)
    for result in results:
        scored_df = union_all(
            score(forest, data.train.join(fold_data.train, "measurement_id", "anti"))
            for n_trees, fold_data, forest in fit_calls
            if n_trees == result.n_trees
        )
        expected = evaluate(scored_df).select("n_rows", "accuracy", "log_loss").first()
        assert [result.n_scored, result.accuracy, result.log_loss] == pytest.approx(
            list(expected)
        )
