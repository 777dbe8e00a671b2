"""Test that training the perceptron on count-weighted vectors matches the loss over all rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from limnostar.ml import perceptron
from limnostar.ml.evaluation import evaluate
from limnostar.ml.features import CENTRED_OPTIONS
from limnostar.ml.training import ModelSettings, TrainingData, fit_perceptron, prepare
from tests.test_forest import make_synthetic_rows


def test_loss_and_gradient_match_mllib_on_unaggregated_rows(spark, monkeypatch):
    data = prepare(make_synthetic_rows(spark, 500), CENTRED_OPTIONS)
    train = data.train.union(data.train.filter("measurement_id % 3 = 0")).coalesce(1)
    original_minimise = perceptron._minimise
    captured = {}

    def minimise_spy(objective, start, max_iterations):
        weights = original_minimise(objective, start, max_iterations)
        captured.update(
            start=start,
            first=objective(start),
            weights=weights,
            last=objective(weights),
        )
        return weights

    monkeypatch.setattr(perceptron, "_minimise", minimise_spy)
    data_with_duplicates = TrainingData(data.labelled, data.steps, train, data.test)
    model = fit_perceptron(data_with_duplicates, ModelSettings(max_iterations=10))
    assert np.array_equal(model.weights.toArray(), captured["weights"])
    assert evaluate(model.transform(train)).first().log_loss == pytest.approx(
        captured["last"][0]
    )
    assert captured["last"][0] < 0.5 < captured["first"][0]

    one_step_model = MultilayerPerceptronClassifier(
        layers=model.getLayers(),
        solver="gd",
        stepSize=1.0,
        maxIter=1,
        blockSize=1000,
        seed=42,
    ).fit(train)
    assert captured["start"] - one_step_model.weights.toArray() == pytest.approx(
        captured["first"][1]
    )


@pytest.mark.parametrize("centred", [False, True])
def test_packing_compresses_one_hot_features_losslessly(centred):
    rng = np.random.default_rng(0)
    features = np.hstack(
        [rng.random((1000, 4)), np.eye(60)[rng.integers(60, size=1000)]]
    )
    features -= centred * features.mean(axis=0)
    batches = [
        pa.record_batch({"row": chunk.tolist()})
        for chunk in (features[:1], features[1:])
    ]
    blocks = pa.Table.from_batches(perceptron._pack(batches))
    assert blocks.nbytes < features.nbytes / 5
    unpacked = [perceptron._unpack_block(**block) for block in blocks.to_pylist()]
    assert np.array_equal(np.concatenate(unpacked), features)
