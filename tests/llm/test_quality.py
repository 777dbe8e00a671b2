"""Tests for the quality classifier's word vectors, calibration and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from limnostar.llm.network import fit_mlp, fit_temperature
from limnostar.llm.quality import fit_quality_model
from limnostar.llm.word_vectors import (
    CONTEXT_DIMENSIONS,
    learn_context_vectors,
    pool_text_features,
)
from tests.llm.corpora import generate_random_words, create_text_df
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(doc_id):
    """Return clean text for odd IDs and deliberately corrupted text for even IDs."""
    words = generate_random_words(random.Random(doc_id), 60)
    return " ".join(words) if doc_id % 2 else "!! ".join(words[:6] * 10).upper()


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    texts = ["the cat sleeps", "the dog sleeps", "two rivers flow", None] * 5
    documents_df = create_text_df(spark, enumerate(texts))
    vectors = learn_context_vectors(documents_df)
    cat, dog, rivers = pool_text_features(pa.array(["cat", "dog", "rivers"]), vectors)[
        :, :CONTEXT_DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ rivers < 0.6
    assert np.array_equal(learn_context_vectors(documents_df.repartition(7)), vectors)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    predicted = (
        fit_mlp(features[:1000], labels[:1000]).probabilities(features[1000:]) > 0.5
    )
    assert np.mean(predicted == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=2, size=20_000)
    labels = (rng.logistic(size=len(logits)) < logits).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_with_capped_training_sample(spark, as_if_large):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(300)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    labels += [(None, 1), (1, None), (1, 1), (2, 1), (3, 7), (999, 0)]
    documents_df = create_text_df(
        spark, rows + [rows[1], (None, rows[1][1]), (-1, None), (-2, "")]
    )
    model = fit_quality_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), 150
    )

    scores = dict(collect_tuples(documents_df.select("doc_id", model.score("text"))))
    assert scores[None] == scores[1] and 0 <= scores[-1] == scores[-2] <= 1
    filtered_df = model.keep_good(documents_df.filter("doc_id >= 200"))
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(201, 300, 2)
    )

    corrupted_suffix_df = create_text_df(
        spark, [(0, rows[1][1] + " " + rows[0][1] * 1000)]
    )
    assert model.keep_good(corrupted_suffix_df).count() == 0


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        create_text_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_tuples(
        create_text_df(spark, [(1, "any text")]).select(model.score("text"))
    ) == [(0.5,)]
