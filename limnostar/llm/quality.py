"""Document quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, lit, xxhash64

from limnostar.llm.batches import pack_column, unpack_column
from limnostar.llm.documents import select_id_and_text
from limnostar.llm.network import MlpClassifier, fit_mlp
from limnostar.llm.word_vectors import (
    FEATURE_SCALES,
    N_FEATURES,
    learn_context_vectors,
    pool_text_features,
)
from limnostar.operators.sampling import bounded_sample
from limnostar.sources.scratch import materialize

# Minimum score to keep a document. It is below 0.5 because dropping a good document costs more
# than keeping a poor one.
KEEP_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityModel:
    """Broadcast context vectors for a corpus and the classifier trained on them."""

    context_vectors: Broadcast
    network: MlpClassifier

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based only on its full content.

        Null text is scored as empty, and identical texts get identical scores.
        """
        vectors = self.context_vectors
        network = self.network

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_text_features(texts, vectors.value))
            )

        return quality_score(text)

    def keep_good(
        self, documents: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, preserving all columns."""
        return documents.filter(self.score("text") >= threshold)


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic 20% holdout set used for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all documents and train the classifier on the labelled ones.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0 (poor). Labels with any other
    value, a null id or no matching document are ignored. Duplicate labels for an id resolve to
    the minimum. With no labels or no documents, the model scores every text 0.5.

    Args:
        max_training_rows: Maximum number of labelled documents to train on, since training runs
            in a single process. They are sampled by a seeded hash of their id, and only their
            features are collected to the driver.
    """
    documents = select_id_and_text(documents)
    vectors = documents.sparkSession.sparkContext.broadcast(
        learn_context_vectors(documents)
    )

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pack_column(
            pool_text_features(texts, vectors.value).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        )

    valid_labels = materialize(
        labels.select("doc_id", col("quality").cast("double"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, xxhash64(lit(seed), "doc_id"), max_training_rows
    )
    examples = documents.join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "draw", "quality", extract_features("text").alias("features")
    )
    deduplicated = examples.groupBy("draw", "quality").agg(
        F.min("features").alias("features")
    )
    sample = deduplicated.toArrow().sort_by("draw")

    features = unpack_column(sample["features"], np.float32)[0].reshape(-1, N_FEATURES)
    network = fit_mlp(features, sample["quality"].to_numpy(), FEATURE_SCALES, seed)
    return QualityModel(vectors, network)
