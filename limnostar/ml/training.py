"""Prepare feature vectors for training and fit the two classifiers as MLlib models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Model
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, lit, xxhash64

from limnostar.ml.cells import BinnedCells, count_cells
from limnostar.ml.dataset import (
    PREDICTORS,
    SEED,
    LabelledRows,
    NoTrainingRowsError,
    is_complete,
    is_training,
    label_rows,
    read_split_rows,
)
from limnostar.ml.features import FeatureOptions, FeaturePipeline, fit_feature_pipeline
from limnostar.ml.forest import grow_trees
from limnostar.ml.forest_model import to_mllib
from limnostar.ml.perceptron import fit_weights
from limnostar.operators.sampling import bounded_sample
from limnostar.operators.sizing import spread
from limnostar.schemas import COORDINATE_COLUMNS, PERIOD_COLUMNS
from limnostar.sources.scratch import materialize

logger = logging.getLogger(__name__)

PERCEPTRON = "MLPC"
FOREST = "RandomForest"

# Declaring both classes saves MLlib a pass, and works even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the multilayer perceptron and the random forest.

    Attributes:
        max_training_rows: If set, the classifiers are fitted on at most this many training rows,
            sampled by a hash of their ID. Counts, threshold, scaling and scoring use all rows.
    """

    hidden_layers: tuple[int, ...] = (16, 8)
    max_iterations: int = 80
    block_size: int = 128
    n_trees: int = 200
    max_depth: int = 10
    max_training_rows: int | None = None
    seed: int = SEED


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class TrainingData:
    """Labelled training and test feature vectors, with the fitted pipeline that produced them."""

    labelled: LabelledRows
    steps: FeaturePipeline
    train: DataFrame
    test: DataFrame

    @property
    def n_features(self) -> int:
        """The length of a feature vector."""
        return len(self.steps.slot_names)

    @property
    def counted_test(self) -> DataFrame:
        """The test set deduplicated by predictors and label, with row counts in ``n_alike``.

        Equal predictors get equal scores, so metrics weighted by ``n_alike`` cover every row.
        """
        grouped = self.test.groupBy(*PREDICTORS, "q75", "label")
        return self.steps.transform(spread(grouped.agg(count("*").alias("n_alike"))))

    @cached_property
    def cells(self) -> BinnedCells:
        """The training set aggregated into binned cells for forests, computed on first access."""
        return count_cells(self.train, self.n_features)

    @property
    def binned_test(self) -> DataFrame:
        """Like :attr:`counted_test`, but with locations in the same coordinate bins merged.

        A forest fitted on this training set cannot distinguish them, so its metrics stay exact
        while inference cost scales with bins instead of locations. Do not use with other models.
        """
        rows = self.counted_test.withColumn("slots", vector_to_array("features"))
        bins = [
            self.cells.splits.bin_of(name, col("slots")) for name in COORDINATE_COLUMNS
        ]
        grouped = rows.groupBy(*bins, *PERIOD_COLUMNS, "tipo_punto", "q75", "label")
        min_coords = (F.min(name).alias(name) for name in COORDINATE_COLUMNS)
        return self.steps.transform(
            spread(grouped.agg(*min_coords, F.sum("n_alike").alias("n_alike")))
        )

    def stored(self) -> "TrainingData":
        """Return a copy with the training vectors materialized for reuse across fits."""
        return replace(self, train=materialize(self.train))


def prepare(
    labelled: LabelledRows,
    options: FeatureOptions,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> TrainingData:
    """Fit the feature pipeline on the training set and apply it to the training and test sets.

    Vectors are computed lazily. Partitioning is preserved, so readings of a sample that share a
    partition are aggregated map-side before any shuffle.

    Raises:
        NoTrainingRowsError: If no training row has a year and a month.
    """
    if labelled.n_incomplete:
        logger.warning(
            "set %d rows without a year or month aside", labelled.n_incomplete
        )
    if not labelled.n_train:
        raise NoTrainingRowsError("no training row has both a year and a month")
    rows = labelled.rows
    pipeline = fit_feature_pipeline(rows, options)
    train = rows.filter(is_training() & is_complete())
    if settings.max_training_rows:
        n_train = min(labelled.n_train, settings.max_training_rows)
        sample_key = xxhash64("measurement_id", lit(settings.seed))
        train = spread(bounded_sample(train, sample_key, n_train))
    vectors = pipeline.transform(train).select(
        "measurement_id", "q75", "label", "features"
    )
    return TrainingData(
        labelled,
        pipeline,
        train=vectors.withMetadata("label", _BINARY_LABEL_METADATA),
        test=pipeline.transform(rows.filter(~is_training())),
    )


def read_training_data(
    spark: SparkSession, folder: str, options: FeatureOptions
) -> TrainingData:
    """Split, label and prepare the modelling rows from the star schema in ``folder``."""
    return prepare(label_rows(read_split_rows(spark, folder)), options)


def fit_perceptron(
    data: TrainingData, settings: ModelSettings = DEFAULT_SETTINGS
) -> MultilayerPerceptronClassificationModel:
    """Fit the neural network on all training vectors."""
    layers = [data.n_features, *settings.hidden_layers, 2]
    # With maxIter=0, MLlib ignores the data and returns the initial weights, random or supplied.
    estimator = MultilayerPerceptronClassifier(
        layers=layers, maxIter=0, blockSize=settings.block_size, seed=settings.seed
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), data.n_features))
    single_row_df = data.train.sparkSession.range(1, numPartitions=1)
    placeholder_df = single_row_df.select(
        lit(0.0).alias("label"), zero_vector.alias("features")
    )
    initial_weights = estimator.fit(placeholder_df).weights.toArray()
    weights = fit_weights(
        data.train,
        layers,
        initial_weights,
        settings.max_iterations,
        settings.block_size,
    )
    return estimator.setInitialWeights(Vectors.dense(weights)).fit(placeholder_df)


def fit_forest(
    data: TrainingData,
    settings: ModelSettings = DEFAULT_SETTINGS,
    cells: BinnedCells | None = None,
) -> RandomForestClassificationModel:
    """Fit the random forest on all training vectors.

    Pass precomputed ``cells`` to share one scan of the vectors across forests of different sizes.
    """
    cells = cells or data.cells
    trees = grow_trees(cells, settings.n_trees, settings.max_depth, settings.seed)
    return to_mllib(
        data.train.sparkSession, trees, cells.splits, settings.max_depth, settings.seed
    )


CLASSIFIERS: dict[str, Callable[[TrainingData, ModelSettings], Model]] = {
    PERCEPTRON: fit_perceptron,
    FOREST: fit_forest,
}
