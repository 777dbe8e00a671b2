"""Feature vectors: coordinates, year, month and point-type indicators, scaled on training rows."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, least, lit

from limnostar.ml.dataset import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    UNKNOWN_POINT_TYPE,
    is_complete,
    is_training,
    read_split_rows,
)
from limnostar.operators.numbering import add_row_numbers
from limnostar.operators.shaping import create_literal_df
from limnostar.schemas import schema_of
from limnostar.sources.outputs import write_table
from limnostar.sources.scratch import materialize, scratch_location

logger = logging.getLogger(__name__)

_SCALER_STATS_SCHEMA = schema_of(
    slot="long", feature="string", mean="double", std="double"
)


class IncompleteRowsError(ValueError):
    """Raised when modelling rows are missing a year or month."""


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building feature vectors.

    Attributes:
        unseen_slot: Whether point types not seen in training share a dedicated indicator.
            Otherwise all their indicators are 0.
        centred: Whether each feature's training mean is subtracted before scaling.
    """

    unseen_slot: bool
    centred: bool = False


STRICT_OPTIONS = FeatureOptions(unseen_slot=False)
LENIENT_OPTIONS = FeatureOptions(unseen_slot=True)
CENTRED_OPTIONS = FeatureOptions(unseen_slot=True, centred=True)


@dataclass(frozen=True)
class FeaturePipeline:
    """A fitted pipeline that adds ``tipo_punto_idx`` and ``features``, with its feature names."""

    model: PipelineModel
    slot_names: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop incomplete rows and add feature vectors."""
        return self.model.transform(df.filter(is_complete()))


def fit_feature_pipeline(df: DataFrame, options: FeatureOptions) -> FeaturePipeline:
    """Fit the feature pipeline on the training split only, to avoid leaking test data.

    Each feature is divided by its sample standard deviation, and constant features become 0.
    """
    train = df.filter(is_training())
    point_types = _point_types_by_frequency(train)
    indicators = [f"tipo_punto={name}" for name in point_types]
    if options.unseen_slot:
        indicators.append("tipo_punto unseen")

    stages = [
        StringIndexerModel.from_labels(
            point_types, "tipo_punto", "tipo_punto_idx", "keep"
        )
    ]
    input_cols = list(NUMERIC_PREDICTORS)
    if indicators:
        encoder = OneHotEncoder(inputCol="tipo_punto_idx", outputCol="indicators")
        stages.append(encoder.setDropLast(not options.unseen_slot))
        input_cols.append("indicators")
    stages += [
        VectorAssembler(inputCols=input_cols, outputCol="unscaled"),
        StandardScaler(
            inputCol="unscaled", outputCol="features", withMean=options.centred
        ),
    ]
    model = Pipeline(stages=stages).fit(_get_scaler_training_rows(train))
    return FeaturePipeline(model, (*NUMERIC_PREDICTORS, *indicators))


def _point_types_by_frequency(train: DataFrame) -> list[str]:
    """Collect one point type per indicator. The pipeline stores the full list, however long."""
    counts = train.groupBy("tipo_punto").count().orderBy(desc("count"), "tipo_punto")
    return [row.tipo_punto for row in counts.collect()]


def _get_scaler_training_rows(train: DataFrame) -> DataFrame:
    complete_df = train.filter(is_complete()).select(*PREDICTORS)
    if not complete_df.isEmpty():
        return complete_df
    # StandardScaler fails on empty input. A single placeholder row makes every feature constant.
    placeholder_row = (*(0.0 for _ in NUMERIC_PREDICTORS), UNKNOWN_POINT_TYPE)
    return create_literal_df(train.sparkSession, [placeholder_row], complete_df.schema)


def build_feature_vectors(df: DataFrame, options: FeatureOptions) -> DataFrame:
    """Return each complete row's features as an array. Scans the split ``df`` several times."""
    vectors = fit_feature_pipeline(df, options).transform(df)
    return vectors.select(
        "measurement_id",
        "split",
        "tipo_punto_idx",
        vector_to_array("features").alias("features"),
    )


def strict_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_on_invalid: bool = False,
) -> DataFrame:
    """Build feature vectors for the single-model jobs, with no slot for unseen point types.

    Rows without a year or month are quarantined in the ``incomplete_rows`` table under ``output``.

    Raises:
        IncompleteRowsError: If there are such rows and ``fail_on_invalid`` is set.
    """
    output = output or scratch_location(spark)
    df = materialize(read_split_rows(spark, data_dir))
    n_rejected = write_table(
        df.filter(~is_complete()), output, "incomplete_rows"
    ).count()
    if n_rejected and fail_on_invalid:
        raise IncompleteRowsError(
            f"{n_rejected} modelling rows lack a year or month; see {output}"
        )
    level = logging.WARNING if n_rejected else logging.INFO
    logger.log(
        level, "set %d rows without a year or month aside in %s", n_rejected, output
    )
    return build_feature_vectors(df, STRICT_OPTIONS)


def lenient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for the model comparison, with a slot for unseen point types."""
    return build_feature_vectors(
        materialize(read_split_rows(spark, data_dir)), LENIENT_OPTIONS
    )


def compute_scaler_stats(df: DataFrame) -> DataFrame:
    """Return the training mean and standard deviation of each strict feature.

    Both are null if there are no complete training rows.
    """
    pipeline = fit_feature_pipeline(df, STRICT_OPTIONS)
    scaler = pipeline.model.stages[-1]
    if df.filter(is_training() & is_complete()).isEmpty():
        means = stddevs = [None] * len(pipeline.slot_names)
    else:
        means = scaler.mean.toArray().tolist()
        stddevs = scaler.std.toArray().tolist()
    stats = zip(range(len(pipeline.slot_names)), pipeline.slot_names, means, stddevs)
    return create_literal_df(df.sparkSession, list(stats), _SCALER_STATS_SCHEMA)


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fitted means and standard deviations, one row per feature vector slot."""
    return compute_scaler_stats(materialize(read_split_rows(spark, data_dir)))


def rank_point_types(df: DataFrame) -> DataFrame:
    """Return each point type's train and test counts and the index the pipeline assigns to it."""
    counts = df.groupBy("tipo_punto").agg(
        count_if(is_training()).alias("n_train"),
        count_if(~is_training()).alias("n_test"),
    )
    with_sort_key = counts.withColumn("rarity", -col("n_train"))
    ranked = add_row_numbers(with_sort_key, ["rarity", "tipo_punto"], "rank")
    n_seen = ranked.filter(col("n_train") > 0).count()
    index = least(col("rank") - 1, lit(n_seen)).cast("double")
    return ranked.select(*counts.columns, index.alias("tipo_punto_idx"))


def index_point_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index point types by descending training frequency; unseen types share the last index."""
    return rank_point_types(read_split_rows(spark, data_dir))
