"""Score readings with a newly fitted or previously saved classifier."""

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from limnostar.ml.dataset import (
    PREDICTORS,
    is_complete,
    build_labeller,
    select_model_inputs,
)
from limnostar.ml.evaluation import with_probability_array
from limnostar.ml.features import CENTRED_OPTIONS, LENIENT_OPTIONS
from limnostar.ml.training import (
    TrainingData,
    fit_forest,
    fit_perceptron,
    read_training_data,
)
from limnostar.operators.joins import join_lookup
from limnostar.operators.sizing import spread
from limnostar.plans.export.cleaning import clean_total_metals
from limnostar.sources.outputs import publishing, write_table
from limnostar.sources.scratch import materialize, scratch_location
from limnostar.sources.tables import read_table

_MODEL_FOLDER = "high_reading_model"


def score(model: Model, rows: DataFrame, row_id: str = "measurement_id") -> DataFrame:
    """Return each row's threshold and label with the model's ``prediction`` and ``probability``."""
    predictions = with_probability_array(model.transform(rows))
    return predictions.select(row_id, "q75", "label", "prediction", "probability")


def score_readings(model: PipelineModel, readings: DataFrame, row_id: str) -> DataFrame:
    """Like :func:`score`, but run the model only once per distinct combination of predictors.

    Forest inference costs far more than a join, and all analytes of a sample share their
    predictors. ``model`` comes from :func:`build_pipeline_model` or :func:`load_model`. The
    ``readings`` must be complete, and are scanned several times.
    """
    distinct_inputs = spread(
        readings.groupBy(*PREDICTORS).agg(F.max("resultado").alias("resultado"))
    )
    scores = score(
        model,
        distinct_inputs.withColumn("predictors", struct(*PREDICTORS)),
        "predictors",
    )
    scores = materialize(scores.select("predictors.*", "prediction", "probability"))
    scored = join_lookup(
        model.stages[0].transform(readings), scores, PREDICTORS, spread_by=row_id
    )
    return scored.select(row_id, "q75", "label", "prediction", "probability")


def build_pipeline_model(data: TrainingData, classifier: Model) -> PipelineModel:
    """Chain the threshold labeller, feature stages and classifier into one pipeline model."""
    return PipelineModel(
        [build_labeller(data.labelled.q75), *data.steps.model.stages, classifier]
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's predicted class and class probabilities for every test reading."""
    data = read_training_data(spark, data_dir, LENIENT_OPTIONS)
    readings = data.test.select("measurement_id", "resultado", *PREDICTORS)
    return score_readings(
        build_pipeline_model(data, fit_forest(data)), readings, "measurement_id"
    )


def score_centred_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test reading with a multilayer perceptron trained on centred features.

    Uncentred, the year is hundreds of standard deviations from zero and saturates the first layer.
    """
    data = read_training_data(spark, data_dir, CENTRED_OPTIONS)
    return score(fit_perceptron(data), data.test)


def save_model(data: TrainingData, classifier: Model, model_dir: str) -> None:
    """Save the labeller, feature stages and classifier as one pipeline under ``model_dir``."""
    with publishing(data.train.sparkSession, model_dir) as staging:
        build_pipeline_model(data, classifier).save(f"{staging}/{_MODEL_FOLDER}")


def load_model(model_dir: str) -> PipelineModel:
    """Load a pipeline model saved by :func:`save_model`."""
    return PipelineModel.load(f"{model_dir}/{_MODEL_FOLDER}")


def score_export(model: PipelineModel, export: DataFrame) -> DataFrame:
    """Score a raw export's total-metals rows that have their own coordinates, year and month."""
    readings = clean_total_metals(export, ["fila", "resultado", *PREDICTORS])
    complete_readings = materialize(
        select_model_inputs(readings, "fila").filter(is_complete())
    )
    return score_readings(model, complete_readings, "fila")


def score_new_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a forest on the star schema; save it and its scores for the export under ``output``."""
    output = output or scratch_location(spark)
    data = read_training_data(spark, data_dir, LENIENT_OPTIONS)
    save_model(data, fit_forest(data), output)
    scored = score_export(load_model(output), read_table(spark, data_dir, "lecturas"))
    return write_table(scored, output, "scored_readings")
