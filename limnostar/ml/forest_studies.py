"""Random forest analyses: feature importance, backtesting, spatial holdout and grid search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from limnostar.ml.cells import count_cells
from limnostar.ml.dataset import (
    NUMERIC_PREDICTORS,
    SEED,
    NoTrainingRowsError,
    is_complete,
    label_rows,
    modelling_rows,
    split_rows,
)
from limnostar.ml.evaluation import METRIC_COLUMNS, evaluate
from limnostar.ml.features import LENIENT_OPTIONS
from limnostar.ml.scoring import score
from limnostar.ml.training import (
    DEFAULT_SETTINGS,
    ModelSettings,
    TrainingData,
    fit_forest,
    prepare,
    read_training_data,
)
from limnostar.operators.shaping import create_empty_df, create_literal_df, union_all
from limnostar.plans.star.joins import RECENT_SINCE
from limnostar.schemas import COORDINATE_COLUMNS, schema_of
from limnostar.session import run_concurrently
from limnostar.sources.scratch import materialize
from limnostar.sources.tables import read_star

TREE_COUNTS = (20, 200)
MAX_DEPTHS = (5, 10)
N_FOLDS = 3

_IMPORTANCE_SCHEMA = schema_of(predictor="string", importance="double", ranking="long")
_BACKTEST_SCHEMA = schema_of(
    anho="long",
    n_train="long",
    q75="double",
    n_test="long",
    n_high="long",
    tp="long",
    fp="long",
    accuracy="double",
)
_GRID_SEARCH_SCHEMA = schema_of(
    n_trees="long",
    max_depth="long",
    n_scored="long",
    accuracy="double",
    log_loss="double",
    is_best="boolean",
)


def rank_feature_importances(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Rank predictors by impurity-based importance, summing the one-hot features into one."""
    slot_importances = forest.featureImportances.toArray().tolist()
    importances = dict(
        zip(NUMERIC_PREDICTORS, slot_importances),
        tipo_punto=sum(slot_importances[len(NUMERIC_PREDICTORS) :]),
    )
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked, start=1)
    ]
    return create_literal_df(spark, rows, _IMPORTANCE_SCHEMA)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest and rank its five predictors by importance."""
    return rank_feature_importances(
        spark, fit_forest(read_training_data(spark, data_dir, LENIENT_OPTIONS))
    )


def backtest_forest(
    rows: DataFrame,
    first_test_year: int = RECENT_SINCE,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the modelling rows before ``first_test_year`` and return metrics per test year."""
    split = when(col("anho") < first_test_year, "train").otherwise("test")
    try:
        labelled = label_rows(
            rows.filter(is_complete()).withColumn("split", split), exact=True
        )
    except NoTrainingRowsError:
        return create_empty_df(rows.sparkSession, _BACKTEST_SCHEMA)
    data = prepare(labelled, LENIENT_OPTIONS, settings)
    predictions = fit_forest(data, settings).transform(data.binned_test)
    yearly_metrics = evaluate(predictions, ["anho", "q75"], weight="n_alike")
    return yearly_metrics.withColumns(
        {
            "n_train": lit(labelled.n_train),
            "n_test": col("n_rows"),
            "n_high": col("tp") + col("fn"),
        }
    ).to(_BACKTEST_SCHEMA)


def forest_later_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forest trained on earlier campaigns against the years from 2020 on."""
    return backtest_forest(modelling_rows(read_star(spark, data_dir)))


def evaluate_spatial_holdout(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on 80% of the locations in the modelling rows and evaluate on the rest.

    A row-level split leaks readings of the same sample into both sets, so a forest can score well
    by memorising locations. ``majority_share`` is the accuracy of the majority-class baseline.
    """
    data = prepare(
        label_rows(split_rows(rows, by=COORDINATE_COLUMNS)), LENIENT_OPTIONS, settings
    )
    n_majority = greatest(col("tp") + col("fn"), col("tn") + col("fp"))
    predictions = fit_forest(data, settings).transform(data.binned_test)
    return evaluate(predictions, weight="n_alike").select(
        lit(data.labelled.n_train).cast("bigint").alias("n_train"),
        col("n_rows").alias("n_test"),
        try_divide(n_majority, "n_rows").alias("majority_share"),
        *METRIC_COLUMNS,
    )


def forest_unseen_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the forest predicts high readings at held-out locations."""
    return evaluate_spatial_holdout(modelling_rows(read_star(spark, data_dir)))


def cross_validate_forest_sizes(
    data: TrainingData,
    tree_counts: Sequence[int] = TREE_COUNTS,
    max_depths: Sequence[int] = MAX_DEPTHS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Grid-search tree count and depth with k-fold cross-validation on the training set.

    The best size has the lowest log loss; ties go to fewer trees, then to lower depth. MLlib's
    ``CrossValidator`` would average one metric over the folds and refit the best model, whereas
    this computes two metrics over the pooled out-of-fold predictions.
    """
    fold = pmod(xxhash64(lit(SEED), "measurement_id"), lit(n_folds))

    def score_fold(fold_id: int) -> DataFrame:
        fold_data = replace(data, train=data.train.filter(fold != fold_id))
        cells = count_cells(fold_data.train, fold_data.n_features)
        # Identical vectors get identical scores, so score them once and weight by row count.
        grouped = data.train.filter(fold == fold_id).groupBy("q75", "label", "features")
        validation_df = materialize(grouped.agg(count("*").alias("n_alike")))
        scored = []
        for n_trees, max_depth in product(tree_counts, max_depths):
            forest = fit_forest(
                fold_data, ModelSettings(n_trees=n_trees, max_depth=max_depth), cells
            )
            param_columns = {"n_trees": lit(n_trees), "max_depth": lit(max_depth)}
            scored.append(
                materialize(score(forest, validation_df, "n_alike")).withColumns(
                    param_columns
                )
            )
        return union_all(scored)

    spark = data.train.sparkSession
    # Training leaves the executors idle between tree levels, so run the folds concurrently.
    scored = run_concurrently(
        spark, (partial(score_fold, fold_id) for fold_id in range(n_folds)), n_folds
    )
    param_names = ["n_trees", "max_depth"]
    metrics = evaluate(union_all(scored), param_names, weight="n_alike")
    results = sorted(
        metrics.select(*param_names, "n_rows", "accuracy", "log_loss").collect()
    )
    best = min(results, key=lambda row: row.log_loss)
    return create_literal_df(
        spark, [(*row, row is best) for row in results], _GRID_SEARCH_SCHEMA
    )


def forest_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forest sizes to check whether a smaller, cheaper model performs as well."""
    return cross_validate_forest_sizes(
        read_training_data(spark, data_dir, LENIENT_OPTIONS).stored()
    )
