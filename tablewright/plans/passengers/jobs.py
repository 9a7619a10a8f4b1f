"""Survival models for a passenger list. Features are selected by column type."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_columns, text_columns
from tablewright.ml.classifiers import Logistic, RandomForest
from tablewright.ml.encoding import CategoryIndexer, preprocess_by_type
from tablewright.ml.stages import PairwiseProducts, build_assembler, build_imputer
from tablewright.ml.training import save_model, train
from tablewright.ml.tuning import evaluate, grid, grid_search
from tablewright.operators.sampling import (
    TEST,
    TRAIN,
    random_folds,
    random_split,
    filter_split,
)
from tablewright.plans.reports import write_reports
from tablewright.runtime import run_concurrently
from tablewright.sources.files import materialize_to_parquet, write_parquet

log = logging.getLogger(__name__)

KEY = "passenger_id"
LABEL = "survived"
NAME = "name"
ONE_HOT_COLUMNS = ("sex", "embarked")

SEED = 7576
TRAIN_FRACTION = 0.8
NUM_FOLDS = 3
NUM_TREES = 20
DEPTHS = (2, 4, 6, 8, 10)


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return the passengers whose survival label is 0 or 1."""
    return passengers.filter(F.col(LABEL).isin(0, 1))


def build_interaction_pipeline(
    passengers: DataFrame, with_categories: bool = False
) -> Pipeline:
    """Build a feature pipeline with pairwise products of the mean-imputed numeric columns.

    The vector holds the products, then the numeric columns, then optionally the categorical ones.
    Categories are indexed by frequency; missing or unseen values map to the most frequent one.
    """
    numeric_cols = numeric_columns(passengers, [KEY, LABEL])
    products = PairwiseProducts(inputCols=numeric_cols)
    stages = [build_imputer(numeric_cols, "mean"), products]
    features = products.output_columns() + numeric_cols
    if with_categories:
        categorical_cols = text_columns(passengers, [NAME])
        stages.append(
            CategoryIndexer(
                inputCols=categorical_cols, byFrequency=True, unknown="first"
            )
        )
        features += [f"{name}_encoded" for name in categorical_cols]
    return Pipeline(stages=[*stages, build_assembler(features)])


def train_survival_model(passengers: DataFrame, path: str) -> PipelineModel:
    """Fit a preprocessing and logistic regression pipeline and save it, overwriting ``path``."""
    numeric_cols = numeric_columns(passengers, [KEY, LABEL])
    inputs = passengers.select(*numeric_cols, *ONE_HOT_COLUMNS)
    preprocessor = preprocess_by_type(
        inputs, [], output="categories", layout="vector", empty_fill=0.0
    )
    feature_pipeline = Pipeline(
        stages=[
            *preprocessor.getStages(),
            build_assembler([*numeric_cols, "categories"]),
        ]
    )
    model = train(
        filter_labelled(passengers), feature_pipeline, Logistic(), [KEY], LABEL
    )
    save_model(model, path)
    return model


def score_survival(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """Predict each passenger's survival ``probability``, keeping the id and label if present."""
    passthrough_cols = [name for name in (KEY, LABEL) if name in passengers.columns]
    return model.transform(passengers).select(
        *passthrough_cols, F.col("score").alias("probability")
    )


def tune_forest(passengers: DataFrame, output: str) -> DataFrame:
    """Tune random forest depth by cross-validated ROC AUC and score all labelled passengers.

    The scores and the grid search report are written under ``output``. The returned scores also
    include ``best_depth`` and the ``test_auc`` on the 20% holdout set.
    """
    spark = passengers.sparkSession
    feature_pipeline = build_interaction_pipeline(passengers, with_categories=True)
    split_df = materialize_to_parquet(
        random_split(
            filter_labelled(passengers).drop(NAME), [KEY], TRAIN_FRACTION, SEED
        )
    )
    candidates = grid(
        "forest", lambda depth: RandomForest(NUM_TREES, depth, SEED), DEPTHS
    )
    train_folds = random_folds(filter_split(split_df, TRAIN), [KEY], NUM_FOLDS, SEED)
    search = grid_search(
        train_folds, feature_pipeline, candidates, [KEY], LABEL, NUM_FOLDS, "auc"
    )
    scores = (
        search.models["forest"].transform(split_df).select(KEY, LABEL, "split", "score")
    )
    saved_scores, _ = run_concurrently(
        spark,
        lambda: write_parquet(scores, f"{output}/scores"),
        lambda: write_reports(output, {"search": search.report(spark)}),
    )
    [(test_auc,)] = evaluate(filter_split(saved_scores, TEST), LABEL, "auc").collect()
    best_depth = search.best["forest"].classifier.depth
    log.info("best depth %d, test ROC area %s", best_depth, test_auc)
    return saved_scores.select(
        F.col(KEY).cast("bigint"),
        F.col(LABEL).cast("int"),
        "split",
        F.col("score").alias("probability"),
        F.lit(best_depth).alias("best_depth"),
        F.lit(test_auc).cast("double").alias("test_auc"),
    )
