"""Daily model selection between the production model and two challengers with extra features."""

from __future__ import annotations

import logging
from collections.abc import Callable
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.classifiers import MultinomialLogistic
from tablewright.ml.robustness import NoiseRobustnessEvaluator
from tablewright.ml.stages import MinMaxScaler, build_assembler
from tablewright.ml.training import train
from tablewright.operators.evaluation import accuracy, select_challenger
from tablewright.operators.relational import union_all
from tablewright.operators.sampling import TEST, TRAIN, exact_split, filter_split
from tablewright.plans.reports import write_reports
from tablewright.plans.wine import preparation
from tablewright.plans.wine.preparation import (
    PAIRWISE_TRANSFORMERS,
    WinePreparation,
    get_input_columns,
)
from tablewright.plans.wine.settings import WineSettings
from tablewright.runtime import (
    WIDE_ROW_SETTINGS,
    checkpoint,
    map_concurrently,
    configured,
    run_concurrently,
)
from tablewright.sources.files import inline_table

log = logging.getLogger(__name__)

PRODUCTION = "production"
CANDIDATES = (PRODUCTION, *PAIRWISE_TRANSFORMERS)

# Model selection compares predicted classes, which stabilize well before the weights fully converge.
CLASSIFIER = MultinomialLogistic(tolerance=1e-6)

_RESULT_SCHEMA = """
    candidate STRING, fit_rows BIGINT, validation_rows BIGINT, test_rows BIGINT,
    validation_accuracy DOUBLE, selected BOOLEAN, test_accuracy DOUBLE, noisy_accuracy DOUBLE"""


def build_feature_pipeline(candidate: str, input_cols: list[str]) -> Pipeline:
    """Build a pipeline that scales the inputs and, for challengers, adds scaled pairwise features."""
    stages = [MinMaxScaler(inputCols=input_cols)]
    feature_cols = list(input_cols)
    if candidate in PAIRWISE_TRANSFORMERS:
        transformer = PAIRWISE_TRANSFORMERS[candidate](inputCols=input_cols)
        stages += [transformer, MinMaxScaler(inputCols=transformer.output_columns())]
        feature_cols += transformer.output_columns()
    return Pipeline(stages=[*stages, build_assembler(feature_cols)])


def train_candidate(
    candidate: str, train_df: DataFrame, settings: WineSettings
) -> PipelineModel:
    """Train a model that scores unscaled samples, fitting its scalers on ``train_df`` only."""
    feature_pipeline = build_feature_pipeline(
        candidate, get_input_columns(train_df, settings)
    )
    return train(train_df, feature_pipeline, CLASSIFIER, [settings.key], settings.label)


def build_noise_test(
    candidate: str, train_df: DataFrame, test_df: DataFrame, settings: WineSettings
) -> NoiseRobustnessEvaluator:
    """Train a candidate and return an evaluator that adds noise to every unscaled input."""
    return NoiseRobustnessEvaluator(
        train_candidate(candidate, train_df, settings),
        test_df,
        get_input_columns(test_df, settings),
        [settings.key],
        settings.label,
        settings.noise_std,
        settings.seed,
        settings.confidence,
    )


def run_model_selection(
    load_samples: Callable[[], DataFrame], prep: WinePreparation, resume: bool = False
) -> DataFrame:
    """Prepare the samples, validate the candidates, and test the selected one under noise.

    The result has one row per candidate and is also written to the warehouse's reports directory.
    """
    with configured(prep.spark, WIDE_ROW_SETTINGS):
        prep.run(load_samples, resume)
        return _select_and_evaluate(prep)


def _select_and_evaluate(prep: WinePreparation) -> DataFrame:
    spark = prep.spark
    warehouse = prep.warehouse
    settings = prep.settings
    scaled_df = warehouse.read(preparation.TRAIN_TABLE)
    test_df = warehouse.read(preparation.TEST_TABLE)
    # Undo the scaling to avoid data leakage: the stored scaler was also fitted on the validation rows.
    train_df = prep.stored_scaling(get_input_columns(scaled_df, settings)).restore(
        scaled_df
    )
    metrics_df, train_count, test_count, _ = run_concurrently(
        spark,
        lambda: _validate_candidates(train_df, settings),
        train_df.count,
        test_df.count,
        prep.summarize_clean,
    )
    selection = select_challenger(
        metrics_df, PRODUCTION, list(PAIRWISE_TRANSFORMERS), settings.tolerance
    ).first()
    log.info("validation: %s", selection.asDict())

    test_results = dict.fromkeys(CANDIDATES, (False, None, None))
    if (selected := selection.decision) in PAIRWISE_TRANSFORMERS:
        evaluator = build_noise_test(selected, train_df, test_df, settings)
        baseline, *noisy_trials = evaluator.run(0, settings.noisy_trials)
        test_results[selected] = (
            True,
            baseline.accuracy,
            fmean(trial.accuracy for trial in noisy_trials),
        )
        warehouse.drop(
            *(
                preparation.FEATURE_TABLES[name]
                for name in PAIRWISE_TRANSFORMERS
                if name != selected
            )
        )

    validation_count = (
        metrics_df.agg(F.max(F.col("n") + F.col("n_skipped"))).first()[0] or 0
    )
    row_counts = (train_count - validation_count, validation_count, test_count)
    rows = [
        (name, *row_counts, selection[f"{name}_accuracy"], *test_results[name])
        for name in CANDIDATES
    ]
    result_df = inline_table(spark, rows, _RESULT_SCHEMA)
    write_reports(warehouse.folder("reports"), {"contest": result_df})
    return result_df


def _validate_candidates(train_df: DataFrame, settings: WineSettings) -> DataFrame:
    """Compute each candidate's accuracy on the same validation split, held out from ``train_df``."""
    split_df = exact_split(
        train_df,
        [settings.key],
        settings.test_share,
        settings.seed,
        purpose="validation",
    )

    def train_and_predict(candidate: str) -> DataFrame:
        model = train_candidate(candidate, filter_split(split_df, TRAIN), settings)
        scored_df = model.transform(filter_split(split_df, TEST))
        return scored_df.select(
            F.lit(candidate).alias("candidate"), settings.label, "prediction"
        )

    predictions_df = union_all(
        map_concurrently(train_df.sparkSession, train_and_predict, CANDIDATES)
    )
    return checkpoint(accuracy(predictions_df, settings.label, by=["candidate"]))
