"""Tests for classifiers, tuning and noise robustness, using synthetic data."""

from __future__ import annotations

import time
from dataclasses import replace
from statistics import fmean, pstdev
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import PCAModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablewright.ml import classifiers as c
from tablewright.ml.robustness import NoiseRobustnessEvaluator
from tablewright.ml.stages import FEATURES, build_assembler, build_imputer
from tablewright.ml.training import prepare, train, training_tasks
from tablewright.runtime import (
    CONCURRENT_JOBS,
    MAX_CLASSES,
    MAX_TRAINING_ROWS,
    ROWS_PER_TASK,
    map_concurrently,
    configured,
)
from tablewright.sources.files import inline_table
from tests.support import NAN, assert_rows, reference_logistic_probabilities


def make_feature_pipeline():
    return Pipeline(
        stages=[build_imputer(["x", "y"], "mean"), build_assembler(["x", "y"])]
    )


@pytest.fixture(scope="module")
def points(spark):
    """Generate points with linear, radial and three-class labels, plus two rows with missing values."""
    rng = np.random.default_rng(7)
    x, y, noise = rng.normal(size=(3, 400))
    columns = (
        x,
        y,
        (x + y + noise > 0),
        (x * x + y * y > 1.4),
        np.digitize(x + noise, [-1, 1]) * 3,
    )
    rows = [
        (n, a, b, *map(int, labels)) for n, (a, b, *labels) in enumerate(zip(*columns))
    ]
    incomplete_rows = [(400, NAN, None, 1, 1, 3), (401, 0.5, 0.5, None, None, None)]
    schema = "id INT, x DOUBLE, y DOUBLE, side INT, ring INT, grade INT"
    return inline_table(spark, rows + incomplete_rows, schema)


def fit_and_score(points, classifier, label_col):
    model = train(points, make_feature_pipeline(), classifier, ["id"], label_col)
    return model.transform(points).drop(FEATURES).toPandas().sort_values("id")


@pytest.mark.parametrize(
    ("classifier", "label"),
    [(c.Logistic(), "side"), (c.MultinomialLogistic(), "grade")],
)
def test_logistic_regression_matches_reference_solution(points, classifier, label):
    result = fit_and_score(points, classifier, label)
    labels = result[label].to_numpy()
    multinomial = label == "grade"
    probabilities = reference_logistic_probabilities(
        result[["x", "y"]].to_numpy(), labels, ~np.isnan(labels), multinomial
    )
    assert result.score.to_numpy() == pytest.approx(
        probabilities.max(axis=1) if multinomial else probabilities[:, 1], abs=1e-6
    )
    assert (
        result.prediction == probabilities.argmax(axis=1) * (3 if multinomial else 1)
    ).all()


def test_rbf_svm_outperforms_linear_svm_on_radial_boundary(points):
    linear, rbf = (
        fit_and_score(points, svm, "ring") for svm in (c.LinearSvm(), c.RbfSvm())
    )
    assert (linear.prediction == linear.ring).mean() < 0.7
    assert (rbf.prediction == rbf.ring).mean() > 0.93


@pytest.mark.parametrize(
    ("classifier", "verdict"),
    [
        (c.Logistic(), (None, 1)),
        (c.MultinomialLogistic(), (None, None)),
        (c.RandomForest(), (1, 1)),
    ],
)
def test_single_class_training_yields_constant_prediction(
    points, tmp_path, classifier, verdict
):
    train(
        points.where("side = 1"), make_feature_pipeline(), classifier, ["id"], "side"
    ).save(str(tmp_path / "m"))
    result = PipelineModel.load(str(tmp_path / "m")).transform(points)
    assert_rows(result.select("score", "prediction").distinct(), [verdict])


def test_forest_is_unchanged_by_repartitioning_and_reloading(points, tmp_path):
    forest = c.RandomForest(trees=55, depth=3)
    model = train(points, make_feature_pipeline(), forest, ["id"], "ring")
    train(points.repartition(5), make_feature_pipeline(), forest, ["id"], "ring").save(
        str(tmp_path / "m")
    )
    result = PipelineModel.load(str(tmp_path / "m")).transform(points)
    expected = model.transform(points).select("id", "score").collect()
    assert_rows(result.select("id", "score"), expected)


def test_models_work_in_a_session_that_uses_observations(points):
    points.observe(Observation(), F.count("*")).collect()
    assert (
        fit_and_score(points.repartition(2), c.Logistic(), "side").score.notna().all()
    )


def make_noisy_rows(spark, num_rows):
    features = [
        f"pmod(xxhash64('{name}', id), 1000) / 1000 AS {name}" for name in "xyz"
    ]
    return spark.range(num_rows).selectExpr(
        "id", *features, "int(pmod(hash(id), 4) = 0) AS class"
    )


def test_deep_tree_matches_mllib_on_multiple_partitions(spark):
    pipeline = Pipeline(stages=[build_assembler(["x", "y", "z"])])
    training = prepare(
        make_noisy_rows(spark, 20_000), pipeline, ["id"], "class"
    ).training
    assert training.frame.rdd.getNumPartitions() > 1
    model, _ = c.DecisionTree().fit(training)
    mllib_model = DecisionTreeClassifier(maxDepth=30, seed=42).fit(training.frame)
    assert (
        model.toDebugString.splitlines()[1:]
        == mllib_model.toDebugString.splitlines()[1:]
    )


def test_training_row_and_class_limits_are_configurable(spark):
    df = make_noisy_rows(spark, 2000)
    with configured(spark, {MAX_TRAINING_ROWS: "100"}):
        training = prepare(df, make_feature_pipeline(), ["id"], "class").training
    assert training.rows == training.frame.count() == 100
    assert (
        abs(
            training.frame.where("label = 1").count()
            - df.where("class = 1").count() / 20
        )
        < 1
    )
    with configured(spark, {MAX_CLASSES: "1"}), pytest.raises(
        ValueError, match=MAX_CLASSES
    ):
        prepare(df, make_feature_pipeline(), ["id"], "class")


def test_wide_rows_get_more_training_tasks():
    assert training_tasks(10, 17) == 2
    assert 10**7 * 512 * 8 / training_tasks(10**7, 512) <= 32 * 2**20


def test_nested_pools_share_fit_concurrency_limit(spark, points):
    active_fits, concurrency_samples = [], []

    def fake_fit(_):
        active_fits.append(1)
        time.sleep(0.05)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()

    def run_nested_fits(_):
        estimator = SimpleNamespace(fit=fake_fit)
        training = SimpleNamespace(frame=points)
        map_concurrently(spark, lambda _: c._fit(estimator, training), range(3))

    with configured(spark, {CONCURRENT_JOBS: "3"}):
        map_concurrently(spark, run_nested_fits, range(3))
    assert len(concurrency_samples) == 9 and max(concurrency_samples) <= 3


@pytest.fixture(scope="module")
def noise(points):
    model = train(points, make_feature_pipeline(), c.Logistic(), ["id"], "side")
    return NoiseRobustnessEvaluator(
        model, points.dropna(), ["x", "y"], ["id"], "side", std=2.0, seed=1
    )


def test_robustness_report_summarizes_noisy_trials(noise):
    baseline, *trials = sorted(noise.report(trials=20).collect())
    accuracies = [trial.accuracy for trial in trials]
    std_error = pstdev(accuracies) / 20**0.5
    num_correct = noise.model.transform(noise.rows).where("prediction = side").count()
    assert baseline.accuracy == num_correct / 400
    assert baseline.accuracy > max(accuracies) and len(set(accuracies)) > 5
    summary = (
        baseline.mean_accuracy,
        baseline.std_error,
        baseline.ci_high - baseline.ci_low,
    )
    assert summary == pytest.approx(
        (fmean(accuracies), std_error, 2 * 1.959964 * std_error)
    )


def test_trials_stop_at_target_ci_width_or_max_trials(noise):
    all_trials = sorted(noise.until_confident(width=0, max_trials=12).collect())
    assert [(row.trial, row.converged) for row in all_trials] == [
        (n, False) for n in range(1, 13)
    ]
    narrowest = min(all_trials[1:], key=lambda row: row.ci_width)
    *earlier_trials, last_trial = sorted(
        noise.until_confident(narrowest.ci_width, max_trials=12).collect()
    )
    assert earlier_trials == all_trials[: narrowest.trial - 1]
    assert (last_trial.trial, last_trial.converged) == (narrowest.trial, True)


def test_multinomial_fit_with_pca_matches_reference_solution(spark, points):
    features = ["x", "y", "twice", "flat", "near"]
    df = points.dropna().selectExpr(
        "*", "2 * x AS twice", "1D AS flat", "x + x * y / 9 AS near"
    )
    pipeline = Pipeline(stages=[build_assembler(features)])
    with configured(spark, {ROWS_PER_TASK: "100"}):
        model = train(df, pipeline, c.MultinomialLogistic(), ["id"], "grade")
    assert [stage.getK() for stage in model.stages if isinstance(stage, PCAModel)] == [
        3
    ]
    result = model.transform(df).drop(FEATURES).toPandas()
    assert list(result) == [*df.columns, "score", "prediction"]
    grades = result.grade.to_numpy()
    probabilities = reference_logistic_probabilities(
        result[features].to_numpy(), grades, grades >= 0, True
    )
    assert result.score.to_numpy() == pytest.approx(probabilities.max(axis=1), abs=1e-6)


def test_svm_coalesces_training_partitions(spark, points, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    training = prepare(points, make_feature_pipeline(), ["id"], "side").training
    monkeypatch.setattr(c, "_fit", lambda _, training_set: training_set.frame)
    train_df, _ = c.LinearSvm().fit(
        replace(training, frame=training.frame.repartition(9 * cores))
    )
    assert (
        train_df.rdd.getNumPartitions() == 2 * cores
        and train_df.count() == training.rows
    )
