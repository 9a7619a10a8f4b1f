"""Test model queries on the sample tables using brute-force references and holdout accuracy."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tablewright.ml import classifiers
from tablewright.plans.passengers.jobs import tune_forest
from tablewright.plans.passengers.queries import passenger_saved_model_scoring
from tablewright.plans.wine import queries as wine
from tablewright.sources.files import read_csv, read_table
from tests.support import (
    NAN,
    reference_logistic_probabilities,
    impute_and_standardize,
    read_pandas_table,
    pairwise_auc,
)


def join_input_columns(result_df, folder, table_name):
    """Join the result to its input table in pandas, with the result columns first."""
    result_pdf = result_df.toPandas()
    input_pdf = read_pandas_table(folder, table_name)
    return result_pdf.merge(
        input_pdf, on=input_pdf.columns[0], suffixes=("", "_input"), validate="1:1"
    )


def join_exams(result_df, folder):
    exams = join_input_columns(result_df, folder, "heart_exams")
    is_numeric = exams.age.str.fullmatch(r" *[+-]?\d+(\.\d+)? *", na=False)
    return exams.assign(age=exams.age.where(is_numeric, NAN).astype(float))


def held_out(predictions, label_col="target", score_col="probability"):
    test_pdf = predictions[predictions.split == "test"]
    return (test_pdf.prediction == test_pdf[label_col]).mean(), pairwise_auc(
        test_pdf[label_col], test_pdf[score_col]
    )


def solve_svm_dual(kernel, labels, epochs=60):
    """Solve the SVM dual (C = 1) by coordinate ascent; a kernel offset models the intercept."""
    gram = kernel + 1
    alphas = np.zeros(len(labels))
    margins = np.zeros(len(labels))
    for i in np.random.default_rng(0).integers(len(labels), size=epochs * len(labels)):
        unclipped_alpha = alphas[i] + (1 - labels[i] * margins[i]) / gram[i, i]
        step = min(max(unclipped_alpha, 0), 1) - alphas[i]
        if step:
            alphas[i] += step
            margins += step * labels[i] * gram[i]
    return alphas * labels


def test_passenger_saved_model_scoring(spark, small):
    passengers = join_input_columns(
        passenger_saved_model_scoring(spark, small), small, "passengers"
    )
    train_mask = passengers.survived.isin([0, 1])
    numeric_features = impute_and_standardize(
        passengers[["pclass", "age", "sibsp", "parch", "fare"]], train_mask
    )
    one_hot_features = pd.get_dummies(
        passengers[["sex", "embarked"]].fillna("missing"), dtype=float
    )
    features = np.hstack([numeric_features, one_hot_features])
    expected = reference_logistic_probabilities(
        features, passengers.survived.to_numpy(), train_mask.to_numpy()
    )
    assert passengers.probability.to_numpy() == pytest.approx(expected[:, 1], abs=1e-6)


def test_wine_multiclass_logistic(spark, small):
    samples = join_input_columns(
        wine.wine_multiclass_logistic(spark, small), small, "wine_samples"
    )
    train_mask = samples.quality.notna()
    features = samples.loc[:, "fixed_acidity":"alcohol"]
    train_min = features[train_mask].min()
    train_max = features[train_mask].max()
    scaled = ((features - train_min) / (train_max - train_min)).to_numpy()
    expected = reference_logistic_probabilities(
        scaled, samples.quality.to_numpy(), train_mask.to_numpy(), multinomial=True
    )
    assert samples.probability.to_numpy() == pytest.approx(
        expected.max(axis=1), abs=1e-6
    )
    assert (
        samples.prediction
        == np.unique(samples.quality[train_mask])[expected.argmax(axis=1)]
    ).all()


@pytest.fixture(
    params=["a tenth of the trees", pytest.param("all trees", marks=pytest.mark.slow)]
)
def any_effort(request, monkeypatch):
    """Run a grid search with a tenth of the trees, and with full ensembles (takes minutes)."""
    original_fit = classifiers._fit

    def fit_fewer_trees(estimator, train_df):
        if isinstance(estimator, RandomForestClassifier):
            estimator.setNumTrees(estimator.getNumTrees() // 10)
        if isinstance(estimator, GBTClassifier):
            estimator.setMaxIter(estimator.getMaxIter() // 10)
        return original_fit(estimator, train_df)

    if request.param != "all trees":
        monkeypatch.setattr(classifiers, "_fit", fit_fewer_trees)


def check_search_report(report_df, metric, param_grids):
    """Validate a grid search report's settings and best models; return each family's best score."""
    expected_settings = [
        (family, "/".join(values))
        for family, grid in param_grids.items()
        for values in product(*(axis.split() for axis in grid))
    ]
    report_pdf = report_df.toPandas().set_index(["family", "setting"])
    assert (
        sorted(report_pdf.index) == sorted(expected_settings)
        and report_pdf.train_rows.nunique() == 1
    )
    by_family = report_pdf.loc[expected_settings, metric].groupby("family")
    assert set(report_pdf.index[report_pdf.is_best]) == set(by_family.idxmax())
    return by_family.max(), report_pdf.train_rows.iloc[0]


def test_passenger_forest_reports_holdout_auc(spark, small, tmp_path):
    passengers = tune_forest(
        read_table(spark, small, "passengers"), str(tmp_path)
    ).toPandas()
    test_pdf = passengers[passengers.split == "test"]
    [auc] = set(passengers.test_auc)
    assert (
        auc == pytest.approx(pairwise_auc(test_pdf.survived, test_pdf.probability))
        and auc >= 0.72
    )
    assert abs(len(test_pdf) - 0.2 * len(passengers)) < 5 * math.sqrt(
        0.16 * len(passengers)
    )


def test_wine_noise_is_normal_and_independent(spark, small):
    noisy = wine.wine_perturb(spark, small).toPandas().set_index("sample_id")
    original = read_pandas_table(small, "wine_samples").set_index("sample_id")
    noise = noisy.loc[:, :"alcohol"] - original.loc[:, :"alcohol"]
    sqrt_n = np.sqrt(noise.count())
    assert (noise.count() == original.loc[:, :"alcohol"].count()).all()
    assert (noise.mean().abs() < 6 / sqrt_n).all() and (
        (noise.std() - 1.2).abs() < 4.5 / sqrt_n
    ).all()
    assert (
        ((noise.abs() < 1.2).sum() / noise.count() - 0.6827).abs() < 2.5 / sqrt_n
    ).all()
    assert abs(noise.corr().to_numpy() - np.eye(11)).max() < 5 / sqrt_n.max()


def test_wine_accuracy_is_higher_without_noise(spark, small):
    baseline, *noisy_trials = sorted(
        wine.wine_robustness_report(spark, small).collect()
    )
    assert (
        len(noisy_trials) == 50
        and baseline.accuracy >= 0.48
        and baseline.accuracy > baseline.mean_accuracy
    )


def test_wine_trials_stop_when_confidence_interval_reaches_target_width(spark, small):
    trials = (
        wine.wine_robustness_until_confident(spark, small)
        .toPandas()
        .sort_values("trial")
    )
    assert trials.trial.tolist() == list(range(1, len(trials) + 1))
    expanding_accuracy = trials.accuracy.expanding()
    ci_widths = 2 * 1.959964 * expanding_accuracy.std(ddof=0) / np.sqrt(trials.trial)
    assert trials.mean_accuracy.tolist() == pytest.approx(
        expanding_accuracy.mean().tolist()
    )
    assert trials.ci_width.tolist() == pytest.approx(ci_widths.tolist())
    *earlier, last = converged = ((ci_widths <= 0.01) & (trials.trial >= 2)).tolist()
    assert (
        trials.converged.tolist() == converged
        and not any(earlier)
        and (last or len(trials) == 50)
    )


def test_wine_split_is_exact_and_scales_only_training_rows(spark, small):
    samples = join_input_columns(
        wine.wine_split_normalize(spark, small), small, "wine_samples"
    )
    test_mask = (samples.sort_values("sample_id").split == "test").to_numpy()
    assert test_mask.sum() == math.ceil(len(samples) / 5)
    for chunk in np.array_split(test_mask, 4):
        assert abs(chunk.sum() - len(chunk) / 5) <= 2 * math.sqrt(len(chunk)) + 1
    train_pdf = samples[samples.split == "train"]
    test_pdf = samples[samples.split == "test"]
    for name in samples.loc[:, "fixed_acidity":"alcohol"]:
        raw = train_pdf[f"{name}_input"]
        scaled = (raw - raw.min()) / (raw.max() - raw.min())
        assert train_pdf[name].tolist() == pytest.approx(scaled.tolist())
        assert test_pdf[name].equals(test_pdf[f"{name}_input"])
