"""Tests for boosted trees trained with shared data passes, using synthetic data."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tablewright.ml import classifiers as c
from tablewright.ml.stages import build_assembler
from tablewright.ml.training import prepare
from tablewright.runtime import configured, get_shared_folder

CUSTOM_BOOSTING_SETTINGS = {"spark.tablewright.mllibBoostingRows": "0"}
VALUE_COUNTS = {"x": 30, "y": 25, "z": 32, "flag": 2, "flat": 1}


def make_points(spark, num_rows):
    """Generate grid points with a quarter-circle class boundary and 20% label noise."""
    features = [
        f"pmod(xxhash64('{name}', id), {n}) AS {name}"
        for name, n in VALUE_COUNTS.items()
    ]
    label = (
        "int((x * x + y * y < 400 + 150 * flag) != (pmod(hash(id), 5) = 0)) AS class"
    )
    return (
        spark.range(num_rows, numPartitions=2)
        .selectExpr("id", *features)
        .selectExpr("*", label)
    )


def make_feature_pipeline():
    return Pipeline(stages=[build_assembler(list(VALUE_COUNTS))])


@pytest.fixture(scope="module")
def rows(spark):
    return make_points(spark, 4000)


@pytest.fixture(scope="module")
def prepared(rows):
    return prepare(rows, make_feature_pipeline(), ["id"], "class")


def collect_predictions(model, rows):
    return np.array(
        sorted(model.transform(rows).select("id", "score", "prediction").collect())
    )


@pytest.mark.parametrize(
    "classifier", [c.BoostedTrees(6, 4, 0.3), c.BoostedTrees(2, 7, 0.1)]
)
def test_custom_boosting_matches_mllib(spark, rows, prepared, classifier):
    mllib_predictions = collect_predictions(prepared.train(classifier), rows)
    with configured(spark, CUSTOM_BOOSTING_SETTINGS):
        model = prepared.train(classifier)
    assert isinstance(model.stages[-1], c.BoostedModel)
    assert collect_predictions(model, rows) == pytest.approx(
        mllib_predictions, abs=1e-9
    )


def test_batched_boosting_scores_match_individual_fits(spark, rows, prepared):
    param_grid = [(2, 3, 0.1), (2, 1, 0.5), (4, 3, 0.1), (3, 2, 0.01), (2, 1, 0.5)]
    candidates = [c.BoostedTrees(*params) for params in param_grid]
    features_df = prepared.preparation.transform(rows)
    with configured(spark, CUSTOM_BOOSTING_SETTINGS):
        batched_df = c.BoostedTrees.score_together(
            candidates, prepared.training, features_df
        )
        individual_scores = [
            collect_predictions(prepared.train(candidate), rows)[:, 1]
            for candidate in candidates
        ]
    assert [tuple(row.scores) for row in batched_df.orderBy("id").collect()] == list(
        zip(*individual_scores)
    )


def test_custom_boosting_matches_mllib_on_constant_feature(spark, rows):
    constant_data = prepare(
        rows, Pipeline(stages=[build_assembler(["flat"])]), ["id"], "class"
    )
    mllib_predictions = collect_predictions(
        constant_data.train(c.BoostedTrees(3)), rows
    )
    with configured(spark, CUSTOM_BOOSTING_SETTINGS):
        model = constant_data.train(c.BoostedTrees(3))
    assert collect_predictions(model, rows) == pytest.approx(
        mllib_predictions, abs=1e-9
    )
    assert not len(collect_predictions(model, rows.filter("x < 0")))
