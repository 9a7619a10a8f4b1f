"""Tests for random forests trained and stored on the executors, using synthetic data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tablewright.ml import classifiers as c
from tablewright.ml.stages import build_assembler
from tablewright.ml.training import prepare
from tablewright.runtime import MLLIB_FOREST_ROWS, ROWS_PER_TASK, configured

CUSTOM_FOREST_SETTINGS = {MLLIB_FOREST_ROWS: "0", ROWS_PER_TASK: "1200"}


@pytest.fixture(scope="module")
def rows(spark):
    """Generate points with a quarter-circle class boundary and 10% label noise."""
    features = [
        f"pmod(xxhash64('{name}', id), 1000) / 1000 AS {name}" for name in "xyz"
    ]
    label = "int((x * x + y * y < 0.6) != (pmod(hash(id), 10) = 0)) AS class"
    return (
        spark.range(3000, numPartitions=2)
        .selectExpr("id", *features)
        .selectExpr("*", label)
    )


@pytest.fixture(scope="module")
def prepared(rows):
    return prepare(
        rows.filter("id < 2000"),
        Pipeline(stages=[build_assembler("xyz")]),
        ["id"],
        "class",
    )


def scores(model, rows):
    return [
        score
        for _, score in sorted(model.transform(rows).select("id", "score").collect())
    ]


def test_custom_forest_approximates_mllib(spark, rows, prepared):
    forest = c.RandomForest(trees=50, depth=4)
    holdout_df = rows.filter("id >= 2000")
    mllib_scores = np.array(scores(prepared.train(forest), holdout_df))
    with configured(spark, CUSTOM_FOREST_SETTINGS):
        custom_scores = np.array(scores(prepared.train(forest), holdout_df))
    assert 0 < abs(custom_scores - mllib_scores).mean() < 0.04


def test_batched_forest_scores_match_individual_fits(spark, rows, prepared):
    candidates = [c.RandomForest(3, 30), c.RandomForest(5, 2), c.RandomForest(2, 11)]
    features_df = prepared.preparation.transform(rows)
    with configured(spark, CUSTOM_FOREST_SETTINGS):
        batched_df = c.RandomForest.score_together(
            candidates, prepared.training, features_df
        )
        individual_scores = [
            scores(prepared.train(candidate), rows) for candidate in candidates
        ]
    assert len({candidate.kin for candidate in candidates}) == 1
    assert [tuple(row.scores) for row in batched_df.orderBy("id").collect()] == list(
        zip(*individual_scores)
    )
