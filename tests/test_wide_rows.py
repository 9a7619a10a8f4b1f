"""Tests that wide-row jobs limit codegen method size in an externally created SparkSession."""

from __future__ import annotations

import pytest

from tablewright.ml.classifiers import ConstantPredictor
from tablewright.ml.robustness import NoiseRobustnessEvaluator
from tablewright.plans.wine import contest, queries
from tablewright.runtime import configured

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def limit_at(spark, monkeypatch):
    """Return a helper that interrupts a job at a given call and captures hugeMethodLimit.

    The limit keeps generated code JIT-compilable. The helper also asserts that the original
    value is restored when the job exits.
    """

    def raise_with_limit(*_):
        raise InterruptedError(spark.conf.get(METHOD_LIMIT))

    def capture_limit(target, attr_name, job):
        monkeypatch.setattr(target, attr_name, raise_with_limit)
        with configured(spark, {METHOD_LIMIT: "65535"}):
            with pytest.raises(InterruptedError) as exc_info:
                job()
            assert spark.conf.get(METHOD_LIMIT) == "65535"
        return int(str(exc_info.value))

    return capture_limit


def test_noise_evaluation_lowers_huge_method_limit(table, limit_at):
    df = table([(1, 0.5, 1)], "id INT, x DOUBLE, label INT")
    evaluator = NoiseRobustnessEvaluator(
        ConstantPredictor(prediction=1), df, ["x"], ["id"], "label", std=1.0, seed=1
    )
    assert limit_at(type(df), "collect", lambda: evaluator.run(0, 2)) == 8000


def test_training_for_wine_noise_evaluation_lowers_huge_method_limit(table, limit_at):
    schema = "sample_id BIGINT, alcohol DOUBLE, style STRING, quality INT"
    samples_df = table([(n, 9.0 + n, "red", 5) for n in range(5)], schema)
    assert (
        limit_at(
            contest, "train", lambda: queries._build_product_noise_test(samples_df)
        )
        == 8000
    )
