from __future__ import annotations

import numpy as np
import pytest

from tablewright.operators import cleaning
from tablewright.operators.cleaning import FillRule
from tests.support import INF, NAN, assert_rows, get_executed_plan


def impute_values(table, values, *rules, kind="DOUBLE"):
    df = table(list(enumerate(values)), f"id INT, v {kind}")
    return [row.v for row in sorted(cleaning.impute(df, rules).collect())]


@pytest.mark.parametrize(
    ("statistic", "fill"),
    [("mean", 4.0), ("median", 2.5), ("lower_median", 2.0), ("mode", 1.0)],
)
def test_imputes_missing_values_from_observed_values(table, statistic, fill):
    observed = [10.0, 3.0, 2.0, 1.0]
    imputed = impute_values(
        table, [*observed, None, None, NAN, INF], FillRule("v", statistic)
    )
    assert imputed == [*observed, *[fill] * 4]


def test_imputed_mean_is_not_truncated_in_integer_column(table):
    assert impute_values(table, [0, 1, None], FillRule("v", "mean"), kind="INT") == [
        0.0,
        1.0,
        0.5,
    ]


@pytest.mark.parametrize("statistic", ["mean", "median"])
def test_all_missing_column_falls_back_to_default(table, statistic):
    assert impute_values(table, [None, NAN], FillRule("v", statistic)) == [None, None]
    assert impute_values(table, [None], FillRule("v", statistic, default=0.0)) == [0.0]


def test_replaces_invalid_values_and_preserves_nulls(table):
    rule = FillRule("v", "median", where="{} < 0", among="{} > 0")
    assert impute_values(table, [-5.0, 0.0, 40.0, 50.0, None], rule) == [
        45.0,
        0.0,
        40.0,
        50.0,
        None,
    ]


def test_flag_mode_excludes_null_and_invalid_values(table):
    flags = [None, None, None, 2.0, 2.0, 2.0, 1.0, 1.0, 0.0]
    assert impute_values(table, flags, *cleaning.flag_repair_rules(["v"], "mode")) == [
        1.0
    ] * 8 + [0.0]


def test_imputation_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        cleaning.impute(spark.range(9), [FillRule("id", "median")])
    )


def test_casting_and_trimming(table):
    df = table(
        [(" 63.5 ", NAN, "\t a "), ("n/a", 2.9, None)], "age STRING, x FLOAT, t STRING"
    )
    assert_rows(cleaning.to_numeric(df, ["age"]).select("age"), [(63.5,), (None,)])
    assert_rows(cleaning.cast_columns(df, {"x": "int"}).select("x"), [(None,), (2,)])
    assert cleaning.null_non_finite(df).dtypes == df.dtypes
    assert_rows(cleaning.trim_text(df).select("t"), [("a",), (None,)])
    assert_rows(
        cleaning.trim_text(df, spaces_only=True).select("t"), [("\t a",), (None,)]
    )
    assert_rows(cleaning.drop_missing(df), [])
    assert_rows(cleaning.drop_missing(df, ["age", "x"]).select("age"), [("n/a",)])


def test_outliers_are_removed_sequentially_by_column(table):
    rows = np.random.default_rng(5).standard_t(2, size=(200, 3))
    inliers = rows
    for index in range(3):
        values = inliers[:, index]
        inliers = inliers[abs(values - values.mean()) / values.std(ddof=1) < 1.5]
    single_pass_mask = (
        abs(rows - rows.mean(axis=0)) / rows.std(axis=0, ddof=1) < 1.5
    ).all(axis=1)
    assert len(inliers) != single_pass_mask.sum()
    df = table(rows.tolist(), "a DOUBLE, b DOUBLE, c DOUBLE")
    assert_rows(cleaning.remove_outliers(df, max_z=1.5), inliers.tolist())


def test_constant_column_has_no_outliers(table):
    rows = [(0.1, None)] * 7
    assert_rows(cleaning.remove_outliers(table(rows, "a DOUBLE, b DOUBLE")), rows)
