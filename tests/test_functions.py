from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import draws, numbers, sql, text
from tablewright.functions.columns import (
    column,
    numeric_columns,
    text_columns,
    with_expressions,
)
from tablewright.functions.normal import normal_density, normal_cdf, normal_quantile
from tests.support import INF, NAN, assert_rows


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(function, cases, data_type="STRING"):
        input_df = table([(value,) for value in cases], f"value {data_type}")
        assert_rows(input_df.select("value", function(F.col("value"))), cases.items())

    return assert_cases


def test_parse_decimal_accepts_only_plain_decimals(check):
    valid_cases = {"63": 63.0, " -1.5 ": -1.5, "+7.": 7.0, ".25": 0.25}
    invalid_inputs = [
        "",
        "63d",
        "1e3",
        "NaN",
        "- 9",
        "1.2.3",
        "\t5",
        "5\n",
        "9" * 400,
        "٣",
        None,
    ]
    check(numbers.parse_decimal, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_integer_accepts_only_32_bit_integers(check):
    cases = {
        " 2014 ": 2014,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2014.0": None,
    }
    check(numbers.parse_integer, cases)


def test_round_half_even_matches_numpy(check):
    values = [0.125, 0.135, 1.015, 2.675, -0.125, 29394.005, 1e300]
    check(
        lambda v: numbers.round_half_even(v, 2),
        {v: np.round(v, 2) for v in values},
        "DOUBLE",
    )


def test_truncate_rounds_toward_zero_without_overflow(check):
    check(numbers.truncate, {1.9: 1.0, -1.9: -1.0, 1e30: 1e30, None: None}, "DOUBLE")


def test_range_functions_enforce_bounds_and_preserve_nulls(check):
    check(
        lambda v: numbers.clamp(v, 0, 4),
        {-1.0: 0.0, 4.0: 4.0, 9.0: 4.0, None: None},
        "DOUBLE",
    )
    check(
        lambda v: numbers.null_outside(v, 100),
        {99.0: None, 100.0: 100.0, None: None},
        "DOUBLE",
    )
    check(numbers.finite, {NAN: None, INF: None, -INF: None, 1.0: 1.0}, "DOUBLE")


def test_strip_trims_unicode_whitespace(check):
    check(text.strip, {"\t\xa0 a  b \n": "a  b", " ": "", None: None})


def test_normalize_text_collapses_whitespace_before_replacing_tags(check):
    check(
        text.normalize_text,
        {" 1\xa0\n2 <est> x ": "1 2   x", "<0.5": "<0.5", "<a>b<c>": " b "},
    )


def test_lines_splits_on_any_line_ending(check):
    check(
        text.lines,
        {"": [], "\n": [""], "a\r\nb\rc\n": ["a", "b", "c"], "a\n\n": ["a", ""]},
    )


def test_normal_quantile_is_accurate_in_extreme_tails(check):
    probabilities = [
        1e-300,
        1e-15,
        1e-9,
        0.01,
        0.075,
        0.3,
        0.5,
        0.925,
        0.999,
        1 - 1e-13,
    ]
    quantiles = {p: NormalDist().inv_cdf(p) for p in probabilities}
    check(lambda _: normal_quantile("value"), quantiles, "DOUBLE")


def test_normal_density_underflows_to_zero(check):
    cases = {2.5: NormalDist(1, 2).pdf(2.5), 76.0: 0.0}
    check(lambda x: normal_density(x, F.lit(1.0), F.lit(2.0)), cases, "DOUBLE")


def test_random_draws_match_distributions_and_are_independent(spark):
    expressions = [
        draws.uniform(["id"], 1, "a"),
        *(draws.normal(["id"], 1, p) for p in "ab"),
    ]
    uniform, normal_a, normal_b = np.array(
        spark.range(20_000).selectExpr(*expressions).collect()
    ).T
    assert 0 <= uniform.min() and uniform.max() < 1
    assert uniform.mean() == pytest.approx(0.5, abs=0.01)
    assert (normal_a.mean(), normal_a.std()) == pytest.approx((0, 1), abs=0.03)
    assert np.mean(abs(normal_a) < 1) == pytest.approx(0.6827, abs=0.015)
    assert np.corrcoef(normal_a, normal_b)[0, 1] == pytest.approx(0, abs=0.03)


def test_escapes_special_characters_in_column_names_and_literals(table):
    df = table([(1, "x")], "`ekgday(day` INT, `a.b``c` STRING")
    assert (numeric_columns(df), text_columns(df)) == (["ekgday(day"], ["a.b`c"])
    result_df = with_expressions(df, {"a.b`c": sql.text("it's \\n ${x}")})
    assert_rows(
        result_df.select(column("a.b`c"), column("ekgday(day")), [("it's \\n ${x}", 1)]
    )


def test_normal_cdf_is_accurate_within_rounding_error(table):
    scores_df = table([(z,) for z in [-1e9, *np.arange(-9, 9, 0.25), 1e9]], "z DOUBLE")
    for z, probability in scores_df.select("z", normal_cdf("z")).collect():
        assert probability == pytest.approx(NormalDist().cdf(z), abs=1e-14, rel=0)
