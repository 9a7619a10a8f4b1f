from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators import profiling
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.inference import with_inferred_types
from tablewright.plans.flights import queries as flights
from tablewright.sources.files import inline_table
from tests.support import INF, NAN, assert_rows, read_pandas_table, get_executed_plan

CELLS = st.one_of(
    st.sampled_from([None, NAN, INF, -0.0, 0.1, 2.0]), st.integers(-9, 9).map(float)
)


def compute_expected_statistics(column_name, raw_values):
    values = np.sort([v for v in raw_values if v is not None and np.isfinite(v)])
    n = len(values)
    if not n:
        return (column_name, 0, len(raw_values), *[None] * 11)
    mode, mode_count = Counter(values).most_common(1)[0]
    stddevs = values.std(ddof=1) if n > 1 else None, values.std()
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    lower_median = values[(n - 1) // 2]
    return (
        column_name,
        n,
        len(raw_values) - n,
        values.mean(),
        *stddevs,
        *quartiles,
        lower_median,
        mode,
        mode_count,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=30))
def test_column_statistics_match_numpy(spark, rows):
    df = inline_table(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE")
    expected = [
        compute_expected_statistics(name, [row[i] for row in rows])
        for i, name in enumerate("abc")
    ]
    assert_rows(profiling.column_statistics(df, "abc"), expected)


def test_column_statistics_handle_skewed_group_with_large_mean(table, any_scale):
    rng = np.random.default_rng(3)
    groups = {
        "hot": list(1e6 + rng.normal(size=300)),
        None: [4.0, None],
        "empty": [None],
    }
    df = table(
        [(g, v) for g, values in groups.items() for v in values], "g STRING, v DOUBLE"
    )
    expected = [
        (group, *compute_expected_statistics("v", values))
        for group, values in groups.items()
    ]
    assert_rows(profiling.column_statistics(df, ["v"], by=["g"]), expected)


def test_column_statistics_apply_frequency_weights(table):
    weighted_df = table([(1.0, 3), (5.0, 1), (None, 2)], "v DOUBLE, w BIGINT")
    expected = compute_expected_statistics("v", [1.0, 1.0, 1.0, 5.0, None, None])
    assert_rows(profiling.column_statistics(weighted_df, ["v"], weight="w"), [expected])


def test_only_null_and_nan_count_as_missing(table):
    df = table(
        [(NAN, "NaN", 1), (INF, "", 2), (None, None, 3)], "x FLOAT, t STRING, i INT"
    )
    assert_rows(
        profiling.missing_profile(df), [("x", 2, 3, 3), ("t", 1, 3, 3), ("i", 0, 3, 3)]
    )
    assert_rows(profiling.table_shape(df.limit(0)), [(0, 3)])


def test_categories_are_compared_exactly(table):
    df = table(
        [(v, None) for v in ["b", "b", "a", "a", "A", "", None]],
        "t STRING, none STRING",
    )
    assert_rows(profiling.distinct_counts(df), [("t", 4), ("none", 0)])
    assert_rows(profiling.distinct_counts(df.limit(0)), [("t", 0), ("none", 0)])
    top_values_df = profiling.top_values(df, k=3)
    assert "Partial" in get_executed_plan(top_values_df).split("WindowGroupLimit")[2]
    assert_rows(top_values_df, [("t", 1, "a", 2), ("t", 2, "b", 2), ("t", 3, "", 1)])


def test_class_proportions_exclude_null_labels(table):
    df = table([(1,), (1,), (1,), (0,), (None,)], "label INT")
    assert_rows(
        profiling.class_balance(df, "label"),
        [(1, 3, 0.75), (0, 1, 0.25), (None, 1, None)],
    )


def test_group_average_ignores_non_finite_values(table):
    df = table([("a", 0.0), ("a", 3.0), ("a", NAN), (None, INF)], "g STRING, v DOUBLE")
    assert_rows(
        profiling.group_average(df, "v", ["g"]), [("a", 3, 2, 1.5), (None, 1, 0, None)]
    )


def test_correlation_matrix_matches_pandas(table):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.normal(size=60), "constant": 0.1, "empty": NAN})
    pdf["far"] = 1e6 + pdf.a + rng.normal(size=60)
    pdf["flag"] = (pdf.a > 0).astype(float)
    pdf["if_flagged"] = pdf.far.where(pdf.flag == 1)
    rows = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    df = table(rows, ", ".join(f"{name} DOUBLE" for name in pdf))
    non_null = pdf.notna().astype(int)
    counts = non_null.T @ non_null
    coefficients = pdf.corr().replace(NAN, None)
    expected = [(a, b, counts[a][b], coefficients[a][b]) for a in pdf for b in pdf]
    assert_rows(correlation_matrix(df), expected)


def test_approximate_quartiles_are_within_rank_error_bound(spark, small):
    by_airline = read_pandas_table(small, "flights").groupby("reporting_airline")
    rows = flights.flight_quantiles_approx(spark, small).collect()
    assert len(rows) == by_airline.ngroups * 6
    for airline, measure, pct, n, value in rows:
        values = by_airline.get_group(airline)[measure].dropna()
        rank_tolerance = 0.001 * n + 1
        assert n == len(values) and (values == value).any()
        first_rank = (values < value).sum() + 1
        last_rank = (values <= value).sum()
        assert (
            first_rank - rank_tolerance <= n * pct / 100 <= last_rank + rank_tolerance
        )


def test_approximate_distinct_counts_match_exact_counts(spark, small):
    exact_counts = (
        read_pandas_table(small, "flights")
        .groupby("origin")[["tail_number", "dest"]]
        .nunique()
    )
    assert_rows(
        flights.flight_distinct_approx(spark, small).drop("n_flights"),
        exact_counts.itertuples(),
    )


def test_saturated_sketch_is_invariant_to_duplicates_and_partitioning(spark):
    def estimate_distinct(copies, num_partitions):
        df = spark.range(100_000 * copies, numPartitions=num_partitions).selectExpr(
            "id % 100000 AS v"
        )
        return df.agg(profiling.approximate_distinct("v")).first()[0]

    assert (
        estimate_distinct(1, 1)
        == estimate_distinct(3, 7)
        == pytest.approx(100_000, rel=0.05)
    )


def test_type_inference_parses_null_tokens_and_widens_types(table):
    rows = [("1", "1", "63d", "NA", "1"), ("NA", "2e3", "5", "", str(2**63))]
    typed_df = with_inferred_types(
        table(rows, "a STRING, b STRING, c STRING, d STRING, e STRING")
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "double",
        "string",
        "string",
        "double",
    ]
    assert_rows(
        typed_df, [(1, 1.0, "63d", None, 1.0), (None, 2000.0, "5", None, 2.0**63)]
    )
