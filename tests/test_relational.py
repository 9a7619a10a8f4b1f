from __future__ import annotations

import pytest

from tablewright.operators import relational
from tests.support import assert_rows, get_executed_plan

ROWS = [("a", 2, None), ("a", 1, "x"), (None, 3, "y"), (None, 4, "z"), ("A", 5, "x")]
SCHEMA = "key STRING, place INT, note STRING"


def test_deduplicate_by_key_keeps_whole_rows_and_groups_null_keys(table):
    df = table(ROWS, SCHEMA)
    assert_rows(
        relational.deduplicate_by_key(df, ["key"], ["place"]),
        [ROWS[1], ROWS[2], ROWS[4]],
    )
    assert_rows(
        relational.deduplicate_by_key(df, ["key"], ["place"], "last"),
        [ROWS[0], *ROWS[3:]],
    )
    assert "partial_min_by" in get_executed_plan(
        relational.deduplicate_by_key(df, ["key"], ["place"])
    )


def test_except_rows_matches_subtract(table):
    df = table(ROWS * 3, SCHEMA)
    excluded_df = table([ROWS[0], ROWS[2], ("b", 9, "")] * 2, SCHEMA)
    assert_rows(
        relational.except_rows(df, excluded_df), df.subtract(excluded_df).collect()
    )


def test_filters(table):
    df = table(ROWS, SCHEMA)
    assert_rows(
        relational.filter_by_values(df, {"key": "a", "note": ["x", "y"]}), [ROWS[1]]
    )
    assert_rows(relational.filter_by_range(df, "place", 2, 3), [ROWS[0], ROWS[2]])
    assert_rows(relational.filter_by_range(df, "place", lower=5), [ROWS[4]])
    assert_rows(relational.head(df, ["place"], 2), ROWS[:2])


def test_union_aligns_columns_by_name(table):
    dfs = [table([(1, "x")], "a INT, b STRING"), table([(2.5, 2)], "c DOUBLE, a INT")]
    assert_rows(relational.union_all(dfs), [(1, "x", None), (2, None, 2.5)])


def test_project_error_lists_missing_columns(table):
    with pytest.raises(ValueError, match="'price'"):
        relational.project(table(ROWS, SCHEMA), ["key", "price"])


def test_apply_function_supports_null_inputs_and_outputs(table):
    def format_label(key, note):
        return None if note is None else f"{key}/{note}"

    result_df = relational.apply_function(
        table(ROWS, SCHEMA), format_label, ["key", "note"], "l", "string"
    )
    assert_rows(
        result_df.select("l"), [(None,), ("a/x",), ("None/y",), ("None/z",), ("A/x",)]
    )


def test_apply_function_passes_numeric_nulls_as_none_not_nan(table):
    df = table([(None, None), (1.5, 2)], "x DOUBLE, n INT")
    result_df = relational.apply_function(
        df, lambda *values: repr(values), ["x", "n"], "seen", "string"
    )
    assert_rows(result_df.select("seen"), [("(None, None)",), ("(1.5, 2)",)])
