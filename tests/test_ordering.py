from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tablewright.operators import ordering
from tablewright.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    with_row_numbers,
)
from tablewright.runtime import configured, checkpoint_with_size
from tests.support import assert_rows


def test_running_aggregates_match_python_reference(table, any_scale):
    rng = random.Random(1)
    groups = ["hot"] * 120 + [None] * 30 + [f"rare {n % 25}" for n in range(50)]
    rows = [
        (group, position, rng.choice([None, *range(-5, 50)]))
        for group, position in zip(groups, rng.sample(range(1000), len(groups)))
    ]
    expected = []
    for group, position, value in rows:
        group_rows = [(p, v) for g, p, v in rows if g == group and v is not None]
        prefix = [v for p, v in group_rows if p <= position]
        suffix = [v for p, v in group_rows if p >= position]
        totals = sum(prefix) if prefix else None, (
            sum(v for _, v in group_rows) if group_rows else None
        )
        extrema = max(prefix, default=None), min(suffix, default=None)
        expected.append((group, position, value, *totals, *extrema))
    result_df = with_running_aggregates(
        table(rows, "group STRING, place INT, value INT"),
        order=["place"],
        by=["group"],
        so_far=RunningAggregate("sum", "value"),
        total=RunningAggregate("sum", "value", "group"),
        highest=RunningAggregate("max", "value"),
        lowest_ahead=RunningAggregate("min", "value", "from"),
    )
    assert_rows(result_df, expected)


def test_row_numbers_use_code_point_order_with_nulls_first(table, any_scale):
    words = [
        "",
        "O10000",
        "O9999",
        "Z",
        "a",
        "é",
        "～",
        "😀",
        *(f"w{n}" for n in range(60)),
    ]
    numbered_df = with_row_numbers(
        table([(w,) for w in [*words, None]], "word STRING"), ["word"]
    )
    assert_rows(
        numbered_df, [(word, pos) for pos, word in enumerate([None, *sorted(words)], 1)]
    )


def test_row_numbers_handle_empty_input(table, any_scale):
    assert_rows(with_row_numbers(table([], "word STRING"), ["word"]), [])


def test_global_row_numbers_avoid_single_partition(spark, at_scale):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_numbers(spark.range(500), ["id"])
        rows = numbered_df.select("pos", F.spark_partition_id()).collect()
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 500 / 4


def test_ranges_are_balanced_for_skewed_values(spark):
    skewed_checkpoint = checkpoint_with_size(
        spark.range(20_000).selectExpr("exp(id / 50) AS value")
    )
    bucketed_df = ordering._with_range_id(skewed_checkpoint, F.struct("value"), 20)
    range_counts = bucketed_df.groupBy("_range").count().collect()
    assert len(range_counts) >= 15 and max(row["count"] for row in range_counts) < 3000
