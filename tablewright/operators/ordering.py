"""Running aggregates and row numbers over groups of any size.

A window function processes each group in a single task, which fails on heavily skewed groups.
This module range-partitions rows by sort key into ranges of roughly equal size. The window runs
within each range, and a small offset table supplies the contribution of the other ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.runtime import (
    ROWS_PER_TASK,
    SizedCheckpoint,
    checkpoint,
    checkpoint_with_size,
    setting,
)

MAX_RANGES = 16_384
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 8

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over a window frame within each group.

    ``span`` sets the frame: up to the current row, from the current row onward, or the whole group.
    """

    function: Literal["sum", "min", "max"]
    expression: str
    span: Literal["up_to", "from", "group"] = "up_to"

    def over(
        self,
        value: Column,
        partition_cols: Sequence[Column],
        order: Sequence[Column],
        skip: int = 0,
    ) -> Column:
        """Build the window expression. Running frames end ``skip`` rows before the current row."""
        # A frame ending at UNBOUNDED FOLLOWING is recomputed per row, so reverse the order instead.
        sort_cols = [key.desc() for key in order] if self.span == "from" else order
        frame_end = Window.unboundedFollowing if self.span == "group" else -skip
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return _AGGREGATES[self.function](value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def with_running_aggregates(
    source: DataFrame | SizedCheckpoint,
    order: Sequence[str],
    by: Sequence[str] = (),
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated in ascending ``order`` within each ``by`` group.

    ``order`` should be unique within a group: pre-aggregate ties, which also reduces the data to
    sort. The input is checkpointed, and its row count determines the number of ranges.
    """
    table = (
        source if isinstance(source, SizedCheckpoint) else checkpoint_with_size(source)
    )
    df = table.frame
    sort_cols = [column(n) for n in order]
    group_cols = [column(n) for n in by]
    num_tasks = math.ceil(table.rows / setting(df.sparkSession, ROWS_PER_TASK))
    if num_tasks <= 1:
        partition_cols = group_cols or [F.struct()]
        return df.withColumns(
            {
                name: m.over(F.expr(m.expression), partition_cols, sort_cols)
                for name, m in measures.items()
            }
        )

    ranged_df = _with_range_id(
        table,
        F.struct(*group_cols, *sort_cols),
        min(num_tasks * RANGES_PER_TASK, MAX_RANGES),
    )
    range_group_cols = [F.col("_range"), *group_cols]
    # Assigning ranges round-robin balances the tasks better than hash partitioning.
    partial_aggs = ranged_df.repartitionById(
        min(num_tasks, MAX_RANGES), "_range"
    ).withColumns(
        {
            name: m.over(F.expr(m.expression), range_group_cols, sort_cols)
            for name, m in measures.items()
        }
    )
    offsets = F.broadcast(_compute_range_offsets(ranged_df, group_cols, measures))

    def merge_offset(name: str, m: RunningAggregate) -> Column:
        merge = F.coalesce if m.span == "group" else _MERGE_FUNCTIONS[m.function]
        return merge(column(f"_carried_{name}"), column(name)).alias(name)

    return partial_aggs.join(
        offsets, F.struct(*range_group_cols) == F.col("_piece"), "left"
    ).select(
        *map(column, df.columns),
        *[merge_offset(name, m) for name, m in measures.items()],
    )


def with_row_numbers(
    source: DataFrame | SizedCheckpoint,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, in ascending ``order``."""
    return with_running_aggregates(
        source, order, by, **{name: RunningAggregate("sum", "1L")}
    )


def _compute_range_offsets(
    ranged_df: DataFrame,
    group_cols: Sequence[Column],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute, for each (range, group) pair, the contribution of that group's other ranges.

    Only groups that cross a range boundary are included. Only the first and last group of a range
    can do so, which limits the result to ``2 * MAX_RANGES`` rows.
    """
    totals = ranged_df.groupBy("_range", *group_cols).agg(
        *[
            _AGGREGATES[m.function](F.expr(m.expression)).alias(n)
            for n, m in measures.items()
        ]
    )
    partition_cols = group_cols or [F.struct()]
    sort_cols = [F.col("_range")]
    offsets = totals.select(
        F.struct("_range", *group_cols).alias("_piece"),
        F.count("*").over(Window.partitionBy(*partition_cols)).alias("_pieces"),
        *[
            m.over(column(name), partition_cols, sort_cols, skip=1).alias(
                f"_carried_{name}"
            )
            for name, m in measures.items()
        ],
    )
    return offsets.filter("_pieces > 1")


def _with_range_id(
    table: SizedCheckpoint, sort_key: Column, num_ranges: int
) -> DataFrame:
    """Add a ``_range`` ID that increases with the sort key and splits the rows roughly evenly.

    The bounds come from a hash-based sample, so they are deterministic across evaluations.
    """
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sample = (
        table.frame.select(sort_key.alias("key"))
        .filter(F.pmod(F.xxhash64("key"), max(table.rows // sample_size, 1)) == 0)
        .distinct()
        .orderBy(F.xxhash64("key"), "key")
        .limit(sample_size - 1)
    )
    sorted_keys = F.sort_array(F.collect_list("key"))
    split_points = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
    )
    bounds = checkpoint(sample.agg(split_points.alias("bounds"))).scalar()

    # A binary search with one projection per step, all of which compile into a single loop.
    df = table.frame.withColumn("_range", F.lit(0))
    range_id = F.col("_range")
    for power in reversed(range((num_ranges - 1).bit_length())):
        at_or_above_bound = F.get(bounds, range_id + (2**power - 1)) <= sort_key
        df = df.withColumn(
            "_range", F.when(at_or_above_bound, range_id + 2**power).otherwise(range_id)
        )
    return df
