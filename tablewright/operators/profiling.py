"""Per-column counts and statistics.

Columns are unpivoted to (position, value) pairs, so a table of any width needs only one scan and a
small query plan. Exact order statistics come from counts per distinct value, ranked by
``ordering.with_running_aggregates``. Duplicates are aggregated before the shuffle, and no task
holds an entire column, as ``percentile`` and ``mode`` would require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import (
    column,
    floating_columns,
    numeric_columns,
    text_columns,
)
from tablewright.operators.ordering import RunningAggregate, with_running_aggregates

SUMMARY = ("n", "mean", "std", "min_value", "q1", "median", "q3", "max_value")


def column_name(columns: Sequence[str], alias: str = "column_name") -> Column:
    """Map the ``position`` of an unpivoted column back to its name."""
    return F.expr(f"string({sql.array(map(sql.text, columns))}[position])").alias(alias)


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot to one row per cell: ``by``, the column ``position``, ``value`` and a count ``n``.

    NaN and infinite values become NULL. ``weight`` names a frequency weight column, which lets
    every statistic run on a pre-aggregated table.
    """
    group_cols = [sql.quote(name) for name in by]
    values = sql.array(f"double({sql.quote(name)})" for name in columns)
    cells = df.selectExpr(
        *group_cols,
        f"posexplode({values}) AS (position, value)",
        f"{sql.quote(weight) if weight else '1L'} AS n",
    )
    return cells.selectExpr(
        *group_cols, "position", f"{sql.finite_or_null('value')} AS value", "n"
    )


def pad_column_positions(cells: DataFrame, width: int) -> DataFrame:
    """Add a NULL placeholder row per column, so an empty table still reports all its columns."""
    placeholders = cells.sparkSession.range(width, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return cells.unionByName(placeholders, allowMissingColumns=True)


def ranked_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the distinct values of each column and group, with their counts and ranks.

    ``n`` is the frequency of ``value`` and ``last_rank`` is the cumulative count in ascending
    order. ``total``, ``mean`` and ``top_n`` (the highest frequency) describe the whole column.
    Missing values are grouped into one row with a NULL ``value`` and do not count toward ranks.
    """
    cells = unpivot_numeric(df, columns, by, weight)
    counts = cells.groupBy(*map(column, by), "position", "value").agg(
        F.sum("n").alias("n")
    )
    if not by:
        counts = pad_column_positions(counts, len(columns))
    non_null_count = "if(value IS NULL, 0L, n)"
    ranked = with_running_aggregates(
        counts,
        order=["value"],
        by=[*by, "position"],
        last_rank=RunningAggregate("sum", non_null_count),
        total=RunningAggregate("sum", non_null_count, "group"),
        mass=RunningAggregate("sum", "value * n", "group"),
        top_n=RunningAggregate("max", non_null_count, "group"),
    )
    return ranked.withColumn("mean", F.try_divide("mass", "total")).drop("mass")


def _value_at_rank_sql(index: str) -> str:
    return f"min(if(last_rank > {index}, value, NULL))"


def _quantile_sql(probability: float) -> str:
    index = f"({probability}D * (total - 1))"
    lower = _value_at_rank_sql(f"floor{index}")
    upper = _value_at_rank_sql(f"ceil{index}")
    return f"{lower} + ({upper} - {lower}) * max({index} % 1)"


def _stddev_sql(ddof: int) -> str:
    sum_of_squares = "if(min(value) = max(value), 0D, sum(n * pow(value - mean, 2)))"
    return f"sqrt(try_divide({sum_of_squares}, max(total) - {ddof}))"


_STATISTICS = {
    "n": "max(total)",
    "n_missing": "coalesce(sum(n), 0L) - max(total)",
    "mean": "max(mean)",
    "std": _stddev_sql(1),
    "population_std": _stddev_sql(0),
    "min_value": "min(value)",
    "q1": _quantile_sql(0.25),
    "median": _quantile_sql(0.5),
    "q3": _quantile_sql(0.75),
    "max_value": "max(value)",
    "lower_median": _value_at_rank_sql("(total - 1) DIV 2"),
    "mode": "min(if(n = top_n, value, NULL))",
    "mode_n": "nullif(max(top_n), 0L)",
}


def summarize_ranked(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``ranked_values`` to one row of statistics per group and position."""
    statistics = [
        F.expr(f"{expression} AS {name}") for name, expression in _STATISTICS.items()
    ]
    return ranked.groupBy(*map(column, by), "position").agg(*statistics)


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact statistics over non-missing values, one row per group and column.

    Quartiles interpolate linearly, ``lower_median`` is the smaller middle value, and ``mode`` is
    the smallest of the most frequent values. Unselected statistics are pruned from the plan.
    """
    summary = summarize_ranked(ranked_values(df, columns, by, weight), by)
    return summary.select(*map(column, by), column_name(columns), *_STATISTICS)


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    columns = numeric_columns(df, exclude=by) if columns is None else columns
    return column_statistics(df, columns, by).select(
        *map(column, by), "column_name", *SUMMARY
    )


def dispersion_profile(df: DataFrame) -> DataFrame:
    """Compute row and missing counts, min, max and sample stddev per numeric column in one pass."""
    columns = numeric_columns(df)
    cells = pad_column_positions(unpivot_numeric(df, columns), len(columns))
    summary = cells.groupBy("position").agg(
        F.count("n").alias("n_rows"),
        (F.count("n") - F.count("value")).alias("n_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev("value").alias("std"),
    )
    return summary.select(column_name(columns), *summary.columns[1:])


def moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Row]:
    """Collect ``n``, ``mean``, ``population_std``, ``min_value`` and ``max_value`` by column name.

    Runs in one pass and shuffles one row per column per task. Columns with no values are omitted.
    ``population_std`` is only computed for unweighted input.
    """
    non_null_cells = unpivot_numeric(df, columns, weight=weight).filter(
        "value IS NOT NULL"
    )
    statistics = non_null_cells.groupBy("position").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(value * n) / sum(n) AS mean"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        *([] if weight else [F.expr("stddev_pop(value) AS population_std")]),
    )
    return {columns[row.position]: row for row in sorted(statistics.collect())}


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches, to within ``rank_error`` in rank."""
    non_null_cells = unpivot_numeric(df, columns, by).filter("value IS NOT NULL")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = non_null_cells.groupBy(*map(column, by), "position").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probabilities, round(1 / rank_error)).alias(
            "value"
        ),
    )
    percentile_values = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "value")
    )
    return quantiles.select(
        *map(column, by), column_name(columns), "n", percentile_values
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Count NULL or NaN values per column, and include the table's row and column counts."""
    columns = df.columns
    float_cols = set(floating_columns(df))
    missing_counts = sql.array(
        (
            f"count_if({sql.quote(name)} IS NULL OR isnan({sql.quote(name)}))"
            if name in float_cols
            else f"count(*) - count({sql.quote(name)})"
        )
        for name in columns
    )
    counts = df.selectExpr(f"{missing_counts} AS gaps", "count(*) AS n_rows")
    return counts.selectExpr(
        "posexplode(gaps) AS (position, n_missing)", "n_rows"
    ).select(
        column_name(columns),
        "n_missing",
        "n_rows",
        F.lit(len(columns)).alias("n_columns"),
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) for each string ``value`` of each column, including NULL."""
    values = sql.array(f"string({sql.quote(name)})" for name in columns)
    cells = df.selectExpr(
        f"posexplode(CAST({values} AS ARRAY<STRING>)) AS (position, value)"
    )
    return cells.groupBy("position", "value").agg(F.count("*").alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact number of distinct non-NULL values in each string column."""
    columns = text_columns(df) if columns is None else columns
    values = pad_column_positions(category_counts(df, columns), len(columns))
    counts = values.groupBy("position").agg(F.count("value").alias("n_distinct"))
    return counts.select(column_name(columns), "n_distinct")


def approximate_distinct(name: str, sketch_bits: int = 14) -> Column:
    """Build an aggregate that estimates a column's distinct non-NULL count with a theta sketch.

    It is exact up to ``2 ** sketch_bits`` values, has a relative standard error of
    ``2 ** (-sketch_bits / 2)`` above that, and is unaffected by row order or duplicates.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, sketch_bits))


def top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """Return each string column's ``k`` most frequent non-NULL values, ties in code point order."""
    columns = text_columns(df) if columns is None else columns
    frequency_window = Window.partitionBy("position").orderBy(F.desc("n"), "value")
    # Spark applies the rank limit before the shuffle, so each task emits k rows per column.
    return (
        category_counts(df, columns)
        .filter(F.col("value").isNotNull())
        .withColumn("pos", F.row_number().over(frequency_window))
        .filter(F.col("pos") <= k)
        .select(column_name(columns), "pos", "value", "n")
    )


def group_average(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, the non-missing count ``n_values`` and the ``average`` per group."""
    value = F.expr(sql.finite_or_null(sql.quote(measure)))
    return df.groupBy(*map(column, by)).agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        F.avg(value).alias("average"),
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return each label's row count (``n``) and its ``share`` of all labelled rows."""
    counts = df.groupBy(column(label)).agg(F.count("*").alias("n"))
    labelled_count = F.when(column(label).isNotNull(), F.col("n"))
    return counts.withColumn(
        "share", labelled_count / counts.agg(F.sum(labelled_count)).scalar()
    )
