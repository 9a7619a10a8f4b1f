"""Projection, filtering, unions and deduplication, with row order defined by explicit columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.functions.columns import column
from tablewright.functions.sql import quote

Keep = Literal["first", "last"]


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, raising a ``ValueError`` that lists any missing."""
    available_cols = df.columns
    missing_cols = [name for name in columns if name not in available_cols]
    if missing_cols:
        raise ValueError(f"columns {missing_cols} are not among {available_cols}")
    return df.selectExpr(*map(quote, columns))


def filter_by_values(df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """Keep rows where each named column equals the given value or is in the given list or set."""
    for name, value in filters.items():
        allowed_values = value if isinstance(value, (list, set)) else [value]
        df = df.filter(column(name).isin(*allowed_values))
    return df


def filter_by_range(
    df: DataFrame, name: str, lower: Any = None, upper: Any = None
) -> DataFrame:
    """Keep rows where column ``name`` is within the inclusive bounds. ``None`` means unbounded."""
    if lower is not None:
        df = df.filter(column(name) >= lower)
    if upper is not None:
        df = df.filter(column(name) <= upper)
    return df


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``. Each task emits only its top ``n``."""
    return df.orderBy(*map(column, order)).limit(n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: Keep = "first"
) -> DataFrame:
    """Keep the first or last row per key, sorted by ``order``. NULL is treated as a regular key.

    Partial aggregation means each task shuffles at most one row per key, even for hot keys.
    """
    agg_func = F.min_by if keep == "first" else F.max_by
    value_cols = [name for name in df.columns if name not in key]
    selected_row = agg_func(
        F.struct(*map(column, value_cols)), F.struct(*map(column, order))
    )
    deduplicated = df.groupBy(*map(column, key)).agg(selected_row.alias("_row"))
    return deduplicated.selectExpr(
        *[quote(name) if name in key else f"_row.{quote(name)}" for name in df.columns]
    )


def except_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``, using null-safe equality.

    ``subtract`` would shuffle every duplicate row into an anti-join. Tagging both sides and
    aggregating deduplicates map-side and needs a single shuffle.
    """
    tagged = df.withColumn("_known", F.lit(False)).unionByName(
        other.withColumn("_known", F.lit(True))
    )
    deduplicated = tagged.groupBy(*map(column, df.columns)).agg(
        F.max("_known").alias("_known")
    )
    return deduplicated.filter(~F.col("_known")).drop("_known")


def apply_function(
    df: DataFrame,
    function: Callable[..., Any],
    input_cols: Sequence[str],
    output_col: str,
    result_type: DataType | str,
) -> DataFrame:
    """Add a column by applying ``function`` as a UDF, for logic with no built-in expression.

    Values are transferred in Arrow batches. NULL inputs arrive as ``None``, and a ``None`` result
    becomes NULL.
    """
    arrow_udf = F.udf(function, result_type, useArrow=True)
    return df.withColumn(output_col, arrow_udf(*map(column, input_cols)))
