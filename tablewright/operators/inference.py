"""Type inference for string columns, with the value counts behind each inferred type."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import column, text_columns, with_expressions
from tablewright.functions.numbers import DECIMAL, INTEGER, matches_pattern
from tablewright.operators.profiling import column_name
from tablewright.runtime import WIDE_ROW_SETTINGS, configured

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Number of rows sampled to infer the initial types, which are then validated against all rows.
INFERENCE_SAMPLE_ROWS = 1000

_SHORT_INTEGER = r"[+-]?[0-9]{1,9}"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Regex for each type, in order of precedence: a value is assigned the first type it matches.
_TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": rf"(?:{DECIMAL}|[+-]?(?i:inf|infinity))",
    "boolean": "(?i:true|false)",
    "date": _DATE,
    "timestamp_ntz": _DATE + _TIME,
    "timestamp_ltz": rf"{_DATE}{_TIME}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})",
}

# Groups of compatible types, each ordered from narrowest to widest.
_TYPE_WIDENING_CHAINS = (
    ("int", "bigint", "double"),
    ("date", "timestamp_ntz"),
    ("timestamp_ltz",),
    ("boolean",),
)


def infer_types(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``cell`` values by category and infer the narrowest type for each ``column_name``.

    ``inferred_type`` is ``bigint``, ``double`` or ``string``. ``extra_aggs`` adds more aggregates.
    """
    cell = F.col("cell")
    category = (
        F.when(cell.isNull() | cell.isin(*MISSING_TOKENS), "missing")
        .when(
            matches_pattern(cell, INTEGER) & cell.try_cast("bigint").isNotNull(),
            "integer",
        )
        .when(matches_pattern(cell, DECIMAL), "decimal")
        .otherwise("text")
    )
    categories = ("missing", "integer", "decimal", "text")
    counts = (
        cells.withColumn("kind", category)
        .groupBy("column_name")
        .agg(
            *extra_aggs,
            *[F.expr(f"count_if(kind = '{name}') AS n_{name}") for name in categories],
        )
    )
    return counts.selectExpr(
        "*",
        """CASE
        WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double'
        ELSE 'bigint' END AS inferred_type""",
    )


def _common_type(types: set[str]) -> str:
    for chain in _TYPE_WIDENING_CHAINS:
        if types and types <= set(chain):
            return max(types, key=chain.index)
    return "string"


def _matches_type(cell: Column, dtype: str) -> Column:
    return (
        matches_pattern(cell, _TYPE_PATTERNS[dtype]) & cell.try_cast(dtype).isNotNull()
    )


def _collect_cell_types(df: DataFrame, columns: Sequence[str]) -> dict[str, set[str]]:
    """Collect each column's distinct value types from rows packed into a ``cells`` array."""
    cell = F.col("cell")
    type_checks = [
        F.when(_matches_type(cell, dtype), dtype) for dtype in _TYPE_PATTERNS
    ]
    type_rows = (
        df.selectExpr("posexplode_outer(cells) AS (position, cell)")
        .filter(~cell.isin(*MISSING_TOKENS))
        .select(column_name(columns), F.coalesce(*type_checks, F.lit("string")))
        .distinct()
        .collect()
    )
    return {
        name: {dtype for col_name, dtype in type_rows if col_name == name}
        for name in columns
    }


def _collect_candidate_types(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, set[str]]:
    """Collect value types from the first rows, then from values that fail the sampled type.

    Most values need one check instead of one per type, and columns sampled as strings are skipped.
    """
    sample_rows = df.select(*map(column, columns)).take(INFERENCE_SAMPLE_ROWS)
    cells = pa.array(map(list, sample_rows), pa.list_(pa.string()))
    sample_types = _collect_cell_types(
        df.sparkSession.createDataFrame(pa.table({"cells": cells})), columns
    )
    mismatches = {}
    for name, types in sample_types.items():
        cell, dtype = column(name), _common_type(types)
        if not types:
            mismatches[name] = cell
        elif dtype != "string":
            is_match = (
                matches_pattern(cell, _SHORT_INTEGER)
                if dtype == "int"
                else _matches_type(cell, dtype)
            )
            mismatches[name] = F.when(~is_match, cell)
    if len(sample_rows) < INFERENCE_SAMPLE_ROWS or not mismatches:
        return sample_types
    with configured(df.sparkSession, WIDE_ROW_SETTINGS):
        extra_types = _collect_cell_types(
            df.select(F.array(*mismatches.values()).alias("cells")), list(mismatches)
        )
    return {
        name: types | extra_types.get(name, set())
        for name, types in sample_types.items()
    }


def with_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None, *, missing_in_text: bool = True
) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, inferred in one pass.

    Missing-value tokens such as ``NA`` are ignored during inference and become NULL. If
    ``missing_in_text`` is false, they are preserved in columns that remain strings.
    """
    columns = text_columns(df) if columns is None else columns
    if not columns:
        return df
    inferred_types = {
        name: _common_type(types)
        for name, types in _collect_candidate_types(df, columns).items()
    }
    tokens = ", ".join(map(sql.text, MISSING_TOKENS))
    return with_expressions(
        df,
        {
            name: f"CAST(if({sql.quote(name)} IN ({tokens}), NULL, {sql.quote(name)}) AS {dtype})"
            for name, dtype in inferred_types.items()
            if missing_in_text or dtype != "string"
        },
    )
