"""Helpers for selecting columns by type and safely referencing arbitrary column names."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tablewright.functions.sql import quote

_FIELD_OVERHEAD_BYTES = 16


@lru_cache(maxsize=1024)
def column(name: str) -> Column:
    """Return the top-level column with this name, escaping special characters."""
    return F.col(quote(name))


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return numeric column names in schema order, omitting those in ``exclude``."""
    return _columns_of_type(df, (NumericType,), exclude)


def integer_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return integer column names in schema order."""
    return _columns_of_type(df, (IntegralType,), exclude)


def floating_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of floating-point columns, which can hold NaN, in schema order."""
    return _columns_of_type(df, (FloatType, DoubleType), exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return string column names in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection, like ``withColumns``."""
    projection = {name: quote(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate each row's in-memory size in bytes from the actual length of its values."""
    size_exprs = [f"{_FIELD_OVERHEAD_BYTES * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(string({quote(field.name)})), 0)")
    return F.expr(" + ".join(size_exprs))
