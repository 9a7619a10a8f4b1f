"""Type casting, trimming, imputation and outlier removal.

Statistics are computed in as few passes as the rules allow and collected as per-column scalars.
They are applied as literals, so the cleaning step itself never causes a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import (
    column,
    floating_columns,
    numeric_columns,
    text_columns,
    with_expressions,
)
from tablewright.functions.numbers import parse_decimal
from tablewright.functions.text import strip
from tablewright.operators.profiling import column_statistics, moments

Statistic = Literal["mean", "median", "lower_median", "mode"]

_IS_MISSING_SQL = "{} IS NULL"


def to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to DOUBLE. Non-finite values and strings other than plain decimals become NULL."""
    string_cols = set(text_columns(df)).intersection(columns)
    if string_cols:
        df = df.withColumns({name: parse_decimal(column(name)) for name in string_cols})
    return with_expressions(
        df,
        {
            name: sql.finite_or_null(sql.quote(name))
            for name in columns
            if name not in string_cols
        },
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with NULL in every floating-point column, preserving its type."""
    quoted_cols = {name: sql.quote(name) for name in floating_columns(df)}
    return with_expressions(
        df,
        {
            name: f"nvl2({sql.finite_or_null(quoted)}, {quoted}, NULL)"
            for name, quoted in quoted_cols.items()
        },
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types. Integer casts truncate toward zero; failed casts return NULL."""
    return with_expressions(
        df,
        {
            name: f"try_cast({sql.quote(name)} AS {data_type})"
            for name, data_type in types.items()
        },
    )


def trim_text(
    df: DataFrame, columns: Sequence[str] | None = None, spaces_only: bool = False
) -> DataFrame:
    """Trim leading and trailing Unicode whitespace, or only spaces, from string columns."""
    columns = text_columns(df) if columns is None else columns
    trim = F.trim if spaces_only else strip
    return df.withColumns({name: trim(column(name)) for name in columns})


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a NULL, NaN or infinite value in any of the columns."""
    float_cols = set(floating_columns(df))
    predicates = [
        (
            f"abs({sql.quote(name)}) < {sql.number(math.inf)}"
            if name in float_cols
            else f"{sql.quote(name)} IS NOT NULL"
        )
        for name in (df.columns if columns is None else columns)
    ]
    return df.filter(" AND ".join(predicates) or "true")


class FillRule(NamedTuple):
    """An imputation rule that replaces selected values in a numeric column with a column statistic.

    ``where`` selects the values to replace and ``among`` those used to compute the statistic. Both
    are SQL predicates with ``{}`` as a placeholder for the value; NaN and infinity are treated as
    NULL. ``default`` is the fallback when there are no values to compute the statistic from.
    """

    column: str
    statistic: Statistic
    where: str = _IS_MISSING_SQL
    among: str = "true"
    default: float | None = None

    @property
    def value(self) -> str:
        return sql.finite_or_null(sql.quote(self.column))

    def training_value(self) -> str:
        """Return a SQL expression that yields the value if it matches ``among``, otherwise NULL."""
        return f"if({self.among.replace('{}', self.value)}, {self.value}, NULL)"

    def filled_with(self, fill_value: float | None) -> str:
        """Return a SQL expression that replaces values matching ``where`` with ``fill_value``."""
        if self.where == _IS_MISSING_SQL:
            return f"coalesce({self.value}, {sql.number(fill_value)})"
        return f"if({self.where.replace('{}', self.value)}, {sql.number(fill_value)}, {self.value})"


def missing_value_rules(columns: Sequence[str], statistic: Statistic) -> list[FillRule]:
    """Build rules that impute each column's missing values with the given statistic."""
    return [FillRule(name, statistic) for name in columns]


def flag_repair_rules(columns: Sequence[str], statistic: Statistic) -> list[FillRule]:
    """Build rules to replace flags that are missing or above 1 with a statistic of the other values."""
    return [
        FillRule(name, statistic, "{} IS NULL OR {} > 1", "{} <= 1") for name in columns
    ]


def compute_fill_values(df: DataFrame, rules: Sequence[FillRule]) -> list[float | None]:
    """Compute the fill values for all rules in a single scan."""
    aliases = [str(index) for index in range(len(rules))]
    values_df = df.selectExpr(
        *[
            f"{rule.training_value()} AS {sql.quote(alias)}"
            for alias, rule in zip(aliases, rules)
        ]
    )
    if all(rule.statistic == "mean" for rule in rules):
        stats = moments(values_df, aliases)
    else:
        required_stats = sorted({rule.statistic for rule in rules})
        stats_df = (
            column_statistics(values_df, aliases)
            .filter("n > 0")
            .select("column_name", *required_stats)
        )
        stats = {row.column_name: row for row in stats_df.collect()}
    return [
        stats[alias][rule.statistic] if alias in stats else rule.default
        for alias, rule in zip(aliases, rules)
    ]


def apply_fills(
    df: DataFrame, rules: Sequence[FillRule], fill_values: Sequence[float | None]
) -> DataFrame:
    """Apply rules with precomputed values, possibly from another dataset. Columns become DOUBLE."""
    fills = zip(rules, fill_values, strict=True)
    return with_expressions(
        df, {rule.column: rule.filled_with(value) for rule, value in fills}
    )


def impute(df: DataFrame, rules: Sequence[FillRule]) -> DataFrame:
    """Compute the rules' fill values from ``df`` and apply them to it."""
    return apply_fills(df, rules, compute_fill_values(df, rules))


def remove_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, max_z: float = 3.0
) -> DataFrame:
    """Keep rows whose absolute z-score is below ``max_z``, filtering one column at a time.

    Each column's mean and sample standard deviation are computed over the rows that passed the
    previous filters, so each needs its own pass. The passes read a cached projection of the checked
    columns. Constant columns and missing values never cause a row to be dropped.
    """
    columns = numeric_columns(df) if columns is None else columns
    cached_df = df.selectExpr(*map(sql.quote, columns)).persist()
    inlier_predicate = "true"
    try:
        for name in columns:
            value_expr = sql.finite_or_null(sql.quote(name))
            agg_exprs = (
                f"avg({value_expr})",
                f"stddev({value_expr})",
                f"min({value_expr}) < max({value_expr})",
            )
            [(mean, std, has_variance)] = (
                cached_df.filter(inlier_predicate).selectExpr(*agg_exprs).collect()
            )
            if has_variance:
                z_score_expr = (
                    f"abs({value_expr} - {sql.number(mean)}) / {sql.number(std)}"
                )
                inlier_predicate += (
                    f" AND coalesce({z_score_expr} < {sql.number(max_z)}, true)"
                )
    finally:
        cached_df.unpersist()
    return df.filter(inlier_predicate)
