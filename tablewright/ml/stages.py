"""Pipeline stages for numeric columns.

Every stage that learns from data is an estimator, so it can be fitted on the training set only,
refitted per fold and saved with the classifier. Fitted statistics are per-column scalars applied as
literals in a single projection, which also works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import sql
from tablewright.functions.columns import column, integer_columns, with_expressions
from tablewright.functions.numbers import clamp, null_outside
from tablewright.operators.cleaning import (
    FillRule,
    Statistic,
    apply_fills,
    compute_fill_values,
    to_numeric,
)
from tablewright.operators.profiling import column_statistics, moments
from tablewright.sources import storage
from tablewright.sources.files import inline_table

FEATURES = "features"
MIN_MAX_SCHEMA = (
    "name STRING, data_min DOUBLE, data_max DOUBLE, scale DOUBLE, min DOUBLE"
)


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Values must be JSON-serializable so the stage can be saved."""
    return Param(Params._dummy(), name, doc)


class StageWriter(DefaultParamsWriter):
    """Saves a stage in the standard MLlib format without running a Spark job for the metadata."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        storage.write_note(self.sparkSession, f"{path}/metadata/part-00000", metadata)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages, with keyword parameters that can be copied, saved and loaded."""

    def __init__(self, **kwargs: Any) -> None:
        super().__init__()
        self._set(**kwargs)

    def value(self, name: str, default: Any = None) -> Any:
        """Return the value of a parameter, or ``default`` if it is undefined."""
        return self.getOrDefault(name) if self.isDefined(name) else default

    def write(self) -> StageWriter:
        return StageWriter(self)


class NumericCast(Stage, Transformer, HasInputCols):
    """Casts columns to finite DOUBLEs in place; strings that are not plain decimals become NULL."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return to_numeric(dataset, self.getInputCols())


class RangeLimit(Stage, Transformer):
    """Clamps out-of-range values or replaces them with NULL. Bounds are inclusive."""

    ranges = param("ranges", "lower and upper bound by column name")
    action = param(
        "action", "'clamp' to move a value to the nearer bound, 'null' to blank it"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        apply_bounds = {"clamp": clamp, "null": null_outside}[self.value("action")]
        return dataset.withColumns(
            {
                name: apply_bounds(column(name), *bounds)
                for name, bounds in self.value("ranges").items()
            }
        )


class Imputer(Stage, Estimator):
    """Computes the fill value for each ``cleaning.FillRule``."""

    rules = param("rules", "the Fill rules, at most one per column")

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        rules = [FillRule(*rule) for rule in self.value("rules")]
        return ImputerModel(rules=rules, fills=compute_fill_values(dataset, rules))


class ImputerModel(Stage, Model):
    """Applies each ``cleaning.FillRule`` with its fitted fill value."""

    rules = param("rules", "the Fill rules")
    fills = param("fills", "the replacement value of each rule")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = [FillRule(*rule) for rule in self.value("rules")]
        return apply_fills(dataset, rules, self.value("fills"))


def build_imputer(columns: Sequence[str], statistic: Statistic) -> Imputer:
    """Build an imputer that fills all missing values, using 0 for columns with no training values."""
    return Imputer(rules=[FillRule(name, statistic, default=0.0) for name in columns])


class ConstantFill(Stage, Transformer, HasInputCols):
    """Replaces missing values with a constant so they form a separate category."""

    constant = param("constant", "the value that replaces NULL; 'missing' unless given")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = [sql.quote(name) for name in self.getInputCols()]
        return dataset.fillna(self.value("constant", "missing"), columns)


class Standardizer(Stage, Estimator, HasInputCols):
    """Computes each column's mean and population standard deviation.

    MLlib's scaler uses the sample standard deviation instead.
    """

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        statistics = dict.fromkeys(self.getInputCols(), (None, 0, 0))
        for name, row in moments(dataset, self.getInputCols()).items():
            has_variance = row.min_value < row.max_value
            statistics[name] = (
                None,
                row.mean,
                row.population_std if has_variance else 0,
            )
        return StandardizerModel(statistics=statistics)


class MedianStandardizer(Stage, Estimator, HasInputCols):
    """Fits median imputation followed by standardization.

    The imputed column's mean and standard deviation are derived from those of the observed values
    and the missing count, avoiding the second pass that a separate imputer and scaler would need.
    """

    emptyFill = param("emptyFill", "the fill of a column without any training value")

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        statistics = dict.fromkeys(self.getInputCols(), (self.value("emptyFill"), 0, 0))
        stats_df = column_statistics(dataset, self.getInputCols()).filter("n > 0")
        select_exprs = (
            "column_name",
            "n_missing / (n + n_missing)",
            "median",
            "mean",
            "population_std",
        )
        for name, missing_rate, median, mean, std in stats_df.selectExpr(
            *select_exprs
        ).collect():
            variance = (
                (1 - missing_rate) * (std**2 + missing_rate * (median - mean) ** 2)
                if std
                else 0
            )
            statistics[name] = (
                median,
                mean + missing_rate * (median - mean),
                math.sqrt(variance),
            )
        return StandardizerModel(statistics=statistics)


class StandardizerModel(Stage, Model):
    """Imputes, centers and scales columns in place. Zero-variance columns map to 0."""

    statistics = param(
        "statistics", "fill (None to leave gaps), mean and deviation by column"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = {}
        for name, (fill_value, mean, std) in self.value("statistics").items():
            value_expr = f"coalesce({sql.finite_or_null(sql.quote(name))}, {sql.number(fill_value)})"
            scaled_exprs[name] = (
                _rescale_sql(value_expr, mean, std)
                if std
                else f"nvl2({value_expr}, 0D, NULL)"
            )
        return with_expressions(dataset, scaled_exprs)


def _rescale_sql(value_expr: str, offset: float, scale: float) -> str:
    return f"({value_expr} - {sql.number(offset)}) / {sql.number(scale)}"


class MinMaxScaler(Stage, Estimator, HasInputCols):
    """Computes each column's minimum and maximum."""

    def _fit(self, dataset: DataFrame) -> MinMaxModel:
        stats = moments(dataset, self.getInputCols())
        ranges = {name: [None, None] for name in self.getInputCols()}
        ranges.update(
            {name: [row.min_value, row.max_value] for name, row in stats.items()}
        )
        return MinMaxModel(ranges=ranges)


class MinMaxModel(Stage, Model):
    """Rescales each column's fitted range to [0, 1] in place, without clipping.

    A zero range is treated as 1, and columns with no training values pass through unscaled.
    """

    ranges = param("ranges", "minimum and maximum of each column")

    @classmethod
    def from_table(cls, stats_df: DataFrame, columns: Sequence[str]) -> MinMaxModel:
        """Build a model for ``columns`` from a table produced by ``to_table``."""
        rows = stats_df.filter(stats_df.name.isin(*columns)).collect()
        ranges = {name: [None, None] for name in columns}
        ranges.update({row.name: [row.data_min, row.data_max] for row in rows})
        return cls(ranges=ranges)

    def only(self, columns: Sequence[str]) -> MinMaxModel:
        """Return a model for a subset of the fitted columns."""
        return MinMaxModel(
            ranges={name: self.value("ranges")[name] for name in columns}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters per column; the scaled value is ``value * scale + min``."""
        rows = []
        for name, (data_min, data_max) in self.value("ranges").items():
            scale = None if data_min is None else 1 / (data_max - data_min or 1)
            rows.append((name, data_min, data_max, scale, scale and -data_min * scale))
        return inline_table(spark, rows, MIN_MAX_SCHEMA)

    def _spans(self) -> dict[str, tuple[float, float]]:
        return {
            name: (0, 1) if data_min is None else (data_min, data_max - data_min or 1)
            for name, (data_min, data_max) in self.value("ranges").items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: _rescale_sql(
                sql.finite_or_null(sql.quote(name)), data_min, data_range
            )
            for name, (data_min, data_range) in self._spans().items()
        }
        return with_expressions(dataset, scaled_exprs)

    def restore(self, dataset: DataFrame, suffix: str = "") -> DataFrame:
        """Invert the scaling, in place or into new columns whose names end in ``suffix``."""
        inverse_exprs = {
            name
            + suffix: f"{sql.quote(name)} * {sql.number(data_range)} + {sql.number(data_min)}"
            for name, (data_min, data_range) in self._spans().items()
        }
        return with_expressions(dataset, inverse_exprs)


class PairwiseProducts(Stage, Transformer, HasInputCols):
    """Adds the product ``a_x_b`` for each column pair. Integer pairs use exact 64-bit arithmetic."""

    squares = param("squares", "whether each column is also paired with itself")

    def _pairs(self) -> dict[str, tuple[str, str]]:
        generate_pairs = (
            combinations_with_replacement if self.value("squares") else combinations
        )
        return {f"{a}_x_{b}": (a, b) for a, b in generate_pairs(self.getInputCols(), 2)}

    def output_columns(self) -> list[str]:
        """Return the output column names, in order."""
        return list(self._pairs())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        integer_cols = set(integer_columns(dataset))
        product_exprs = {
            name: f"{'bigint' if {a, b} <= integer_cols else 'double'}({sql.quote(a)}) * {sql.quote(b)}"
            for name, (a, b) in self._pairs().items()
        }
        return with_expressions(dataset, product_exprs)


class PairwiseMaxima(Stage, Transformer, HasInputCols):
    """Adds the maximum ``max_a_b`` for each column pair, ignoring missing values."""

    def _pairs(self) -> dict[str, tuple[str, str]]:
        return {f"max_{a}_{b}": (a, b) for a, b in combinations(self.getInputCols(), 2)}

    def output_columns(self) -> list[str]:
        """Return the output column names, in order."""
        return list(self._pairs())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        max_exprs = {
            name: f"greatest({sql.finite_or_null(sql.quote(a))}, {sql.finite_or_null(sql.quote(b))})"
            for name, (a, b) in self._pairs().items()
        }
        return with_expressions(dataset, max_exprs)


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build the final preprocessing stage, which assembles ``columns`` in order into ``FEATURES``."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES)
