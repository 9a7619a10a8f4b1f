"""Pearson correlations between all columns, using pairwise complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import numeric_columns
from tablewright.operators.profiling import column_name, moments, pad_column_positions

_SUMS = ("n", "x", "y", "xx", "yy", "xy")

# Treat a sum of squared deviations below this fraction of the raw sum of squares as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n`` and ``correlation`` (NULL if either column is constant) for each ordered pair.

    Each task reduces its rows to six partial sums per pair using matrix multiplication, which is
    several times faster than one aggregate per pair, and Spark then merges the partial sums. An
    initial pass computes the means so the data can be centered for numerical stability.
    """
    columns = numeric_columns(df) if columns is None else columns
    means = {name: row.mean for name, row in moments(df, columns).items()}
    centered_df = df.selectExpr(
        *[
            f"{sql.quote(name)} - {sql.number(means.get(name, 0))} AS c{index}"
            for index, name in enumerate(columns)
        ]
    )
    num_cols = len(columns)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            values = np.stack(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            finite_mask = np.isfinite(values).astype(float)
            values[finite_mask == 0] = 0
            sums[:3] += [
                power @ finite_mask.T for power in (finite_mask, values, values**2)
            ]
            sums[3] += values @ values.T
        n, x, xx, xy = sums
        flat_sums = [matrix.ravel() for matrix in (n, x, x.T, xx, xx.T, xy)]
        yield pa.record_batch(
            [np.arange(num_cols**2, dtype=np.int32), *flat_sums], ["position", *_SUMS]
        )

    schema = ", ".join(["position INT", *(f"{name} DOUBLE" for name in _SUMS)])
    totals_df = (
        pad_column_positions(
            centered_df.mapInArrow(compute_partial_sums, schema), num_cols**2
        )
        .groupBy("position")
        .agg(*[F.sum(name).alias(name) for name in _SUMS])
    )
    scaled_var_x = "(n * xx - x * x)"
    scaled_var_y = "(n * yy - y * y)"
    both_have_variance = f"{scaled_var_x} > {_ZERO_VARIANCE_TOLERANCE} * n * xx AND {scaled_var_y} > {_ZERO_VARIANCE_TOLERANCE} * n * yy"
    coefficient = f"(n * xy - x * y) / sqrt({scaled_var_x} * {scaled_var_y})"
    left_cols, right_cols = zip(*product(columns, repeat=2))
    return totals_df.select(
        column_name(left_cols, "column_a"),
        column_name(right_cols, "column_b"),
        F.expr("bigint(coalesce(n, 0)) AS n"),
        F.expr(
            f"if({both_have_variance}, greatest(-1D, least({coefficient}, 1D)), NULL) AS correlation"
        ),
    )
