"""Assertion helpers and brute-force reference implementations for tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

NAN, INF = float("nan"), float("inf")


def _sort_key(value: Any) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the DataFrame has exactly these rows, ignoring order and float rounding."""
    actual, expected = sorted(df.collect(), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _values_match(row, expected_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result over the folder's Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(query)
        assert df.columns == [description[0] for description in result.description]
        assert_rows(df, result.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_pandas_table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def impute_and_standardize(features: pd.DataFrame, train_mask: pd.Series) -> np.ndarray:
    """Median-impute and standardize using training statistics; constant or empty columns become 0."""
    features = features.astype(float).replace([INF, -INF], NAN)
    imputed = features.fillna(features[train_mask].median()).fillna(0)
    std = imputed[train_mask].std(ddof=0).replace(0, INF)
    return ((imputed - imputed[train_mask].mean()) / std).to_numpy()


def reference_logistic_probabilities(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    multinomial: bool = False,
) -> np.ndarray:
    """Minimize summed training log loss + 0.5 * ||w||^2 and return class probabilities for all rows."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    x = design_matrix[train_mask]
    one_hot_labels = pd.get_dummies(labels[train_mask]).to_numpy(float)
    fitted_classes = list(range(one_hot_labels.shape[1])) if multinomial else [1]
    weights = np.zeros((one_hot_labels.shape[1], design_matrix.shape[1]))
    l2_mask = np.tile([1.0] * features.shape[1] + [0.0], len(fitted_classes))

    def predict_proba(rows: np.ndarray) -> np.ndarray:
        logits = rows @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(30):
        p = predict_proba(x)
        gradient = ((p - one_hot_labels).T @ x)[
            fitted_classes
        ].ravel() + l2_mask * weights[fitted_classes].ravel()
        hessian_blocks = [
            [x.T * (p[:, a] * ((a == b) - p[:, b])) @ x for b in fitted_classes]
            for a in fitted_classes
        ]
        newton_step = np.linalg.lstsq(
            np.block(hessian_blocks) + np.diag(l2_mask), gradient, rcond=1e-12
        )[0]
        weights[fitted_classes] -= newton_step.reshape(len(fitted_classes), -1)
    return predict_proba(design_matrix)
