"""Evaluation of classifier robustness to input noise."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist, fmean, pstdev

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions import draws, sql
from tablewright.functions.columns import with_expressions
from tablewright.operators.evaluation import accuracy
from tablewright.runtime import WIDE_ROW_SETTINGS, configured
from tablewright.sources.files import inline_table

_TRIAL_SCHEMA = """
    trial INT, test_rows BIGINT, accuracy DOUBLE, mean_accuracy DOUBLE, std_error DOUBLE"""


def add_gaussian_noise(
    df: DataFrame,
    columns: Sequence[str],
    key_cols: Sequence[str],
    std: float | str,
    seed: int,
) -> DataFrame:
    """Add independent Gaussian noise to each value in ``columns``. ``std`` may be a SQL expression."""
    std_expr = std if isinstance(std, str) else sql.number(std)
    return with_expressions(
        df,
        {
            name: f"{sql.finite_or_null(sql.quote(name))} + {std_expr} * {draws.normal(key_cols, seed, name)}"
            for name in columns
        },
    )


@dataclass(frozen=True)
class NoiseRobustnessEvaluator:
    """Evaluates a model on copies of the test set with independent noise added to ``columns``.

    Trial 0 is the noise-free baseline. Rows are replicated only within the scoring tasks, so any
    number of trials takes one scan and shuffles one counter per trial per task.
    """

    model: Transformer
    rows: DataFrame
    columns: Sequence[str]
    key: Sequence[str]
    label: str
    std: float
    seed: int
    confidence: float = 0.95

    def run(self, first_trial: int, last_trial: int) -> list[Row]:
        """Return ``trial``, ``test_rows`` and ``accuracy`` for each trial in the inclusive range."""
        trials_df = self.rows.withColumn(
            "trial", F.expr(f"explode(sequence({first_trial}, {last_trial}))")
        )
        std_expr = f"if(trial = 0, 0D, {sql.number(self.std)})"
        noisy_df = add_gaussian_noise(
            trials_df, self.columns, [*self.key, "trial"], std_expr, self.seed
        )
        accuracy_df = accuracy(self.model.transform(noisy_df), self.label, by=["trial"])
        results_df = accuracy_df.selectExpr(
            "trial",
            "n + n_skipped AS test_rows",
            "n_correct / (n + n_skipped) AS accuracy",
        )
        with configured(self.rows.sparkSession, WIDE_ROW_SETTINGS):
            return sorted(results_df.collect())

    def report(self, trials: int) -> DataFrame:
        """Return the baseline and noisy trials, with a confidence interval for mean noisy accuracy."""
        results = self.run(0, trials)
        rows = []
        if results:
            mean, std_error, margin = self._estimate(results[1:])
            rows = [
                (*result, mean, std_error, mean - margin, mean + margin)
                for result in results
            ]
        schema = f"{_TRIAL_SCHEMA}, ci_low DOUBLE, ci_high DOUBLE"
        return inline_table(self.rows.sparkSession, rows, schema)

    def until_confident(self, width: float, max_trials: int) -> DataFrame:
        """Run up to ``max_trials`` noisy trials, stopping early on convergence.

        Convergence requires at least two trials and a confidence interval no wider than ``width``.
        """
        results, rows = [], []
        for result in self._trials_on_demand(max_trials):
            results.append(result)
            mean, std_error, margin = self._estimate(results)
            converged = len(results) >= 2 and 2 * margin <= width
            rows.append((*result, mean, std_error, 2 * margin, converged))
            if converged:
                break
        schema = f"{_TRIAL_SCHEMA}, ci_width DOUBLE, converged BOOLEAN"
        return inline_table(self.rows.sparkSession, rows, schema)

    def _trials_on_demand(self, max_trials: int) -> Iterator[Row]:
        """Run trials lazily in exponentially growing batches to limit scans and wasted work."""
        completed = 0
        while completed < max_trials:
            last_trial = min(max(2 * completed, 2), max_trials)
            yield from self.run(completed + 1, last_trial)
            completed = last_trial

    def _estimate(self, results: Sequence[Row]) -> tuple[float, float, float]:
        """Return the mean accuracy, its standard error and the confidence interval half-width."""
        accuracies = [result.accuracy for result in results]
        std_error = pstdev(accuracies) / math.sqrt(len(accuracies))
        z = round(NormalDist().inv_cdf((1 + self.confidence) / 2), 6)
        return fmean(accuracies), std_error, z * std_error
