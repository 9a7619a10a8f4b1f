"""Configuration for the wine pipeline."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WineSettings:
    """Key and label columns, split ratios and thresholds. Other columns are selected by data type."""

    key: str = "sample_id"
    label: str = "quality"
    seed: int = 42
    test_share: float = 0.2
    """Fraction of clean rows held out for testing, and of the remaining rows for validation."""
    max_z: float = 3.01
    """A sample is an outlier if the absolute z-score of any input reaches this threshold."""
    tolerance: float = 0.01
    """Maximum accuracy drop from the production model at which a challenger can still be selected."""
    noise_std: float = 1.2
    noisy_trials: int = 50
    confidence: float = 0.95
