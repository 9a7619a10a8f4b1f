"""Queries over the table ``heart_exams``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import numeric_columns
from tablewright.ml import classifiers
from tablewright.ml.training import Classifier
from tablewright.operators.cleaning import to_numeric
from tablewright.operators.profiling import describe, missing_profile
from tablewright.operators.relational import apply_function, project
from tablewright.plans.heart.exams import KEY, LABEL, MODELLING_COLUMNS, with_label
from tablewright.runtime import new_scratch_path
from tablewright.sources.files import read_table


def _read_heart_exams(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "heart_exams")


def heart_missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return missing_profile(_read_heart_exams(spark, sf_dir))


def heart_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column except the id."""
    return describe(_read_heart_exams(spark, sf_dir).drop(KEY))
