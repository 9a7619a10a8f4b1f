"""Queries over the table ``census_people``. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    floating_columns,
    numeric_columns,
    text_columns,
)
from tablewright.ml.encoding import preprocess_by_type
from tablewright.operators.cleaning import cast_columns, drop_missing, trim_text
from tablewright.operators.profiling import describe
from tablewright.operators.relational import filter_by_values, filter_by_range
from tablewright.operators.sampling import (
    probability_by_class,
    random_split,
    with_row_id,
)
from tablewright.plans.census.jobs import gain_by_marital_status
from tablewright.sources.files import read_table

LABEL = "income"
TRAIN_FRACTIONS = {"<=50K": 0.9, ">50K": 0.9}
SEED = 42


def _read_census_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "census_people")


def census_age_range_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics of the numeric columns for people aged 30 to 50."""
    return describe(filter_by_range(_read_census_people(spark, sf_dir), "age", 30, 50))


def census_gain_by_marital_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean capital gain per marital status, after trimming spaces from the status."""
    people = trim_text(
        _read_census_people(spark, sf_dir), ["marital_status"], spaces_only=True
    )
    return gain_by_marital_status(people)


def census_divorced_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return divorced people with no missing values, trimming text and truncating floats to int."""
    people = trim_text(_read_census_people(spark, sf_dir), spaces_only=True)
    truncated = cast_columns(people, dict.fromkeys(floating_columns(people), "int"))
    return filter_by_values(drop_missing(truncated), {"marital_status": "Divorced"})


def census_preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise numeric columns and encode categories as a one-hot vector's active indices."""
    people = _read_census_people(spark, sf_dir)
    people = trim_text(people, text_columns(people, [LABEL]), spaces_only=True)
    model = preprocess_by_type(people, [LABEL], output="ones", layout="positions").fit(
        people
    )
    width = F.lit(model.stages[-1].width()).alias("width")
    return model.transform(people).select(
        *numeric_columns(people), "ones", width, LABEL
    )


def census_stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add row ids and assign about 90% of each income class to train and all other rows to test."""
    people = with_row_id(_read_census_people(spark, sf_dir))
    return random_split(
        people, ["row_id"], probability_by_class(F.trim(LABEL), TRAIN_FRACTIONS), SEED
    )
