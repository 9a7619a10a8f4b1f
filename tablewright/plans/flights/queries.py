"""Queries over the table ``flights``. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import profiling
from tablewright.operators.cleaning import cast_columns
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.relational import project
from tablewright.plans.flights.jobs import (
    ANALYSIS_SCHEMA,
    DELAYS,
    HISTOGRAM_BINS,
    sample_flights,
)
from tablewright.sources.files import as_schema, read_table

MEASURES = (*DELAYS, "air_time", "distance", "taxi_in", "taxi_out")
CATEGORIES = ("origin", "dest", "reporting_airline", "tail_number", "cancellation_code")
SAMPLE_SIZE = 100_000


def _read_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "flights")


def flight_delay_by_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise arrival delays per origin airport, with exact quartiles even for skewed keys."""
    statistics = profiling.column_statistics(
        _read_flights(spark, sf_dir), ["arr_delay"], ["origin"]
    )
    return statistics.selectExpr(
        "origin", "n + n_missing AS n_flights", *profiling.SUMMARY
    )


def flight_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the delays and related measures."""
    return correlation_matrix(_read_flights(spark, sf_dir), [*MEASURES, "cancelled"])


def flight_medians_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact medians and modes of each measure's positive values, as used for imputation."""
    positive_exprs = [f"if({name} > 0, {name}, NULL) AS {name}" for name in MEASURES]
    positive_values = _read_flights(spark, sf_dir).selectExpr(*positive_exprs)
    return profiling.column_statistics(positive_values, MEASURES).selectExpr(
        "column_name",
        "n",
        "median",
        "int(lower_median) AS lower_median",
        "int(mode) AS mode_value",
        "mode_n",
    )


def flight_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate delay quartiles per airline in one pass, with a relative rank error of 0.001."""
    quartiles = profiling.approximate_quantiles(
        _read_flights(spark, sf_dir), DELAYS, [25, 50, 75], ["reporting_airline"]
    )
    return quartiles.selectExpr(
        "reporting_airline", "column_name AS measure", "pct", "n", "int(value) AS value"
    )


def flight_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    return profiling.top_values(_read_flights(spark, sf_dir), CATEGORIES, k=10)


def flight_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact distinct count of every string column."""
    return profiling.distinct_counts(_read_flights(spark, sf_dir))


def flight_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flights per origin, with approximate distinct counts of aircraft and destinations."""
    by_origin = _read_flights(spark, sf_dir).groupBy("origin")
    return by_origin.agg(
        F.count("*").alias("n_flights"),
        profiling.approximate_distinct("tail_number").alias("aircraft"),
        profiling.approximate_distinct("dest").alias("destinations"),
    )


def flight_sample_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample exactly 100,000 flights without replacement, or return all if there are fewer."""
    return project(
        sample_flights(_read_flights(spark, sf_dir), SAMPLE_SIZE),
        as_schema(ANALYSIS_SCHEMA).names,
    )
