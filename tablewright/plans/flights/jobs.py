"""Delay reports and samples from wide CSV files of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import distributions
from tablewright.operators.sampling import (
    CONTENT_KEY,
    FILE_POSITION,
    sample_exact,
    sample_fraction,
    with_content_key,
    with_file_position,
)
from tablewright.plans.reports import write_reports
from tablewright.runtime import checkpoint, run_concurrently
from tablewright.sources import files

# The columns of the on-time performance data that the analysis uses.
ANALYSIS_SCHEMA = """
    origin STRING, dest STRING, flight_date DATE, reporting_airline STRING, flight_number INT,
    tail_number STRING, flight_year INT, flight_month INT, day_of_month INT, day_of_week INT,
    crs_dep_time INT, dep_time INT, crs_arr_time INT, arr_time INT, crs_elapsed_time INT,
    actual_elapsed_time INT, air_time INT, dep_delay INT, arr_delay INT, distance INT, taxi_in INT,
    taxi_out INT, cancelled INT, cancellation_code STRING, diverted INT, carrier_delay INT,
    weather_delay INT, nas_delay INT, security_delay INT, late_aircraft_delay INT"""

DELAYS = ("dep_delay", "arr_delay")
HISTOGRAM_BINS = 50
DENSITY_BINS = 30
SEED = 42


def read_flights(
    spark: SparkSession, path: str, multiline: bool | None = False
) -> DataFrame:
    """Read the analysis columns from CSV files by header name. Empty strings become NULL."""
    return files.read_csv_columns(spark, path, ANALYSIS_SCHEMA, multiline=multiline)


def sample_flights(scan: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` flights from a Parquet scan.

    Flights have no natural key, so the file position is used as a surrogate key.
    """
    return sample_exact(with_file_position(scan), FILE_POSITION, size, seed).drop(
        *FILE_POSITION
    )


def sample_delays(flights: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample the delays of exactly ``size`` flights, independently of the storage layout."""
    keyed = with_content_key(flights.select(*DELAYS))
    return sample_exact(keyed, CONTENT_KEY, size, seed).select(*DELAYS)


def delay_report(flights: DataFrame, output: str) -> DataFrame:
    """Write chart data for both delay columns under ``output`` and return box plot statistics.

    The flights are scanned once and aggregated into counts per pair of delays. Delays are whole
    minutes, so the aggregate stays small at any input size, and every chart is computed from it.
    """
    counts = checkpoint(flights.groupBy(*DELAYS).count())
    summary, histogram, density, qq, joint = run_concurrently(
        flights.sparkSession,
        lambda: checkpoint(distributions.box_statistics(counts, DELAYS, "count")),
        lambda: distributions.histogram(counts, DELAYS, HISTOGRAM_BINS, "count"),
        lambda: distributions.histogram(counts, DELAYS, DENSITY_BINS, "count"),
        lambda: distributions.qq_points(counts, DELAYS, "count"),
        lambda: distributions.joint_distribution(
            counts, *DELAYS, HISTOGRAM_BINS, weight="count"
        ),
    )
    write_reports(
        output,
        {
            "summary": summary,
            "histogram": histogram,
            "density": density,
            "normal_curve": distributions.normal_curve(summary),
            "qq_points": qq,
            "joint_distribution": joint,
        },
    )
    return summary.withColumnRenamed("population_std", "fit_std")


def export_sample(
    spark: SparkSession,
    source: str,
    output: str,
    fraction: float = 0.01,
    seed: int = SEED,
    multiline: bool | None = False,
) -> DataFrame:
    """Sample a CSV dataset with headers, leaving values unchanged, and return the written rows.

    The sample is written without headers to ``<output>/parts``, which must not exist yet. The
    part files are then merged into ``<output>/single/sample.csv``, with a header row.
    """
    source_df = files.read_csv(spark, source, multiline=multiline)
    parts_path = f"{output}/parts"
    sample = sample_fraction(source_df, fraction, seed)
    files.write_csv(sample, parts_path, mode="errorifexists", header=False)
    written = files.read_headerless_csv(
        spark, parts_path, source_df.schema, multiline=multiline
    )
    files.write_single_csv(written, f"{output}/single", "sample.csv")
    return written
