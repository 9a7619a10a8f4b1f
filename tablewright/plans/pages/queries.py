"""Queries over the table ``health_pages``, which holds one row per page fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tablewright.plans.reports import write_reports
from tablewright.runtime import checkpoint, new_scratch_path, spread
from tablewright.sources.files import read_table


def _read_health_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "health_pages")
