"""Queries over the table ``score_log``. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tablewright.sources.files import read_table

RUN_AND_CANDIDATE = ("run_date", "candidate")


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "score_log")
