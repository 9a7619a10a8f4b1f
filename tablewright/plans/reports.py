"""Write a job's auxiliary reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.runtime import map_concurrently
from tablewright.sources.files import write_csv

log = logging.getLogger(__name__)


def write_reports(folder: str, reports: Mapping[str, DataFrame]) -> None:
    """Write the reports concurrently as CSV with headers, overwriting each ``<folder>/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_csv(reports[name], f"{folder}/{name}"), reports
    )
    log.info("wrote %s under %s", ", ".join(reports), folder)
