"""Load a landing folder of CSV, JSON and XML files into one price record per car model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import numbers
from tablewright.operators.relational import deduplicate_by_key
from tablewright.plans.reports import write_reports
from tablewright.runtime import checkpoint, configured, run_concurrently
from tablewright.sources import records
from tablewright.sources.files import read_parquet_folder, stage_parquet
from tablewright.sources.jdbc import Database
from tablewright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIELDS = ("car_model", "year_of_manufacture", "price", "fuel")
READING_ORDER = ("format_rank", "file_id", "record_no")

EXTRACTED_TABLE = "extracted_cars"
LOADED_TABLE = "ml_car_data"

# Spark's default open cost of 4 MB per file packs only a few small files into each partition.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(2**14)}


def extract_typed_records(parsed: DataFrame) -> DataFrame:
    """Extract typed records from parsed files. An unparseable year or price becomes NULL."""
    year = F.col("year_of_manufacture")
    price = F.col("price")
    return records.explode_records(parsed, FIELDS).withColumns(
        {
            "year_of_manufacture": numbers.parse_integer(year, numbers.WHITE_SPACE),
            "price": numbers.parse_decimal(price, numbers.DECIMAL, numbers.WHITE_SPACE),
        }
    )


def transform_cars(cars: DataFrame) -> DataFrame:
    """Round prices to cents and add ``format_rank`` for ``READING_ORDER``: CSV, JSON, then XML."""
    return cars.withColumns(
        {
            "price": numbers.round_half_even(F.col("price"), 2),
            "format_rank": F.array_position(
                F.lit(list(records.FORMATS)), F.col("format")
            ),
        }
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the files that could not be parsed, with the reason in ``status``."""
    return parsed.filter("status != 'ok'").select("file_id", "file_name", "status")


def load_cars(
    files: DataFrame, warehouse: Warehouse, database: Database | None = None
) -> DataFrame:
    """Extract all records, deduplicate by model keeping the first, and load via a staging folder.

    Both tables are overwritten, so the job is idempotent. They are written to the SQL ``database``
    if given, otherwise to the warehouse that holds the staging folder and the report. Returns the
    loaded table.
    """
    spark = files.sparkSession
    staging_path = warehouse.folder("staging")
    # Each format scans the input separately, so checkpoint it first to open each file only once.
    with configured(spark, _SMALL_FILE_SETTINGS):
        files = checkpoint(files)
    parsed = checkpoint(records.parse_files(files, FIELDS))
    target = database or warehouse
    run_concurrently(
        spark,
        lambda: target.replace(EXTRACTED_TABLE, extract_typed_records(parsed)),
        lambda: write_reports(
            warehouse.folder("reports"), {"unreadable": unreadable(parsed)}
        ),
    )
    extracted = target.read(EXTRACTED_TABLE)
    deduplicated = deduplicate_by_key(
        transform_cars(extracted), ["car_model"], READING_ORDER
    )
    stage_parquet([deduplicated.select(*FIELDS)], staging_path)
    target.replace(LOADED_TABLE, read_parquet_folder(spark, staging_path))
    loaded = target.read(LOADED_TABLE)
    n_extracted, n_loaded, tables = run_concurrently(
        spark, extracted.count, loaded.count, target.tables
    )
    log.info(
        "kept %d of %d records; tables: %s", n_loaded, n_extracted, ", ".join(tables)
    )
    return loaded
