"""Queries over the table ``car_files``, which holds one whole file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.inference import infer_types
from tablewright.plans.cars.jobs import FIELDS, extract_typed_records
from tablewright.sources import records
from tablewright.sources.files import read_table


def _read_car_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "car_files")


def _scan(files: DataFrame, file_format: str) -> DataFrame:
    parsed = records.parse_files(files, FIELDS, [file_format])
    return extract_typed_records(parsed).drop("format")


def car_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the CSV files into typed records, using each file's own header."""
    return _scan(_read_car_files(spark, sf_dir), "csv")


def car_json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the JSON files into typed records, accepting single-line and multiline objects."""
    return _scan(_read_car_files(spark, sf_dir), "json")


def car_xml_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the XML files into typed records, one per child of the root regardless of its tag."""
    return _scan(_read_car_files(spark, sf_dir), "xml")


def car_folder_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parse status and record count of each file."""
    return records.audit_files(
        records.parse_files(_read_car_files(spark, sf_dir), FIELDS[:1])
    )


def car_csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer one schema across all CSV files, with the counts supporting each column's type."""
    cells = records.explode_csv_cells(
        records.filter_by_format(_read_car_files(spark, sf_dir), "csv")
    )
    inferred = infer_types(
        cells,
        F.expr("count_if(coalesce(record_no, 1) = 1) AS n_files"),
        F.expr("count_if(record_no IS NULL) AS header_only"),
    )
    return inferred.withColumn("n_missing", F.expr("n_missing - header_only")).drop(
        "header_only"
    )
