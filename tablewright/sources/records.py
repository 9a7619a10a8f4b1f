"""Parse records from a landing folder of CSV, JSON and XML files, loaded as one row per file.

Spark's file sources assume one schema for all files and do not track record positions. Reading
whole files allows a different column order per file, preserves record positions, and lets a
malformed file be reported instead of failing the job. The input is any DataFrame with ``file_id``,
``file_name`` and ``content`` columns, such as the output of ``files.read_whole_files``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import union_all
from tablewright.sources.parsers import nested_records, parse_column

FORMATS = ("csv", "json", "xml")

_RECORDS_TYPE = "array<array<string>>"
_CSV_CELL_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def filter_by_format(files_df: DataFrame, file_format: str) -> DataFrame:
    """Return the files whose extension exactly matches ``file_format``."""
    return files_df.filter(F.col("file_name").endswith(f".{file_format}"))


def _split_csv_rows(content: Column) -> Column:
    """Split the non-empty lines of a CSV file into arrays of cells, preserving quotes."""
    lines = F.array_remove(F.split(content, r"\r?\n"), "")
    return F.transform(
        lines,
        lambda line: F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)
        ),
    )


def _unquote_sql(cell: str) -> str:
    unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""if({cell} LIKE '"%"', {unquoted}, {cell})"""


def _with_header(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (column names) and ``rows`` (raw data cells)."""
    return files_df.withColumn("rows", _split_csv_rows(F.col("content"))).selectExpr(
        "* EXCEPT (content, rows)",
        f"transform(get(rows, 0), cell -> {_unquote_sql('cell')}) AS header",
        "slice(rows, 2, size(rows)) AS rows",
    )


def _parse_csv(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    positions = F.array(
        *[(F.array_position("header", name) - 1).cast("int") for name in fields]
    )
    # Explode a single-element array so the header lookup runs once per file, not once per record.
    indexed_df = _with_header(files_df).withColumn(
        "places", F.explode(F.array(positions))
    )
    record_sql = f"transform(places, place -> {_unquote_sql('get(row, place)')})"
    return indexed_df.selectExpr(
        "* EXCEPT (header, rows, places)",
        f"transform(rows, row -> {record_sql}) AS records",
    )


def parse_files(
    files_df: DataFrame,
    fields: Sequence[str],
    formats: Sequence[str] = (*FORMATS, "other"),
) -> DataFrame:
    """Return one row per file in ``formats``, with its ``format``, ``status`` and ``records``.

    Each record is an array of raw field strings. The status is ``ok``, ``empty`` (no records),
    ``malformed`` (invalid JSON or XML anywhere in the file), ``ignored`` (unsupported format) or
    ``unreadable`` (listed with NULL content).
    """
    extension = F.regexp_extract("file_name", rf"\.({'|'.join(FORMATS)})\z", 1)
    files_df = files_df.select(
        "file_id",
        "file_name",
        F.when(extension != "", extension).otherwise("other").alias("format"),
        (F.col("content") == "").alias("blank"),
        F.coalesce("content", F.lit("")).alias("content"),
    )
    dfs = []
    if "csv" in formats:
        dfs.append(_parse_csv(files_df.filter("format = 'csv'"), fields))
    if nested_formats := {"json", "xml"}.intersection(formats):
        nested_df = files_df.filter(F.col("format").isin(nested_formats))
        parse = partial(nested_records, fields=list(fields))
        dfs.append(
            parse_column(
                nested_df, ["content", "format"], parse, "records", _RECORDS_TYPE
            )
        )
    if "other" in formats:
        dfs.append(
            files_df.filter("format = 'other'").select("file_id", "file_name", "format")
        )
    status_sql = """CASE
        WHEN format = 'other' THEN 'ignored'
        WHEN blank IS NULL THEN 'unreadable'
        WHEN records IS NULL AND NOT blank THEN 'malformed'
        WHEN array_size(records) > 0 THEN 'ok'
        ELSE 'empty' END AS status"""
    return union_all(dfs).selectExpr(
        "file_id", "file_name", "format", status_sql, "records"
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each parsed file with its status and record count (``n_records``)."""
    return parsed_df.selectExpr(
        "* EXCEPT (records)", "bigint(coalesce(array_size(records), 0)) AS n_records"
    )


def explode_records(parsed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode parsed files into one row per record, numbered from 1 within each file.

    Fields are strings; empty strings become NULL.
    """
    df = parsed_df.select(
        "file_id", "format", F.posexplode("records").alias("index", "cells")
    )
    return df.select(
        "file_id",
        "format",
        (F.col("index") + 1).alias("record_no"),
        *[
            F.expr(f"nullif(cells[{index}], '')").alias(name)
            for index, name in enumerate(fields)
        ],
    )


def explode_csv_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot CSV files into one row per ``cell``, taking ``column_name`` from each file's header.

    ``record_no`` is 1-based. A header-only file produces one row per column name with a NULL
    ``record_no``.
    """
    columns = "transform(array_distinct(header), name -> (name, array_position(header, name) - 1))"
    return (
        _with_header(files_df.select("content"))
        .selectExpr(f"{columns} AS columns", "rows")
        .selectExpr("columns", "posexplode_outer(rows) AS (index, row)")
        .selectExpr("index", "row", "inline(columns) AS (column_name, place)")
        .selectExpr(
            "column_name",
            "index + 1 AS record_no",
            f"{_unquote_sql('get(row, int(place))')} AS cell",
        )
    )
