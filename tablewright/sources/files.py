"""File sources and sinks. Paths may be any URI supported by the session's Hadoop configuration."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.columns import text_columns
from tablewright.functions.text import lines
from tablewright.operators.cleaning import cast_columns
from tablewright.operators.inference import with_inferred_types
from tablewright.operators.relational import project, union_all
from tablewright.runtime import map_concurrently, new_scratch_path
from tablewright.sources import storage

Schema = StructType | str

BYTE_ORDER_MARK = "\ufeff"
HEADER_BYTES = 2**14
WHOLE_FILE_BYTES = 2**23

# Standard CSV: quotes inside a field are escaped by doubling, and backslashes are literal.
_CSV_DIALECT = {"escape": '"', "encoding": "UTF-8"}

_CSV_READ = {
    **_CSV_DIALECT,
    # With a sentinel that no file contains, empty fields are NULL but quoted ones stay empty strings.
    "nullValue": "\x00",
    # Validate every file's header instead of assuming that all share the first file's column order.
    "enforceSchema": False,
}

_CSV_WRITE = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def as_schema(schema: Schema) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, either a single file or a directory of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan, so no Python worker starts."""
    schema = as_schema(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Detect line breaks in quoted CSV fields by checking for lines with unbalanced quotes."""
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    return not spark.read.text(path).filter(f"({quote_count_expr}) % 2 = 1").isEmpty()


def _group_paths_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Return the input paths grouped by header line."""

    def read_header(uri: str) -> bytes:
        return next(
            filter(
                None, storage.read_first_bytes(spark, uri, HEADER_BYTES).splitlines()
            ),
            b"",
        )

    uris = sorted(map(unquote, spark.read.text(path).inputFiles()))
    paths_by_header = defaultdict(list)
    for uri, header in zip(uris, map_concurrently(spark, read_header, uris)):
        paths_by_header[header].append(storage.escape_glob(uri))
    paths_by_header.pop(b"", None)
    return list(paths_by_header.values()) if len(paths_by_header) > 1 else [[path]]


def read_csv(
    spark: SparkSession,
    path: str,
    types: Schema | None = None,
    *,
    infer: bool = False,
    missing_in_text: bool = False,
    renames: Mapping[str, str] | None = None,
    multiline: bool | None = False,
) -> DataFrame:
    """Read CSV files into one DataFrame, resolving columns by each file's header.

    Files with the same header are scanned together, and columns missing from a file are NULL.
    Columns listed in ``types`` use the declared type. The rest stay strings unless ``infer`` is
    set, which infers their types across all files in one extra pass. Inference treats tokens such
    as ``NA`` as missing values; in columns that remain strings, it does so only with
    ``missing_in_text``. ``renames`` is applied to the header names first.

    Large files are split across tasks unless ``multiline`` allows line breaks in quoted fields.
    Pass ``None`` to detect multiline records with a quick scan.
    """
    renames = dict(renames or {})
    declared_types = {
        field.name: field.dataType for field in as_schema(types or StructType())
    }
    multiline = _has_multiline_records(spark, path) if multiline is None else multiline
    options = {**_CSV_READ, "header": True, "multiLine": multiline}

    def read_group(paths: list[str]) -> DataFrame:
        schema = StructType()
        for name in spark.read.options(**options).csv(paths).columns:
            schema.add(name, declared_types.get(renames.get(name, name), StringType()))
        return (
            spark.read.options(**options).csv(paths, schema).withColumnsRenamed(renames)
        )

    df = union_all([read_group(paths) for paths in _group_paths_by_header(spark, path)])
    cols_to_infer = text_columns(df, exclude=declared_types) if infer else []
    return with_inferred_types(df, cols_to_infer, missing_in_text=missing_in_text)


def read_csv_columns(
    spark: SparkSession, path: str, schema: Schema, **options: Any
) -> DataFrame:
    """Read only the schema's columns from wide CSV files, without converting the other fields.

    Raises ``ValueError`` if a column is missing from every header. Options are passed to ``read_csv``.
    """
    schema = as_schema(schema)
    return project(read_csv(spark, path, schema, **options), schema.names)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: Schema, *, multiline: bool | None = False
) -> DataFrame:
    """Read headerless CSV files by column position. Values that fail to parse become NULL."""
    multiline = _has_multiline_records(spark, path) if multiline is None else multiline
    return spark.read.options(**_CSV_READ).csv(path, schema, multiLine=multiline)


def write_csv(
    df: DataFrame, path: str, *, mode: str = "overwrite", header: bool = True
) -> None:
    """Write CSV files that round-trip through ``read_csv``, preserving surrounding whitespace."""
    if mode == "overwrite":
        storage.require_replaceable(df.sparkSession, path)
    df.write.options(**_CSV_WRITE).csv(path, mode=mode, header=header)


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a single CSV file with a header to a new directory and return the file's path.

    One task writes all rows, so this is intended for reports and samples used by other tools.
    """
    spark = df.sparkSession
    write_csv(df.repartition(1), folder, mode="errorifexists")
    [part_file] = storage.find(spark, folder, "part-*")
    storage.rename(spark, part_file, f"{folder}/{file_name}")
    return f"{folder}/{file_name}"


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files. Large files are split across tasks."""
    return spark.read.json(path, schema)


def read_xml_rows(
    spark: SparkSession, path: str, schema: Schema, row_tag: str = "row"
) -> DataFrame:
    """Read flat ``row_tag`` elements from XML files, which do not need to fit in memory.

    Fields are read as strings and then cast, so an invalid value makes only that field NULL.
    """
    types = {field.name: field.dataType.simpleString() for field in as_schema(schema)}
    string_schema = StructType([StructField(name, StringType()) for name in types])
    raw_df = spark.read.xml(
        path, rowTag=row_tag, schema=string_schema, ignoreSurroundingSpaces=False
    )
    return cast_columns(raw_df, types)


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory with schema merging. Columns missing from a file are NULL."""
    return spark.read.parquet(path, mergeSchema=True)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back so that later steps use the stored data."""
    stage_parquet([df], path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame as Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet is columnar, so later scans benefit from column pruning.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "rows"))


def stage_parquet(dfs: Sequence[DataFrame], path: str) -> None:
    """Overwrite a staging directory with the DataFrames, each written with its own schema."""
    storage.require_replaceable(dfs[0].sparkSession, path)
    for index, df in enumerate(dfs):
        df.write.parquet(path, mode="append" if index else "overwrite")


def _decode_file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    """Decode the percent-encoded file name reported by Spark into a ``file_name`` column."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _require_no_hidden_files(spark: SparkSession, folder: str, pattern: str) -> None:
    for uri in storage.list_hidden_files(spark, folder):
        if fnmatchcase(uri.rpartition("/")[2], pattern):
            raise OSError(
                f"Spark cannot read {uri}; give it a name that starts with no _ or dot"
            )


def _read_large_file_lines(
    spark: SparkSession, uris: Sequence[str], marked: bool
) -> DataFrame:
    """Read large files by line. If ``marked``, restore the byte order mark that Spark strips."""
    df = spark.read.text([storage.escape_glob(uri) for uri in uris])
    line = F.col("value")
    if marked:
        df = df.select(
            "value", "_metadata", F.monotonically_increasing_id().alias("place")
        )
        split_window = Window.partitionBy(
            "_metadata.file_path", "_metadata.file_block_start"
        )
        is_first_in_split = F.col("place") == F.min("place").over(split_window)
        is_first_in_file = is_first_in_split & (
            F.col("_metadata.file_block_start") == 0
        )
        line = F.when(
            is_first_in_file, F.concat(F.lit(BYTE_ORDER_MARK), line)
        ).otherwise(line)
    return df.select(_decode_file_name(), line.alias("line"))


def read_lines(
    spark: SparkSession, folder: str, pattern: str = "*", *, stream: bool = False
) -> DataFrame:
    """Recursively read files into ``file_name`` and ``line`` rows, including blank lines.

    Text is preserved as is, including a leading byte order mark (U+FEFF). Batch reads split large
    files across tasks, while streaming reads load each file whole. Raises ``OSError`` if a hidden
    file matches ``pattern``, since Spark would silently skip it.
    """
    _require_no_hidden_files(spark, folder, pattern)
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    whole_files_df = (spark.readStream if stream else spark.read).text(
        folder, wholetext=True, **options
    )
    line_cols = [_decode_file_name(), F.explode(lines(F.col("value"))).alias("line")]
    if stream:
        return whole_files_df.select(line_cols)
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    bom = BYTE_ORDER_MARK.encode()
    large_files_df = (
        spark.read.format("binaryFile").load(folder, **options).filter(is_large)
    )
    uris = [row.path for row in large_files_df.select("path").collect()]
    uris_by_bom = defaultdict(list)
    prefixes = map_concurrently(
        spark, lambda uri: storage.read_first_bytes(spark, uri, len(bom)), uris
    )
    for uri, prefix in zip(uris, prefixes):
        uris_by_bom[prefix == bom].append(uri)
    line_dfs = [
        _read_large_file_lines(spark, group_uris, has_bom)
        for has_bom, group_uris in uris_by_bom.items()
    ]
    return union_all([whole_files_df.filter(~is_large).select(line_cols), *line_dfs])


def _list_input_files(df: DataFrame) -> list[str]:
    """Fetch ``inputFiles`` in bulk to avoid two JVM calls per file. Relies on URIs having no spaces."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [uri for uri in uris.mkString(" ").split(" ") if uri]


def read_whole_files(
    spark: SparkSession, folder: str, *, stream: bool = False
) -> DataFrame:
    """Recursively read each file into one row of ``file_id``, ``file_name`` and ``content``.

    The ID is the file's path, so it sorts in listing order. Invalid UTF-8 bytes are replaced
    rather than failing the read. Spark's scan skips empty and hidden files, so batch reads add
    them back, with NULL content for hidden files. Streaming reads skip empty files and raise
    ``OSError`` at startup if a hidden file is present.
    """
    reader = (
        (spark.readStream if stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    binary_df = reader.load(folder, recursiveFileLookup=True)
    files_df = binary_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        _decode_file_name(),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    if stream:
        _require_no_hidden_files(spark, folder, "*")
        return files_df
    listed_files = [
        (uri.replace(":///", ":/", 1),) for uri in _list_input_files(binary_df)
    ]
    empty_files_df = inline_table(spark, listed_files, "file_id STRING").join(
        files_df, "file_id", "left_anti"
    )
    empty_files_df = empty_files_df.select(
        "file_id", _decode_file_name(F.substring_index("file_id", "/", -1))
    )
    hidden_files = [
        (uri, uri.rpartition("/")[2])
        for uri in storage.list_hidden_files(spark, folder)
    ]
    hidden_files_df = inline_table(
        spark, hidden_files, "file_id STRING, file_name STRING"
    )
    return union_all(
        [files_df, empty_files_df.withColumn("content", F.lit("")), hidden_files_df]
    )


def write_lines(
    df: DataFrame, line: Column, path: str, *, mode: str = "errorifexists"
) -> None:
    """Write one text line per row. By default, fail if the directory already exists."""
    df.select(line).write.mode(mode).text(path)
