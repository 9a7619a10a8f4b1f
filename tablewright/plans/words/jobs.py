"""Word count jobs for a directory of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import lines
from tablewright.operators.words import count_words
from tablewright.runtime import checkpoint
from tablewright.sources.files import read_lines, write_lines

EXTENSION = ".txt"


def read_text_folder(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read a directory's text files as one row per line. Batch reads split large files across tasks."""
    return read_lines(spark, folder, f"*{EXTENSION}", stream=stream)


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Filter to text files and explode each file's ``content`` into one row per line."""
    text_files_df = files_df.filter(F.col("file_name").endswith(EXTENSION))
    return text_files_df.select(F.explode(lines(F.col("content"))).alias("line"))


def count_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write tab-separated word counts to a new directory and return the counts."""
    counts_df = checkpoint(count_words(read_text_folder(spark, source)))
    write_lines(counts_df, F.concat_ws("\t", "word", "n"), output)
    return counts_df
