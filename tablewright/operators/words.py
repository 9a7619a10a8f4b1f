"""Word counts over tokenized text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.functions.text import tokens


def count_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Count occurrences (``n``) of each ``word``, preserving case, punctuation and empty tokens.

    Counts are partially aggregated before the shuffle, so frequent words cause no skew. Also works
    on streaming DataFrames.
    """
    words = lines.select(F.explode(tokens(column(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))
