"""Pipeline from raw documents to token ids: language ID, deduplication, decontamination, encoding.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, including extra columns of any name.
Texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import BytePairCodec, encode_documents
from tablewright.llm.contamination import drop_contaminated
from tablewright.llm.languages import drop_unidentified, fit_languages
from tablewright.llm.lines import drop_common_lines
from tablewright.llm.queries import MULTILINGUAL_RANKS, held_out
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.tokenizing import vocabulary_file
from tablewright.runtime import spread
from tablewright.sources.files import read_table
from tablewright.sources.steps import keep, steps


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is NULL, has no letters or is ambiguous between languages.

    The model is trained on the ``lang`` labels; without labels, no text counts as ambiguous. Rows
    with a NULL id or label and duplicate rows are classified by their text like any other row.
    """
    return drop_unidentified(spread(docs), fit_languages(docs.filter(~held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents and update ``n_chars``.

    A shared line is kept in the document with the largest id; rows with the same id count as one
    document. No rows are dropped, even if left empty. Rows with a NULL id or text are unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("row")
    cleaned_df = drop_common_lines(docs.select("doc_id", "text", other_columns))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updates = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned_df.select(
        [updates.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, ordering NULL ids last.

    NULL and empty texts form a single group. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked independently, regardless of its id. NULL and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether its text round-trips (``lossless``).

    Every row is encoded, regardless of its id. NULL or empty text produces no token ids.
    """
    codec = BytePairCodec(vocabulary_file(MULTILINGUAL_RANKS))
    return encode_documents(spread(docs), codec, decoded=True).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with steps(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
