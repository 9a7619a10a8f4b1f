"""Corpus queries over a directory of ``<table>.parquet`` files. Long outputs are hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bit_slices
from tablewright.llm.bpe import BytePairCodec, encode_documents
from tablewright.llm.contamination import flag_contamination
from tablewright.llm.languages import fit_languages, identify_languages
from tablewright.llm.lines import drop_common_lines
from tablewright.llm.passages import remove_repeated_passages
from tablewright.llm.quality import document_statistics, fit_quality, quality_score
from tablewright.llm.simhash import near_duplicate_groups
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizing import load_tokenizer, vocabulary_file
from tablewright.runtime import new_scratch_path, spread
from tablewright.sources.files import read_table
from tablewright.sources.steps import keep

ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

END_ID = 0
NEIGHBOURS = 5
QUERY_STEP = 50
FOLDS = 5
QUALITY_THRESHOLD = 0.3


def held_out() -> Column:
    """Return a predicate for the 20% holdout set excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's location and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary_path = vocabulary_file(ENGLISH_VOCABULARY)
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(docs, load_tokenizer(vocabulary_path), path, END_ID)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    codec = BytePairCodec(vocabulary_file(MULTILINGUAL_RANKS))
    return encode_documents(
        _read_documents(spark, sf_dir), codec, packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages; return removal counts and a hash of each cleaned text."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbors among all embeddings for every 50th embedding."""
    quantized_df = bit_slices.quantise_vectors(read_table(spark, sf_dir, "embeddings"))
    queries_df = quantized_df.filter(F.col("vec_id") % QUERY_STEP == 0)
    return bit_slices.search(
        bit_slices.build_index(quantized_df), queries_df, NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and coverage."""
    return flag_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines; return total and dropped line counts and a hash of each cleaned text."""
    return drop_common_lines(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    features_df = keep(document_statistics(_read_documents(spark, sf_dir)))
    model = fit_quality(
        features_df, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return features_df.select(
        "doc_id", held_out().alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout documents."""
    model = fit_languages(read_table(spark, sf_dir, "documents").filter(~held_out()))
    return identify_languages(_read_documents(spark, sf_dir), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )
