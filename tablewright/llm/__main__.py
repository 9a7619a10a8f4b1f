"""CLI for corpus jobs: ``python -m tablewright.llm <job> --input <table> --output <folder>``.

Tables are stored as Parquet. Jobs never overwrite existing data.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.llm import (
    bit_slices,
    bpe,
    contamination,
    languages,
    lines,
    passages,
    quality,
    simhash,
    token_counts,
    token_files,
)
from tablewright.llm.tokenizing import load_tokenizer
from tablewright.runtime import build_session
from tablewright.sources.steps import keep

_OPTIONS = {
    "input": {"required": True, "help": "the table to read"},
    "output": {"required": True, "help": "where to write"},
    "vocabulary": {"required": True, "help": "the tokenizer's file on this machine"},
    "end-id": {"required": True, "type": int, "help": "the id that ends each document"},
    "benchmark": {"required": True, "help": "table of item_id and text"},
    "labels": {"required": True, "help": "table of doc_id and quality"},
    "queries": {"required": True, "help": "table of vec_id and embedding"},
    "k": {"default": 5, "type": int, "help": "matches per query"},
    "batch": {
        "required": True,
        "help": "a name for this batch; one already counted is skipped",
    },
    "withdraw": {
        "action": "store_true",
        "help": "subtract the documents instead of adding them",
    },
}


def identify_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a language classifier on labelled documents and predict each document's language."""
    return languages.identify_languages(docs, languages.fit_languages(docs))


def score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality model on labelled documents and score every document."""
    features_df = keep(quality.document_statistics(docs))
    model = quality.fit_quality(
        features_df, docs.sparkSession.read.parquet(args.labels)
    )
    return features_df.select("doc_id", quality.quality_score(model).alias("score"))


def drop_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines shared by many documents."""
    return lines.drop_common_lines(docs)


def drop_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once."""
    return passages.remove_repeated_passages(docs)


def drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return contamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode the documents into a table of token ids using a BPE rank file."""
    return bpe.encode_documents(docs, bpe.BytePairCodec(args.vocabulary))


def write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Encode the documents into flat binary files."""
    token_files.write_token_files(
        docs, load_tokenizer(args.vocabulary), args.output, args.end_id
    )


def count_tokens(docs: DataFrame, args: Namespace) -> None:
    """Commit a batch's token counts to the ledger at --output and show the totals."""
    counts_df = token_counts.count_tokens(docs, load_tokenizer(args.vocabulary))
    to_deltas = token_counts.deletes if args.withdraw else token_counts.inserts
    ledger = token_counts.TokenLedger(docs.sparkSession, args.output)
    ledger.commit(args.batch, to_deltas(counts_df))
    ledger.rollup().show(truncate=False)


def search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k input embeddings by inner product for each query."""
    queries_df = bit_slices.quantise_vectors(
        vectors.sparkSession.read.parquet(args.queries)
    )
    return bit_slices.search(
        bit_slices.build_index(bit_slices.quantise_vectors(vectors)), queries_df, args.k
    )


_JOBS = {
    identify_languages: (),
    score_quality: ("labels",),
    drop_lines: (),
    drop_passages: (),
    drop_near_duplicates: (),
    decontaminate: ("benchmark",),
    encode: ("vocabulary",),
    write_tokens: ("vocabulary", "end-id"),
    count_tokens: ("vocabulary", "batch", "withdraw"),
    search: ("queries", "k"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tablewright.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = build_session(f"tablewright {args.job.__name__}")
    if (result_df := args.job(spark.read.parquet(args.input), args)) is not None:
        result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
