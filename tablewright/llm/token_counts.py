"""Incrementally maintained token totals for a changing corpus.

Each change is a signed delta row: an insert adds a document's counts, a delete subtracts them, and
an update does both. Totals are additive, so a batch is applied without recounting the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.columns import utf8_bytes
from tablewright.llm.tasks import WorkerCachedModel, blocks, flatten_binary_array
from tablewright.llm.tokenizing import Tokenizer
from tablewright.sources.commits import Commit, CommitLog
from tablewright.sources.files import inline_table

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source STRING, lang STRING, tokenizer STRING, n_docs LONG, n_tokens LONG, n_bytes LONG"
_COUNTS_SCHEMA = "doc_id LONG, source STRING, lang STRING, tokenizer STRING, n_tokens LONG, n_bytes LONG"


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: WorkerCachedModel[Tokenizer]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "source", "lang")},
                "tokenizer": pa.repeat(tokenizer.value.version, len(batch)),
                "n_tokens": np.diff(tokenizer.value.encode(batch["text"])[1]),
                "n_bytes": np.diff(flatten_binary_array(batch["text"])[1]),
            }
        )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the tokens and bytes of each document.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes``. The
    ``tokenizer`` column holds the vocabulary's file name and content hash. NULL or empty text has
    zero tokens. Every row is counted, including those with a NULL or duplicate id. Other columns
    are ignored, and empty input produces an empty result.
    """
    dimension_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    input_df = docs.select(
        F.col("doc_id").cast("long"), *dimension_cols, utf8_bytes().alias("text")
    )
    return input_df.mapInArrow(
        partial(
            _count_batch_tokens,
            tokenizer=WorkerCachedModel(docs.sparkSession, tokenizer),
        ),
        _COUNTS_SCHEMA,
    )


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    measure_exprs = [
        f"{sign} * bigint(coalesce({name}, 0)) AS {name}" for name in MEASURES[1:]
    ]
    return counts.selectExpr(*DIMENSIONS, f"bigint({sign}) AS n_docs", *measure_exprs)


def inserts(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their ``count_tokens`` rows."""
    return _signed(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _signed(counts, -1)


def compute_count_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that update documents' counts, and possibly their source or language."""
    return deletes(old_counts).unionByName(inserts(new_counts))


def _sum_measures() -> list:
    return [F.sum(name).alias(name) for name in MEASURES]


class TokenLedger:
    """Persisted document, token and byte totals by source, language and tokenizer version.

    A NULL source or language forms its own group, a NULL count is treated as zero, and groups
    whose totals are all zero are dropped. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._log = CommitLog(spark, path)

    def _totals(self, commit: Commit) -> DataFrame:
        if not commit.number:
            return inline_table(self._spark, [], _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            self._log.location(commit.state["totals"])
        )

    def totals(self) -> DataFrame:
        """Return the totals as of the latest commit."""
        return self._totals(self._log.latest())

    def rollup(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Aggregate the totals by tokenizer and, optionally, ``source`` and/or ``lang``."""
        return self.totals().groupBy(*group_cols, "tokenizer").agg(*_sum_measures())

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Atomically apply a batch of deltas and return whether the batch was new.

        An already committed ``batch_id`` is skipped without reading its data, so retrying a job or
        micro-batch is idempotent. Raises ``ValueError`` if the batch subtracts more than a group's
        total. Deltas are partially aggregated within each task, so a hot source causes no skew.
        """
        if self._log.holds(batch_id):
            return False
        last_commit = self._log.latest()
        folder = self._log.new_folder()
        combined_df = self._totals(last_commit).unionByName(
            deltas.select(*DIMENSIONS, *MEASURES)
        )
        totals_df = combined_df.groupBy(*DIMENSIONS).agg(*_sum_measures())
        totals_df.filter("(n_docs, n_tokens, n_bytes) != (0L, 0L, 0L)").write.parquet(
            self._log.location(folder)
        )
        staged_df = self._totals(Commit(last_commit.number + 1, {"totals": folder}))
        if invalid_rows := staged_df.filter(
            "n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0"
        ).take(1):
            raise ValueError(
                f"batch {batch_id} removes what was never added: {invalid_rows[0]}"
            )
        self._log.commit(last_commit, {"totals": folder}, batch_id)
        return True
