"""Fixtures and helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.runtime import configured

# Column names that the operators also use, added to test inputs to expose name collisions.
COLLIDING_COLUMN_NAMES = (
    """key row id variant start end hash place places lines line spans found fingerprint
    statistics label draw copies anchor n_tokens""".split()
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "é", "ob", "ni", "dra"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İstanbul ÉCOLE straße 日本語 🙂🙂 a\x00b \xa0  x　 y\x85 z\x1c w",
    "it's they'll <|endoftext|>   spaced\n\n\nout, 12345.67.  ",
]


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def scattered(spark):
    """Disable AQE coalescing and broadcast joins so even small inputs shuffle across tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def corpus(table):
    """Return a factory that builds a DataFrame from (id, text) pairs, plus colliding columns."""

    def build_corpus(rows):
        docs_df = table(rows, "doc_id LONG, text STRING").coalesce(2)
        return docs_df.withColumns(
            dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
        )

    return build_corpus
