from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deletes,
    inserts,
    compute_count_deltas,
)
from tablewright.llm.tokenizing import load_tokenizer, vocabulary_file
from tablewright.sources import storage
from tests.llm.brute_force import to_bytes, merging_encoder
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

COUNTS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_tokens INT, n_bytes INT"
)
ROWS = [
    ("web", "en", "v1", 10, 40),
    ("web", "en", "v1", 10, 40),
    ("web", "en", "v2", 8, 40),
    ("web", None, "v1", 5, 9),
    (None, "de", "v1", None, None),
]


def test_counts_tokens_in_edge_case_and_long_documents(corpus):
    ranks_file = "byte_bpe_50k.tiktoken"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 999) * 330]),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = corpus(rows).withColumns({"source": F.lit("web"), "lang": F.lit(None)})
    tokenizer = load_tokenizer(vocabulary_file(ranks_file))
    encode = merging_encoder(ranks_file).encode_ordinary
    group_key = ("web", None, tokenizer.version)
    expected = [
        (doc_id, *group_key, len(encode(text or "")), len(to_bytes(text)))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(docs_df, tokenizer), expected)


def test_ledger_applies_inserts_deletes_and_updates_exactly_once(
    spark, table, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path))
    assert_rows(ledger.totals(), [])
    updates_df = compute_count_deltas(
        table(ROWS[3:4], COUNTS_SCHEMA),
        table([("web", "en", "v1", 7, 9)], COUNTS_SCHEMA),
    )
    batches = {
        "first": inserts(table(ROWS, COUNTS_SCHEMA)),
        "nothing": inserts(table([], COUNTS_SCHEMA)),
        "a/b*": deletes(table(ROWS[:1], COUNTS_SCHEMA)),
        "moved": updates_df,
    }
    assert all(
        ledger.commit(batch_id, changes_df) for batch_id, changes_df in batches.items()
    )
    reopened_ledger = TokenLedger(spark, str(tmp_path))
    assert not any(
        reopened_ledger.commit(batch_id, changes_df)
        for batch_id, changes_df in batches.items()
    )
    expected = [("web", "en", "v1", 2, 17, 49), ("web", "en", "v2", 1, 8, 40)]
    assert_rows(reopened_ledger.totals(), [*expected, (None, "de", "v1", 1, 0, 0)])
    assert_rows(reopened_ledger.rollup(), [("v1", 3, 17, 49), ("v2", 1, 8, 40)])


def test_failed_commit_leaves_ledger_unchanged_and_can_be_retried(
    spark, table, tmp_path, monkeypatch
):
    def fail_rename(*_):
        raise OSError("stopped before the commit")

    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = table(ROWS[:1], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_rename)
        ledger.commit("batch", inserts(counts_df))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("batch", deletes(counts_df))
    assert ledger.commit("batch", inserts(counts_df))
    assert_rows(ledger.totals(), [("web", "en", "v1", 1, 10, 40)])
