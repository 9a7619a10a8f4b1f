from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.lines import LineDedupRule, LineHashStore, drop_common_lines
from tests.llm.brute_force import remove_common_lines
from tests.llm.conftest import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, get_executed_plan

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
FOOTER = "Subscribe to our letters"


def test_line_dedup_handles_normalisation_thresholds_and_edge_cases(corpus, scattered):
    rare_line = "found in two documents only"
    accented_line = "École élémentaire Ouverte"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{FOOTER}\nown\n \t{FOOTER.upper()}\r\n",
        f"{FOOTER}\xa0\n{rare_line}\n{rare_line}\n{rare_line}",
        f"{rare_line}\n{accented_line}",
        accented_line.replace("O", "o"),
        f"{accented_line}\n{accented_line.lower()}",
        accented_line.lower(),
        *["🙂" * 19 + "\n" + "🙂" * 20] * 3,
        "\n".join([FOOTER, "x"] * 60_000),
    ]
    rows = [
        *enumerate(texts),
        (40, FOOTER),
        (40, FOOTER),
        (40, f"a\n{FOOTER}"),
        (None, FOOTER),
    ]
    rows += [(99, f"{FOOTER}\n{FOOTER}"), *[(50, "one document in three rows")] * 3]
    docs_df = corpus(rows).withColumn("n_lines", F.lit("replaced"))
    cleaned_df = drop_common_lines(docs_df, batches=3)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    assert not any(
        operator in get_executed_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert_rows(cleaned_df.select(RESULT_COLUMNS), remove_common_lines(rows))


def test_store_compacts_unordered_batches_and_ignores_replays(spark, corpus, tmp_path):
    rng = random.Random(0)
    rule = LineDedupRule(min_chars=5, min_docs=2)
    lines = [generate_text(seed, 4) for seed in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=4)))
        for doc_id in rng.sample(range(99), 30)
    ]
    tables_before = spark.catalog.listTables()
    level_sizes = []
    for batch in (0, 1, 1, 2, 3, 4):
        store = LineHashStore(spark, str(tmp_path), rule, fanout=2, buckets=2)
        store.add(f"batch {batch}", corpus(rows[batch::5]))
        level_sizes.append(list(map(len, store.levels())))
    assert level_sizes == [[1], [0, 1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert_rows(
        store.clean(corpus(rows)).select(RESULT_COLUMNS),
        remove_common_lines(rows, 5, 2),
    )
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(ValueError, match="rule"):
        LineHashStore(spark, str(tmp_path))


def test_anti_join_excludes_known_common_lines_without_shuffling_stored_runs(
    spark, corpus, tmp_path
):
    store = LineHashStore(spark, str(tmp_path))
    store.add("late ids", corpus([(doc_id, FOOTER) for doc_id in (7, 8, 9)]))
    store.add("early ids", corpus([(1, f"{FOOTER}\n{generate_text(1, 9)}")]))
    [[_, second_run]] = store.levels()
    entries_df = spark.read.parquet(str(tmp_path / second_run))
    assert_rows(entries_df.select("docs", "keeper"), [(1, 1)])
    plan = get_executed_plan(store.unsettled(entries_df))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange") == 1
