from __future__ import annotations

import random

from tablewright.llm import contamination
from tests.llm.brute_force import find_contamination
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

ITEM_SCHEMA = "item_id LONG, text STRING"

TEN_SHINGLES = [f"w{n}" for n in range(14)]
ITEMS = [
    (1, " ".join(TEN_SHINGLES)),
    (2, generate_text(2, 300)),
    (2, generate_text(2, 300)),
    (3, "two words"),
]
ITEMS += [(4, None), (5, ""), (None, generate_text(6, 30))]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, f"{generate_text(10, 90_000)} {ITEMS[0][1]} {generate_text(11, 90_000)}"),
    (11, " ".join(TEN_SHINGLES[:12])),
    (12, " ".join(TEN_SHINGLES[:11])),
    (13, "!!\n".join(TEN_SHINGLES).upper()),
    (
        14,
        f"{generate_text(2, 300)[1000:]} {generate_text(12, 500)} {generate_text(2, 300)[:1000]} {ITEMS[0][1]}",
    ),
    (14, generate_text(13, 50)),
    (15, generate_text(6, 30)),
    (15, generate_text(6, 30)),
    (None, generate_text(6, 30)),
    (None, generate_text(14, 30)),
]


def test_full_recall_at_threshold_across_sizes():
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, rng.choice([6, 9, 14, 30, 80, 400])))
        for item_id in range(120)
    ]
    docs = []
    for item_id, text in items:
        words = text.split()
        excerpt = " ".join(words[: len(words) - (len(words) - 4) // 5])
        docs.append(
            (
                item_id,
                f"{generate_text(-item_id - 1000, rng.choice([0, 50, 3000]))} {excerpt}",
            )
        )
    index = contamination.ItemIndex(
        [(item_id, text.encode()) for item_id, text in items], 5, 0.8, 1e-9
    )
    matches = [
        (doc_id, *match.values())
        for doc_id, text in docs
        for match in index.matches(text.encode())
    ]
    assert sorted(matches) == sorted(find_contamination(docs, items)) and len(
        matches
    ) == len(items)
    assert not index.candidates(
        contamination.shingle_hashes(generate_text(9999, 3000).encode(), 5)
    )


def test_only_quoted_item_matches_when_items_share_a_prefix():
    items = [
        (item_id, f"which of the following is {generate_text(item_id, 20)}".encode())
        for item_id in range(2000)
    ]
    index = contamination.ItemIndex(items, 5, 0.8, 1e-9)
    assert index.matches(b"quiz: " + items[7][1]) == [
        {"item_id": 7, "containment": 1.0}
    ]


def test_signature_bits_increase_with_doc_size_and_decrease_with_item_size():
    def count_bits(doc_size, item_size):
        return contamination.signature_bits(doc_size, item_size, 0.8, 1e-9)

    assert count_bits(2**15, 8) > count_bits(2**9, 8) and count_bits(
        2**15, 8
    ) > 15 > count_bits(2**15, 256)


def test_handles_edge_cases_when_benchmark_is_indexed_in_batches(corpus, table):
    items_df = table(ITEMS, ITEM_SCHEMA)
    result_df = contamination.find_contamination(
        corpus(DOCS), items_df, index_bytes=999
    )
    expected = find_contamination(DOCS, ITEMS)
    assert {row[0] for row in expected} == {4, 10, 11, 13, 14, 15, None}
    assert_rows(result_df, expected)


def test_flags_and_drops_rows_by_text_regardless_of_id(corpus, table):
    docs_df = corpus(DOCS)
    items_df = table(ITEMS, ITEM_SCHEMA)
    containments = [
        [score for *_, score in find_contamination([doc], ITEMS)] for doc in DOCS
    ]
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=0))
        for (doc_id, _), scores in zip(DOCS, containments)
    ]
    assert_rows(contamination.flag_contamination(docs_df, items_df), expected)
    clean_df = contamination.drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [doc for doc, scores in zip(DOCS, containments) if not scores],
    )


def test_empty_benchmark_drops_no_rows(corpus, table):
    assert (
        contamination.drop_contaminated(
            corpus(DOCS[:5]), table([], ITEM_SCHEMA)
        ).count()
        == 5
    )
