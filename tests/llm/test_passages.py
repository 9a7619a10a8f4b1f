from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.passages import remove_repeated_passages
from tablewright.llm.suffix_array import sort_suffixes
from tests.llm.brute_force import without_repeats
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

repetitive_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes)


@settings(deadline=None, max_examples=300)
@given(repetitive_bytes, st.none() | st.integers(1, 30))
def test_sorts_and_buckets_suffixes_to_given_depth(data, depth):
    suffix_array, bucket_starts = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start:][:depth] for start in range(len(data))]
    assert sorted(suffix_array) == list(range(len(data)))
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert bucket_starts.tolist() == [
        sorted(prefixes).index(prefix) for prefix in prefixes
    ]


def test_handles_edge_cases_boundaries_and_overlaps(corpus):
    at_threshold, below_threshold, duplicate, split_text = (
        generate_text(seed, 200).replace("é", "e") for seed in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold[:200]}>",
        f"[{at_threshold[:200]}]",
        f"<{below_threshold[:199]}>",
        f"[{below_threshold[:199]}]",
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "a" * 200,
        "b" * 201,
        "日本語" * 9000,
        f"é{generate_text(5, 60)}é",
        f"ĩ{generate_text(5, 60)}è",
        f"{generate_text(6, 20_000)} {generate_text(7, 50)} {generate_text(8, 20_000)} {generate_text(7, 50)}",
    ]
    docs = [
        *enumerate(texts),
        (50, duplicate),
        (50, duplicate),
        (50, generate_text(9, 70)),
        (None, duplicate[:300] + "!"),
    ]
    docs.append((None, generate_text(10, 70)))
    assert_rows(remove_repeated_passages(corpus(docs)), without_repeats(docs, 200))


def test_removes_very_long_duplicate_passages(corpus):
    long_text = generate_text(0, 300_000)
    n_bytes = len(long_text.encode())
    expected = [
        (1, n_bytes, [(0, n_bytes)], b""),
        (2, n_bytes + 2, [(1, n_bytes + 1)], b"<>"),
    ]
    assert_rows(
        remove_repeated_passages(corpus([(1, long_text), (2, f"<{long_text}>")])),
        expected,
    )


def test_splitting_skewed_buckets_preserves_results(corpus, scattered):
    passage = generate_text(0, 70)
    rng = random.Random(1)
    texts = [
        generate_text(seed, 30)
        + passage[rng.randint(0, 150) : rng.randint(250, 500)]
        + generate_text(-seed, 30)
        for seed in range(1, 80)
    ]
    docs = list(enumerate([*texts, *[generate_text(99, 60)] * 9, "ab" * 2000]))
    assert_rows(
        remove_repeated_passages(corpus(docs), bucket_rows=3),
        without_repeats(docs, 200),
    )


@pytest.mark.parametrize("length", [5, 40])
def test_custom_min_length_matches_brute_force_on_repetitive_text(corpus, length):
    rng = random.Random(length)
    fragments = ["a" * (length // 4), "ab" * (length // 5), "c", "d"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 2 * length))))
        for doc_id in range(60)
    ]
    expected = without_repeats(docs, length)
    assert sum(bool(spans and cleaned) for *_, spans, cleaned in expected) > 5
    assert_rows(remove_repeated_passages(corpus(docs), length), expected)
