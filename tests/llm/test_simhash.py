from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import simhash
from tablewright.llm.components import connected_components
from tablewright.sources.steps import steps
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, get_executed_plan


def signed(value):
    return int(np.uint64(value).view(np.int64))


def test_groups_match_brute_force_for_edge_case_and_long_texts(corpus):
    long_text = generate_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 600_000 + " y",
        long_text,
        long_text + " more",
        long_text.upper(),
        generate_text(2, 99),
    ]
    docs = [*enumerate(texts, -3), (0, "one"), (50, "ONE")]
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [brute_force.simhash(text) for _, text in docs]
    expected = zip(
        ids,
        map(signed, fingerprints),
        brute_force.find_connected_components(ids, fingerprints),
    )
    assert_rows(simhash.near_duplicate_groups(corpus(docs)), expected)


@pytest.mark.parametrize(("distance", "key_blocks"), [(0, 1), (2, 1), (3, 3)])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(
    distance, key_blocks
):
    masks = np.array(simhash.block_masks(distance, key_blocks)).view(np.uint64)
    bit_flips = np.uint64(
        [sum(1 << b for b in bits) for bits in combinations(range(64), distance)]
    )
    assert (bit_flips[:, None] & masks == 0).any(axis=1).all()


def test_splitting_skewed_buckets_preserves_components(table, scattered):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for centre in centres
        for _ in range(250)
    ]
    ids = rng.sample(range(10_000), len(fingerprints))
    rows = list(zip(ids, map(signed, fingerprints)))
    component_ids = brute_force.find_connected_components(ids, fingerprints)
    assert 20 < len(set(component_ids)) < 300
    fingerprints_df = table(rows, "doc_id LONG, fingerprint LONG")
    grouped_df = simhash.group_fingerprints(fingerprints_df, bucket_rows=24)
    assert_rows(
        grouped_df,
        [(*row, component_id) for row, component_id in zip(rows, component_ids)],
    )


def test_chain_across_partitions_forms_single_component(spark, table, scattered):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(99, 98)] * 2
    with steps(spark) as store:
        components_df = connected_components(
            table(edges, "node LONG, parent LONG"), store
        )
        assert_rows(
            components_df, [(node, -20) for node in range(-19, 20)] + [(99, 98)]
        )


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(corpus):
    text_a, text_b, text_c, text_d = (generate_text(seed, 80) for seed in range(4))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    docs_df = corpus([*rows, (2, text_c), (5, text_d), (7, None), (8, "")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert "Exchange" not in get_executed_plan(deduped_df).partition("SortMergeJoin")[0]
    expected = [(2, text_a), (None, text_b), (2, text_c), (5, text_d), (7, None)]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_group_id_ignores_null_doc_ids(table):
    fingerprints_df = table(
        [(None, 1), (4, None), (None, -1)], "doc_id LONG, fingerprint LONG"
    )
    assert_rows(
        simhash.group_fingerprints(fingerprints_df),
        [(None, 1, 4), (4, 0, 4), (None, -1, None)],
    )
