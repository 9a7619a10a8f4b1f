from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import bit_slices
from tests.llm import brute_force
from tests.support import INF, NAN, assert_rows, get_executed_plan


@pytest.mark.parametrize(
    ("rows", "spread"), [(1, 3), (64, 1), (130, 2), (700, 300), (90, 10**8)]
)
def test_block_search_returns_exact_top_k(rows, spread):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows)
    vectors = rng.integers(-spread, spread + 1, (rows, 7))
    block = bit_slices.BitSlicedBlock.build(ids, vectors)
    for query in [np.zeros(7, int), *rng.integers(-spread, spread + 1, (20, 7))]:
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ query)
            if vec_id != 3
        )[:6]
        neighbour_ids, scores = block.search(query, 6, skip=3)
        assert sorted(zip(-scores, neighbour_ids)) == expected


def test_search_raises_when_scores_could_overflow():
    block = bit_slices.BitSlicedBlock.build(np.arange(1), np.array([[2**40]]))
    with pytest.raises(OverflowError):
        block.search(np.array([2**40]), 1, None)


def test_search_handles_edge_cases_and_duplicates_across_blocks(table, scattered):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (150, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    edge_cases = [
        None,
        [],
        [0.5],
        [0.25] * 9,
        [0.0] * 6,
        [NAN] * 6,
        [1.0, None],
        [1.0, -INF],
    ]
    rows = [*enumerate(vectors.tolist(), -20), *zip(range(200, 280, 10), edge_cases)]
    rows += [(None, [0.5] * 6), rows[0], (10, [-0.5] * 6)]
    vectors_df = table(rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    codes_df = bit_slices.quantise_vectors(
        vectors_df.withColumns(dict.fromkeys(["codes", "score"], F.lit("x")))
    )
    index_df = bit_slices.build_index(codes_df, block_values=400)
    result_df = bit_slices.search(
        index_df, codes_df.filter("vec_id % 10 = 0"), 5, group_values=60
    )
    assert index_df.count() == 4
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )
    assert_rows(
        result_df,
        brute_force.find_nearest_neighbours(rows, 5, lambda vec_id: vec_id % 10 == 0),
    )


def test_search_returns_all_candidates_when_fewer_than_k(table):
    vectors_df = table([(0, [1.0]), (1, [-1.0])], "vec_id INT, embedding ARRAY<DOUBLE>")
    codes_df = bit_slices.quantise_vectors(vectors_df)
    index_df = bit_slices.build_index(codes_df)
    assert_rows(
        bit_slices.search(index_df, codes_df, 5), [(0, 1, 1, -65536), (1, 1, 0, -65536)]
    )
    self_matches_df = bit_slices.search(index_df, codes_df, 1, exclude_own=False)
    assert_rows(self_matches_df, [(0, 1, 0, 65536), (1, 1, 1, 65536)])
