from __future__ import annotations

import numpy as np
import pytest

from tablewright.llm.boosting import BoostingParams, fit_forest, sigmoid
from tablewright.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality,
    quality_score,
)
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text

LABEL_SCHEMA = "doc_id LONG, quality INT"


def test_forest_learns_xor_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)).astype(float)
    forest = fit_forest(
        features[:3000], labels[:3000], BoostingParams(trees=40, depth=3)
    )
    probabilities = forest.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        go_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + go_right)

    margins = [
        forest.prior + sum(traverse_tree(row, tree) for tree in range(40))
        for row in features[-50:]
    ]
    assert probabilities[-50:] == pytest.approx(sigmoid(np.array(margins)))


def test_statistics_cover_long_text_without_truncation(corpus):
    text = "Ab cd.\n" * 100_000 + "#%$ !!\n" * 100_000
    [(_, values)] = document_statistics(corpus([(1, text)])).collect()
    stats = dict(zip(STATISTICS, values, strict=True))
    assert (stats["bytes"], stats["words"], stats["lines"]) == (
        1_400_000,
        400_000,
        200_000,
    )
    assert (stats["symbols"], stats["capitals"]) == pytest.approx((5 / 14, 1 / 14))


def test_handles_edge_case_documents_and_labels(corpus, table):
    # Simulate low-quality text by adding symbols to the even-numbered documents.
    texts = [
        generate_text(seed, 40).replace(" ", " " if seed % 2 else "### ")
        for seed in range(80)
    ]
    docs = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, texts[1]),
        (79, texts[79]),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 1),
    ]
    stats_df = document_statistics(corpus(docs))
    forest = fit_quality(stats_df, table(labels, LABEL_SCHEMA), max_rows=50)
    scores = stats_df.select("doc_id", quality_score(forest)).collect()
    assert len(scores) == len(docs) and all(0 < score < 1 for _, score in scores)
    score_by_id = dict(scores)
    assert (
        all((score_by_id[doc_id] > 0.5) == doc_id % 2 for doc_id in range(80))
        and score_by_id[None] == score_by_id[1]
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(0, 1), (3, 1)], 0.8, 1)]
)
def test_fit_handles_empty_or_single_class_labels(corpus, table, labels, low, high):
    stats_df = document_statistics(corpus(list(enumerate(EDGE_CASE_TEXTS))))
    scores_df = stats_df.select(
        quality_score(fit_quality(stats_df, table(labels, LABEL_SCHEMA)))
    )
    assert all(low <= score <= high for (score,) in scores_df.collect())
