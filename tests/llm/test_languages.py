"""Language identification tests on synthetic languages, each defined by a set of syllables."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import languages
from tablewright.sources.files import inline_table
from tests.llm.conftest import generate_text
from tests.support import assert_rows

SCHEMA = "doc_id LONG, text STRING, lang STRING"
SCRIPTS = ["abcdefghiklmnoprstu"] * 7 + ["абвгдежзиклмн", "日本語中文字山川人口"]
SYLLABLES = {
    f"l{n}": [
        "".join(random.Random(50 * n + k).choices(script, k=2)) for k in range(25)
    ]
    for n, script in enumerate(SCRIPTS)
}


def make_labelled_docs(seeds, n_words):
    langs = list(SYLLABLES)
    return [
        (
            seed,
            generate_text(seed, n_words, SYLLABLES[langs[seed % 9]]),
            langs[seed % 9],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "text", None),
        (3, "text", "und"),
    ]
    skewed_docs = make_labelled_docs(range(9000, 18_000, 9), 40)
    train_df = inline_table(
        spark, make_labelled_docs(range(360), 40) + skewed_docs + edge_cases, SCHEMA
    )
    return languages.fit_languages(train_df, max_rows=400)


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (9, 12), (150, 14)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = languages.build_codewords(count)
    pairwise_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ]
    assert (
        pairwise_distances.min() >= distance
        and (abs(codewords.sum(axis=0)) < count).all()
    )


def test_identifies_language_of_held_out_texts(table, model):
    assert model.languages == list(SYLLABLES)
    docs_df = table(make_labelled_docs(range(1000, 1270), 12), SCHEMA)
    result_pdf = languages.identify_languages(docs_df, model).toPandas()
    assert (
        result_pdf.lang_pred == result_pdf.lang
    ).mean() > 0.98 and result_pdf.ambiguous.mean() < 0.02
    assert result_pdf.score.between(0, 1).all()


def test_corrects_bit_errors_and_flags_ties_as_ambiguous(model):
    flipped_weights = model.weights * np.where(
        np.arange(model.code.shape[1]) < 3, -1, 1
    )
    for _, text, lang in make_labelled_docs(range(2000, 2027), 40):
        assert (
            replace(model, weights=flipped_weights).predict(text.encode(), 0.1)[0]
            == lang
        )
    uniform_model = replace(
        model, weights=0 * flipped_weights, reliability=0 * model.reliability + 1
    )
    assert uniform_model.predict(b"text", 0.1) == ("l0", pytest.approx(1 / 9), True)


def test_handles_edge_cases_and_long_text_without_truncation(corpus, model):
    l0_text, l7_text = (
        generate_text(1, 1000, SYLLABLES[lang]) + " " for lang in ("l0", "l7")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 - 🙂 ²"),
        (None, l0_text),
        (5, l0_text),
        (5, l0_text),
    ]
    docs_df = corpus([*rows, (6, l0_text * 100 + l7_text * 900)]).withColumn(
        "score", F.lit("replaced")
    )
    result_df = languages.identify_languages(docs_df, model)
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3)] + [
        (doc_id, "l0", True) for doc_id in (None, 5, 5)
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0"),
        [*expected, (6, "l7", True)],
    )
    identified_df = languages.drop_unidentified(docs_df, model)
    assert identified_df.dtypes == docs_df.dtypes
    assert_rows(identified_df.select("doc_id"), [(None,), (5,), (5,), (6,)])


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "word", "xx")], ("xx", 1))]
)
def test_fit_handles_zero_or_one_language(table, corpus, rows, answer):
    model = languages.fit_languages(table(rows, SCHEMA))
    docs_df = corpus([(1, "text"), (2, "12")])
    result_df = languages.identify_languages(docs_df, model)
    assert_rows(result_df.select("lang_pred", "score"), [answer, ("und", 0)])
    assert_rows(languages.drop_unidentified(docs_df, model).select("doc_id"), [(1,)])
