"""Document quality scoring using boosted trees trained on text statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.boosting import BoostingParams, Forest, fit_forest
from tablewright.llm.characters import KINDS, code_points, classify_code_points
from tablewright.llm.columns import utf8_bytes
from tablewright.llm.tasks import chunk_text
from tablewright.sources.steps import steps

RATIO_FEATURES = (
    "small_letters",
    "capitals",
    "digits",
    "white_space",
    "punctuation",
    "symbols",
    "bytes_per_character",
    "word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "plain_words",
    "distinct_words",
    "words_used_once",
    "commonest_word",
    "distinct_word_pairs",
    "doubled_words",
    "sentences_per_word",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)
STATISTICS = ("bytes", "words", "lines", *RATIO_FEATURES)

SHORT_WORD, LONG_WORD = 3, 20
SENTENCE_ENDS = (".", "?", "。")


def _compute_chunk_statistics(portion: bytes) -> tuple[list[int], list[float]]:
    text = portion.decode(errors="replace")
    words = text.lower().split()
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    sizes = [len(portion), len(words), len(lines)]
    if not words:
        return sizes, [0.0] * len(RATIO_FEATURES)
    word_frequencies = np.fromiter(Counter(words).values(), np.int64)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = [
        np.count_nonzero(word_lengths <= SHORT_WORD),
        np.count_nonzero(word_lengths >= LONG_WORD),
        sum(map(str.isalpha, words)),
        len(word_frequencies),
        np.count_nonzero(word_frequencies == 1),
        word_frequencies.max(),
        len(set(zip(words, words[1:]))) + 1,
        sum(map(str.__eq__, words, words[1:])),
        sum(map(text.count, SENTENCE_ENDS)),
    ]
    line_counts = [
        len(words),
        len(set(lines)),
        sum(line.endswith(SENTENCE_ENDS) for line in lines),
    ]
    return sizes, [
        *np.bincount(classify_code_points(code_points(text)), minlength=len(KINDS))
        / len(text),
        len(portion) / len(text),
        word_lengths.mean(),
        word_lengths.std(),
        *[count / len(words) for count in word_counts],
        *[count / len(lines) for count in line_counts],
    ]


def _compute_text_statistics(text: bytes) -> np.ndarray:
    sizes, ratios = map(
        np.array, zip(*map(_compute_chunk_statistics, chunk_text(text)))
    )
    mean_ratios = sizes[:, 0] @ ratios / max(len(text), 1)
    return np.concatenate([sizes.sum(axis=0), mean_ratios], dtype=np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, the features listed in ``STATISTICS``.

    Features are computed from the full text and nothing else. Texts over half a megabyte are
    processed in chunks, and their ratio features are length-weighted averages. A NULL text is
    treated as empty, and all ratio features are zero for a text with no words. Other columns are
    ignored.
    """

    @F.pandas_udf("array<float>")
    def text_statistics(texts: pd.Series) -> pd.Series:
        return texts.map(_compute_text_statistics)

    return docs.select("doc_id", text_statistics(utf8_bytes()).alias("statistics"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(
    features_df: DataFrame,
    labels_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_rows: int = 50_000,
) -> Forest:
    """Train a binary ``quality`` classifier on the labeled rows of ``document_statistics`` output.

    At most ``max_rows`` examples, sampled by id hash, are collected to the driver. Labels other
    than 0 and 1 and rows with a NULL id are ignored, and multiple labels for one document are
    averaged. With only one class, scores stay close to that class; with no examples, all are 0.5.
    """
    mean_labels_df = (
        labels_df.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**52) / 2**52
    with steps(features_df.sparkSession) as store:
        examples_df = store(
            features_df.select("doc_id", "statistics").join(mean_labels_df, "doc_id")
        )
        # Downsample first so that each task does not send ``max_rows`` rows to the global limit.
        downsampled_df = examples_df.where(
            sample_key * examples_df.count() < 2 * max_rows
        )
        sample = (
            downsampled_df.orderBy(sample_key, "statistics").limit(max_rows).toArrow()
        )
    feature_matrix = _to_feature_matrix(sample["statistics"].combine_chunks())
    return fit_forest(feature_matrix, sample["label"].to_numpy(), params)


def quality_score(model: Forest, features_col: str = "statistics") -> Column:
    """Return the predicted probability of label 1 for each row of ``document_statistics`` output.

    Rows are scored independently, including those with empty text or a NULL or duplicate id.
    """

    @F.arrow_udf("double")
    def quality(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return quality(features_col)
