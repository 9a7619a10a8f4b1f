"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams
(Dietterich and Bakiri, 1995). A text is assigned to the codeword with the lowest loss, weighting
each bit by its accuracy for that language (Escalera, Pujol and Radeva, 2010). The large Hamming
distance between codewords tolerates a few bit errors. A close runner-up flags a text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boosting import sigmoid
from tablewright.llm.characters import (
    CAPITAL,
    SYMBOL,
    code_points,
    classify_code_points,
)
from tablewright.llm.columns import utf8_bytes
from tablewright.llm.tasks import WorkerCachedModel, chunk_text, run_starts
from tablewright.sources.steps import Store, steps

UNDETERMINED = "und"

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4
MAX_EXHAUSTIVE_LANGUAGES = 6
MAX_CODE_BITS = 63
SHARD_ROWS = 2500
SHARD_BYTES = 2**24
EPOCHS = 4
LEARNING_RATE = 0.5
EXCERPT_WORDS = (2, 6, 20)

# The last feature is the constant intercept term, present in every text.
_NUM_FEATURES = 2**FEATURE_BITS + 1
_INTERCEPT_VALUE = 0.1
_FIRST_COMBINING_MARK = 0x300
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Features = tuple[np.ndarray, np.ndarray]


def _count_ngrams(portion: bytes) -> Features:
    codes = code_points(f" {portion.decode(errors='replace').lower()} ")
    char_classes = classify_code_points(codes)
    if not (is_letter := char_classes <= CAPITAL).any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    # Treat accents and vowel signs as word characters; collapse runs of separators to one space.
    in_word = is_letter | (char_classes == SYMBOL) & (codes >= _FIRST_COMBINING_MARK)
    chars = np.where(in_word, codes, ord(" "))[in_word | run_starts(in_word)]
    hashes = np.zeros(len(chars) + 1, np.uint32)
    ngram_hashes = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + chars[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    indices = np.sort(np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS)
    starts = np.flatnonzero(run_starts(indices))
    return indices[starts], np.append(starts[1:], len(indices)) - starts


def _extract_features(text: bytes) -> Features | None:
    """Return n-gram indices and square-root frequencies, or ``None`` if the text has no letters."""
    chunk_features = map(_count_ngrams, chunk_text(text))
    indices, counts = next(chunk_features)
    for chunk_indices, chunk_counts in chunk_features:
        totals = np.bincount(
            np.append(indices, chunk_indices), np.append(counts, chunk_counts)
        )
        indices = np.flatnonzero(totals)
        counts = totals[totals > 0]
    if not len(indices):
        return None
    values = np.append(np.sqrt(counts / counts.sum()), _INTERCEPT_VALUE)
    return np.append(indices, _NUM_FEATURES - 1).astype(np.int32), values.astype(
        np.float32
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Small label sets use an exhaustive code with one bit per possible split. Larger sets sample
    random codes of about 10 log2(n) bits and use the one with the largest minimum Hamming distance.
    """
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    num_bits = min(math.ceil(10 * math.log2(num_languages)), MAX_CODE_BITS)
    balanced_code = np.tile(np.resize([1, -1], (num_languages, 1)), num_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``code`` and ``reliability`` have one row per language; ``weights`` has one row per feature.
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities using loss-weighted decoding."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Scale by 2: any two codewords differ in about half their bits, and all bits use the same
        # features, so they are not independent evidence.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def predict(self, text: bytes, min_score_gap: float) -> tuple[str, float, bool]:
        """Return the language, its score and whether the runner-up is within ``min_score_gap``."""
        if not self.languages or (features := _extract_features(text)) is None:
            return UNDETERMINED, 0.0, False
        indices, values = features
        probs = self.chances(values @ self.weights.take(indices, axis=0))
        runner_up, best = np.sort(np.append(probs, 0))[-2:]
        return (
            self.languages[probs.argmax()],
            float(best),
            bool(best - runner_up < min_score_gap),
        )


def _iter_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Features]]:
    """Yield labeled features for each text, plus random excerpts to improve short-text accuracy."""
    rng = np.random.default_rng(0)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            words = text.split()
            sizes = [size for size in EXCERPT_WORDS if size < len(words)]
            starts = [rng.integers(len(words) - size) for size in sizes]
            excerpts = [
                b" ".join(words[start : start + size])
                for start, size in zip(starts, sizes)
            ]
            yield from (
                (label, features)
                for features in map(_extract_features, [text, *excerpts])
                if features
            )


def _train_shard(
    batches: Iterator[pa.RecordBatch], code: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train all per-bit classifiers on one shard with AdaGrad."""
    examples = list(_iter_training_examples(batches))
    targets = (code > 0).astype(np.float32)
    weights = np.zeros((_NUM_FEATURES, code.shape[1]), np.float32)
    grad_sq_sums = np.full(_NUM_FEATURES, 1e-4, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            label, (indices, values) = examples[i]
            active_weights = weights.take(indices, axis=0)
            errors = sigmoid(values @ active_weights) - targets[label]
            grad_sq_sums[indices] = active_sums = grad_sq_sums.take(
                indices
            ) + values**2 * np.mean(errors**2)
            weights[indices] = active_weights - np.outer(
                LEARNING_RATE * values / np.sqrt(active_sums), errors
            )
    if examples:
        yield pa.record_batch(
            {"examples": [len(examples)], "weights": [weights.tobytes()]}
        )


def _count_correct_bits(
    batches: Iterator[pa.RecordBatch],
    code: np.ndarray,
    weights: WorkerCachedModel[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Count correct predictions per language and bit."""
    correct_counts = np.zeros(code.shape)
    for label, (indices, values) in _iter_training_examples(batches):
        correct_counts[label] += (
            code[label] * (values @ weights.value.take(indices, axis=0)) > 0
        )
    yield pa.record_batch({"right": [correct_counts.tobytes()]})


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_shards(
    docs: DataFrame, counts: dict[str, int], max_rows: int, store: Store
) -> DataFrame:
    """Sample up to ``max_rows`` rows, roughly balanced by language, into size-bounded shards."""
    label = F.array_position(F.lit(list(counts)), F.col("lang")) - 1
    hash_fraction = F.pmod(F.xxhash64("doc_id", "text"), 2**52) / 2**52
    # Estimate each row's rank within its language when ordered by hash.
    approx_rank = hash_fraction * F.lit(list(counts.values()))[label]
    candidates = docs.select(label.alias("label"), "text", approx_rank.alias("turn"))
    candidates = candidates.where(F.col("turn") < max_rows / len(counts))
    sample = store(candidates.dropDuplicates(["label", "turn"]))
    top_rows = (
        sample.selectExpr("turn", "length(text) AS size")
        .orderBy("turn")
        .limit(max_rows)
    )
    [(num_rows, total_bytes, max_rank)] = top_rows.agg(
        F.count("*"), F.sum("size"), F.max("turn")
    ).collect()
    num_shards = math.ceil(max(num_rows / SHARD_ROWS, (total_bytes or 1) / SHARD_BYTES))
    training_rows = sample.where(F.col("turn") <= F.lit(max_rank))
    return training_rows.repartitionById(
        num_shards, F.hash("turn")
    ).sortWithinPartitions("turn")


def _fit_averaged_weights(
    shards: DataFrame, code: np.ndarray, store: Store
) -> np.ndarray:
    """Train on each shard, then stream the weights to the driver and average by example count."""
    shard_models = shards.mapInArrow(
        partial(_train_shard, code=code), "examples LONG, weights BINARY"
    )
    weights = np.zeros((_NUM_FEATURES, code.shape[1]), np.float32)
    total_examples = 0
    for num_examples, shard_weights in store(shard_models).toLocalIterator():
        weights += num_examples * np.frombuffer(shard_weights, np.float32).reshape(
            weights.shape
        )
        total_examples += num_examples
    return weights / max(total_examples, 1)


def _compute_bit_reliability(
    shards: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute per-bit accuracy for each language, normalized to sum to 1 across bits."""
    cached_weights = WorkerCachedModel(shards.sparkSession, weights)
    shard_counts = shards.mapInArrow(
        partial(_count_correct_bits, code=code, weights=cached_weights), "right BINARY"
    )
    correct_counts = np.ones(code.shape)
    correct_counts += sum(
        np.frombuffer(buffer).reshape(code.shape)
        for (buffer,) in shard_counts.collect()
    )
    cached_weights.release()
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_languages(
    docs: DataFrame, max_rows: int = 20_000, max_languages: int = 1000
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Training uses a hash-based sample of at most ``max_rows`` rows, with an equal quota per
    language. Executors train on shards of the sample, and the resulting weights are averaged.
    Raises ``ValueError`` if there are more than ``max_languages`` labels. Rows with a NULL or
    ``und`` label, or with no letters in their text, are ignored. A model trained on no examples
    always predicts ``und``.
    """
    labeled_docs = docs.where((F.col("lang") != UNDETERMINED) & _has_letter())
    labeled_docs = labeled_docs.select("doc_id", "lang", utf8_bytes().alias("text"))
    counts = dict(
        labeled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    code = build_codewords(len(counts))
    if len(counts) < 2:
        return LanguageModel(
            list(counts), code, np.zeros((_NUM_FEATURES, 0)), np.ones(code.shape)
        )
    with steps(docs.sparkSession) as store:
        shards = _sample_training_shards(labeled_docs, counts, max_rows, store)
        weights = _fit_averaged_weights(shards, code, store)
        return LanguageModel(
            list(counts), code, weights, _compute_bit_reliability(shards, code, weights)
        )


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_score_gap: float
) -> Column:
    cached_model = WorkerCachedModel(spark, model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE, ambiguous BOOLEAN")
    def predict_language(texts: pd.Series) -> pd.DataFrame:
        predictions = [
            cached_model.value.predict(text, min_score_gap) for text in texts
        ]
        return pd.DataFrame(predictions, columns=["lang_pred", "score", "ambiguous"])

    return predict_language(utf8_bytes())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` columns based only on each row's full text.

    The score, from 0 to 1, is the probability of the predicted language; ties go to the first
    language in sorted order. A text is ambiguous if the top two scores differ by less than
    ``min_score_gap``. NULL text or text without letters gets ``und`` with score 0. Rows are
    classified independently, regardless of id. Existing columns are preserved unless they share a
    name with an output column, and empty input returns an empty DataFrame.
    """
    prediction = _predict_language(docs.sparkSession, model, min_score_gap)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop rows that ``identify_languages`` marks ``und`` or ambiguous, leaving the rest unchanged.

    If the model has no languages, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = _predict_language(docs.sparkSession, model, min_score_gap)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )
