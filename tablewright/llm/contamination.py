"""Detect benchmark contamination in documents.

The search follows Zhu et al., "LSH Ensemble" (2016). MinHash estimates Jaccard similarity, which
for a given containment decreases as the document grows. Items and documents are therefore
partitioned by shingle count, and each pair of partitions uses a signature length derived from its
size bounds. Signatures use one-permutation hashing: the hash range is split into 2**r bins that
each keep their minimum hash, so one sort yields signatures of every length. An item that shares a
bin minimum with a document is a candidate, and is then verified by exact shingle comparison.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.llm.columns import row_key, utf8_bytes
from tablewright.llm.tasks import (
    WorkerCachedModel,
    expand_counts,
    chunk_text,
    run_starts,
)
from tablewright.operators.ordering import RunningAggregate, with_running_aggregates
from tablewright.operators.relational import union_all
from tablewright.sources.steps import keep

HASH_BITS = 64

_WORD = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_OVERHEAD_BYTES = 32


def _iter_word_chunks(text: bytes, length: int) -> Iterator[list[str]]:
    """Yield overlapping chunks of words such that each shingle falls in exactly one chunk."""
    words: list[str] = []
    has_full_shingle = False
    for chunk in chunk_text(text):
        words += _WORD.findall(chunk.decode(errors="replace").lower())
        if len(words) >= length:
            yield words
            words = words[len(words) - length + 1 :]
            has_full_shingle = True
    if words and not has_full_shingle:
        yield words + [""] * (length - len(words))


def _iter_shingles(text: bytes, length: int) -> Iterator[tuple[str, ...]]:
    for words in _iter_word_chunks(text, length):
        yield from zip(*(words[offset:] for offset in range(length)))


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Return the distinct hashes of a text's shingles in ascending order."""
    parts = [np.empty(0, np.uint64)]
    for words in _iter_word_chunks(text, length):
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        hashes = np.zeros(len(words) - length + 1, np.uint64)
        for offset in range(length):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        parts.append(hashes)
    hashes = np.sort(np.concatenate(parts))
    return hashes[run_starts(hashes)]


def _changed_bits(hashes: np.ndarray) -> np.ndarray:
    """XOR each hash in an ascending array with its predecessor.

    With 2**r bins, a hash is the minimum of its bin if any of its top r bits changed.
    """
    return hashes ^ np.append(~hashes[:1], hashes[:-1])


def signature_bits(
    document_size: int, item_size: int, threshold: float, miss: float
) -> int:
    """Return the smallest r for which 2**r bins give a false negative rate of at most ``miss``.

    Assumes the document has fewer than ``document_size`` shingles and the item has ``item_size``
    to ``2 * item_size``. A shared shingle is detected if its hash is the minimum of its bin.
    """
    min_overlap = math.ceil(threshold * item_size)
    for bits in range(1, HASH_BITS):
        load_factor = (document_size + 2 * item_size) / 2**bits
        if (1 + math.expm1(-load_factor) / load_factor) ** min_overlap <= miss:
            return bits
    return HASH_BITS


class ItemIndex:
    """MinHash index of benchmark items, partitioned by shingle count in powers of two."""

    def __init__(
        self,
        items: Iterable[tuple[int, bytes]],
        length: int,
        threshold: float,
        miss: float,
    ) -> None:
        self._items = [(item_id, bytes(text)) for item_id, text in items]
        self._length, self._threshold = length, threshold
        item_hashes = [shingle_hashes(text, length) for _, text in self._items]
        self._hashes = np.concatenate([np.empty(0, np.uint64), *item_hashes])
        self._starts = np.cumsum([0, *map(len, item_hashes)])
        entries_by_size = defaultdict(list)
        for item_index, hashes in enumerate(item_hashes):
            if len(hashes):
                entry = (
                    hashes,
                    _changed_bits(hashes),
                    np.full(len(hashes), item_index, np.int32),
                )
                entries_by_size[1 << len(hashes).bit_length() - 1].append(entry)
        self._partitions = []
        for size, entries in entries_by_size.items():
            hashes, bit_diffs, item_indices = map(np.concatenate, zip(*entries))
            order = np.argsort(hashes)
            bits = [
                signature_bits(2**power, size, threshold, miss) for power in range(32)
            ]
            self._partitions.append(
                (size, bits, hashes[order], bit_diffs[order], item_indices[order])
            )

    def candidates(self, doc_hashes: np.ndarray) -> set[int]:
        """Return the indices of items sharing a bin minimum with a text's ``shingle_hashes``."""
        doc_bit_diffs = _changed_bits(doc_hashes)
        candidate_indices = set()
        for size, bits, hashes, bit_diffs, item_indices in self._partitions:
            if len(doc_hashes) < self._threshold * size:
                continue
            bin_width = np.uint64(1 << HASH_BITS - bits[len(doc_hashes).bit_length()])
            signature = doc_hashes[doc_bit_diffs >= bin_width]
            starts = hashes.searchsorted(signature)
            if (matched := hashes.take(starts, mode="clip") == signature).any():
                groups, offsets = expand_counts(
                    hashes.searchsorted(signature[matched], "right") - starts[matched]
                )
                positions = starts[matched][groups] + offsets
                candidate_indices.update(
                    item_indices[positions[bit_diffs[positions] >= bin_width]].tolist()
                )
        return candidate_indices

    def _with_enough_hashes(
        self, item_indices: np.ndarray, doc_hashes: np.ndarray
    ) -> list[tuple[int, bytes]]:
        """Bulk-filter by hash containment, since many candidates only share a common phrase."""
        sizes = self._starts[item_indices + 1] - self._starts[item_indices]
        groups, offsets = expand_counts(sizes)
        item_hashes = self._hashes[self._starts[item_indices][groups] + offsets]
        overlap = np.bincount(
            groups,
            doc_hashes.take(doc_hashes.searchsorted(item_hashes), mode="clip")
            == item_hashes,
        )
        return [
            self._items[i] for i in item_indices[overlap / sizes >= self._threshold]
        ]

    def matches(self, text: bytes) -> list[dict]:
        """Return the candidates whose exact containment in the text meets the threshold."""
        hashes = shingle_hashes(text, self._length)
        item_indices = self.candidates(hashes)
        if not (
            items := item_indices
            and self._with_enough_hashes(np.array(sorted(item_indices)), hashes)
        ):
            return []
        item_shingles = [set(_iter_shingles(item, self._length)) for _, item in items]
        shared_shingles = (
            set().union(*item_shingles).intersection(_iter_shingles(text, self._length))
        )
        containments = [
            len(shingles & shared_shingles) / len(shingles)
            for shingles in item_shingles
        ]
        return [
            {"item_id": item_id, "containment": containment}
            for (item_id, _), containment in zip(items, containments)
            if containment >= self._threshold
        ]


def _match_items(index: WorkerCachedModel[ItemIndex]) -> Column:
    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def find_contained_items(texts: pd.Series) -> pd.Series:
        return texts.map(index.value.matches)

    return find_contained_items(utf8_bytes())


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-9,
    index_bytes: int = 2**23,
) -> DataFrame:
    """Return each document as the struct ``row``, with its matches in the array ``found``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark, shard_matches = docs.sparkSession, []
    items = benchmark.select(
        F.col("item_id").cast("long"), utf8_bytes().alias("text")
    ).distinct()
    cumulative_bytes = RunningAggregate(
        "sum", f"bigint(length(text)) + {_ITEM_OVERHEAD_BYTES}"
    )
    items = with_running_aggregates(items, ["item_id", "text"], end=cumulative_bytes)
    items = items.withColumn("turn", F.expr(f"(end - 1) DIV {index_bytes}"))

    def build_index(shard_id: int) -> WorkerCachedModel[ItemIndex]:
        shard_items = (
            items.where(F.col("turn") == shard_id).select("item_id", "text").collect()
        )
        return WorkerCachedModel(
            spark, ItemIndex(shard_items, shingle_words, threshold, miss)
        )

    *prior_shards, last_shard = [
        row.turn for row in items.select("turn").distinct().collect()
    ] or [0]
    for index in map(build_index, prior_shards):
        doc_matches = docs.select(
            row_key().alias("key"), _match_items(index).alias("found")
        )
        pairs = doc_matches.select("key", F.explode_outer("found").alias("match"))
        shard_matches.append(keep(pairs.where("match IS NOT NULL")))
        index.release()
    last_matches = _match_items(build_index(last_shard)).alias("found")
    result = docs.select(
        row_key().alias("key"), F.struct("*").alias("row"), last_matches
    )
    if shard_matches:
        prior_matches = (
            union_all(shard_matches)
            .groupBy("key")
            .agg(F.collect_set("match").alias("more"))
        )
        all_matches = F.concat("found", F.coalesce("more", F.array()))
        result = result.join(prior_matches.hint("merge"), "key", "left").withColumn(
            "found", all_matches
        )
    return result


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item in a document.

    Words are lowercased runs of letters and digits. Containment is the fraction of an item's
    distinct shingles that occur anywhere in the document. Options and their defaults:

    - ``shingle_words`` (5): number of words per shingle.
    - ``threshold`` (0.8): minimum containment for a match.
    - ``miss`` (1e-9): acceptable false negative rate for a pair at the threshold.
    - ``index_bytes`` (8 MiB): amount of benchmark text indexed and broadcast at a time, to within
      one item. A benchmark that fits needs one scan and no shuffle; larger ones need more scans.

    Text shorter than ``shingle_words`` forms a single shingle, so a very short item only matches a
    document with exactly the same words. NULL and empty texts never match. Benchmark items are
    deduplicated, duplicate document rows are each reported, and missing ids are reported as NULL.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    pairs = _with_matches(docs, benchmark, **options).select(
        "row.doc_id", F.inline_outer("found")
    )
    return pairs.where("containment IS NOT NULL")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Summarize the ``find_contamination`` matches, returning one row per input document row.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment``.
    """
    return _with_matches(docs, benchmark, **options).selectExpr(
        "row.doc_id",
        "size(found) > 0 AS contaminated",
        "size(found) AS n_items",
        "coalesce(array_max(found.containment), 0) AS containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns."""
    return (
        _with_matches(docs, benchmark, **options)
        .where("size(found) = 0")
        .select("row.*")
    )
