"""Exact substring deduplication using suffix arrays.

A window is the first ``length`` bytes of a suffix. Shuffling one row per suffix would move many
times the corpus size, so suffixes are bucketed by their window's anchor (minimizer): the n-gram
with the smallest hash. Equal windows have equal anchors, and adjacent windows usually do too, so
they are shuffled as one fragment. Buckets with a single suffix are skipped; the rest are sorted by
bucket-pointer refinement, which compares the actual bytes. A bucket too large for one task is
deduplicated, and its distinct fragments are repartitioned using longer n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.columns import row_key, utf8_bytes
from tablewright.llm.suffix_array import sort_suffixes
from tablewright.llm.tasks import (
    blocks,
    expand_counts,
    flatten_binary_array,
    run_starts,
    rebatch_by_key,
)
from tablewright.sources.steps import Store, keep, steps

ANCHOR_BYTES = 32
WINDOWS_PER_BATCH = 2**15
FRAGMENTS_PER_BATCH = 512

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_SCHEMA = "id LONG, variant LONG, start INT, end INT"


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position, doubling the hashed width each step."""
    width = min(gram, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = np.ndarray(len(data) - width + 1, "<u8", padded, strides=(1,))
    hashes = (hashes << np.uint64(64 - 8 * width)) * _HASH_MULTIPLIER
    while width < gram:
        step = min(width, gram - width)
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor.

    A run is capped at the number of windows that one anchor occurrence can cover. ``is_periodic``
    flags runs that contain the anchor more than once; only those can contain two equal windows.
    """
    ngrams_per_window = length - gram + 1
    for block in blocks(batches):
        data, bounds = flatten_binary_array(block["text"])
        parts = []
        for base in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
            hashes = _hash_ngrams(
                data[base : base + WINDOWS_PER_BATCH + length - 1], gram
            )
            min_hashes = _sliding_minimum(hashes, ngrams_per_window)
            is_run_start = run_starts(min_hashes)
            is_run_start[
                bounds[(bounds >= base) & (bounds < base + len(is_run_start))] - base
            ] = True
            starts = np.flatnonzero(is_run_start)
            sizes = np.diff(starts, append=len(is_run_start))
            row_indices = np.searchsorted(bounds, base + starts, "right") - 1
            sizes = np.clip(
                bounds[row_indices + 1] - length + 1 - base - starts, 0, sizes
            )
            run_indices, split_indices = expand_counts(-(-sizes // ngrams_per_window))
            starts = starts[run_indices] + split_indices * ngrams_per_window
            sizes = np.minimum(
                sizes[run_indices] - split_indices * ngrams_per_window,
                ngrams_per_window,
            )
            is_periodic = _is_anchor_repeated(
                hashes, min_hashes[starts], starts, sizes + ngrams_per_window - 1
            )
            parts.append(
                (
                    row_indices[run_indices],
                    base + starts,
                    sizes,
                    min_hashes[starts],
                    is_periodic,
                )
            )
        if parts:
            row_indices, starts, sizes, anchors, is_periodic = map(
                np.concatenate, zip(*parts)
            )
            yield pa.record_batch(
                {
                    "id": block["id"].take(row_indices),
                    "variant": block["variant"].take(row_indices),
                    "start": (starts - bounds[row_indices]).astype(np.int32),
                    "size": (sizes + length - 1).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "recurs": is_periodic
                    | (block["copies"].to_numpy()[row_indices] > 1),
                }
            )


def _is_anchor_repeated(
    hashes: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    ngram_counts: np.ndarray,
) -> np.ndarray:
    """Check whether each anchor repeats within the ``ngram_counts`` hashes from its start."""
    max_ngrams = int(ngram_counts.max(initial=1))
    low_bits = np.append(hashes.astype(np.uint32), np.zeros(max_ngrams, np.uint32))
    hash_windows = np.lib.stride_tricks.sliding_window_view(low_bits, max_ngrams)[
        starts
    ]
    return (
        np.count_nonzero(hash_windows == anchors.astype(np.uint32)[:, None], axis=1) > 1
    )


def _find_repeated_runs(
    fragments: pa.Array, anchors: np.ndarray, copy_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start offset and end offset of each run of repeated windows."""
    data, bounds = flatten_binary_array(fragments)
    fragment_ids, offsets = expand_counts(np.diff(bounds))
    _, pointers = sort_suffixes(
        data, length, np.cumsum(run_starts(anchors))[fragment_ids]
    )
    is_full_window = offsets <= (np.diff(bounds) - length)[fragment_ids]
    occurrences = np.bincount(
        pointers[is_full_window], copy_counts[fragment_ids[is_full_window]], len(data)
    )
    is_repeated = is_full_window & (occurrences[pointers] > 1)
    continues_run = is_repeated & np.append(False, is_repeated[:-1]) & (offsets > 0)
    is_run_start = is_repeated & ~continues_run
    is_run_end = is_repeated & ~np.append(continues_run[1:], False)
    return (
        fragment_ids[is_run_start],
        offsets[is_run_start],
        offsets[is_run_end] + length,
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort the distinct fragments of each complete bucket and emit the repeated spans."""
    for batch in rebatch_by_key(batches, "anchor", FRAGMENTS_PER_BATCH):
        encoded = batch["text"].combine_chunks().dictionary_encode()
        fragment_ids = encoded.indices.to_numpy()
        anchors = np.empty(len(encoded.dictionary), np.int64)
        anchors[fragment_ids] = batch["anchor"].to_numpy()
        copy_counts = np.bincount(fragment_ids, batch["copies"].to_numpy())
        run_fragment_ids, starts, ends = _find_repeated_runs(
            encoded.dictionary, anchors, copy_counts, length
        )
        row_indices, run_offsets = expand_counts(
            np.bincount(run_fragment_ids, minlength=len(anchors))[fragment_ids]
        )
        run_indices = (
            np.searchsorted(run_fragment_ids, fragment_ids[row_indices]) + run_offsets
        )
        base = batch["start"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "id": batch["id"].to_numpy()[row_indices],
                "variant": batch["variant"].to_numpy()[row_indices],
                "start": (base + starts[run_indices]).astype(np.int32),
                "end": (base + ends[run_indices]).astype(np.int32),
            }
        )


def _bind_text_bytes(expression: str) -> str:
    """Bind ``text`` to ``bytes`` in SQL to avoid copying the binary column on every access."""
    return f"transform(array(text), bytes -> {expression})[0]"


def _extract_candidate_fragments(
    texts_df: DataFrame, length: int, gram: int, bucket_rows: int, store: Store
) -> DataFrame:
    """Extract the bytes of each run whose anchor occurs more than once in the corpus."""
    with steps(texts_df.sparkSession) as temp_store:
        runs_df = temp_store(
            texts_df.mapInArrow(
                partial(_find_anchor_runs, length=length, gram=gram),
                "id LONG, variant LONG, start INT, size INT, anchor LONG, recurs BOOLEAN",
            )
        )
        buckets_df = temp_store(
            runs_df.groupBy("anchor")
            .agg(F.count("*").alias("runs"), F.bool_or("recurs").alias("recurs"))
            .filter("runs > 1 OR recurs")
            .selectExpr("anchor", f"runs > {bucket_rows} AS crowded")
        )
        candidates_df = temp_store(
            runs_df.join(buckets_df, "anchor")
            .groupBy("id", "variant")
            .agg(
                F.collect_set(F.struct("start", "size", "anchor", "crowded")).alias(
                    "runs"
                )
            )
        )
        struct_sql = "struct(r.start, r.anchor, r.crowded, substr(bytes, r.start + 1, r.size) AS text)"
        fragments_sql = _bind_text_bytes(f"transform(runs, r -> {struct_sql})")
        return store(
            texts_df.join(candidates_df.hint("merge"), ["id", "variant"]).selectExpr(
                "id", "variant", "copies", f"inline_outer({fragments_sql})"
            )
        )


def _spans(
    texts_df: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    bucket_rows: int,
    store: Store,
) -> DataFrame:
    """Return possibly overlapping spans (``id``, ``variant``, ``start``, ``end``) of all repeats.

    ``texts_df`` has ``id``, ``variant``, ``text`` and ``copies``, the row's occurrence count.
    """

    def find_bucket_spans(df: DataFrame) -> DataFrame:
        return (
            df.select("id", "variant", "copies", "start", "anchor", "text")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_find_repeated_spans, length=length), _SPAN_SCHEMA)
        )

    if not anchor_lengths:
        # Base case: each text is a single, distinct window.
        return find_bucket_spans(
            texts_df.withColumns({"start": F.lit(0), "anchor": F.col("id")})
        )
    fragments_df = _extract_candidate_fragments(
        texts_df, length, anchor_lengths[0], bucket_rows, store
    )
    spans_df = find_bucket_spans(fragments_df.filter("NOT crowded"))
    oversized_df = fragments_df.filter("crowded")
    if oversized_df.isEmpty():
        return spans_df
    hash_halves = [
        f"bigint(conv(substr(sha2(text, 256), {position}, 16), 16, -10))"
        for position in (1, 17)
    ]
    keyed_df = oversized_df.withColumns(
        {"high": F.expr(hash_halves[0]), "low": F.expr(hash_halves[1])}
    )
    distinct_df = oversized_df.groupBy("text").agg(F.sum("copies").alias("copies"))
    distinct_df = store(
        distinct_df.selectExpr(f"{hash_halves[0]} id", f"{hash_halves[1]} variant", "*")
    )
    fragment_spans_df = _spans(
        distinct_df, length, anchor_lengths[1:], bucket_rows, store
    )
    fragment_spans_df = store(_merged(fragment_spans_df).toDF("high", "low", "spans"))
    text_spans_df = keyed_df.join(fragment_spans_df, ["high", "low"]).selectExpr(
        "id", "variant", "start AS base", "inline(spans)"
    )
    text_spans_df = text_spans_df.selectExpr(
        "id", "variant", "base + start AS start", "base + end AS end"
    )
    return spans_df.unionByName(store(text_spans_df))


def _anchor_lengths(length: int) -> list[int]:
    """Return the anchor length for each bucketing pass, ending with the full window length."""
    ngrams_per_window = max(length - ANCHOR_BYTES + 1, 1)
    return sorted(
        {
            length + 1 - count
            for count in (ngrams_per_window, math.isqrt(ngrams_per_window), 1)
        }
    )


def _merged(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array for each text."""
    window_spec = Window.partitionBy("id", "variant").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("id", "variant", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id", "variant")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, *, bucket_rows: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, with
    zero-based ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes). Texts are
    processed as UTF-8 bytes, so a span boundary may split a character. All occurrences are removed,
    including overlapping ones and those within one document. Matches never cross document
    boundaries. Buckets with more than ``bucket_rows`` fragments are split further, which does not
    affect the result.

    A NULL text is treated as empty, and texts shorter than ``length`` are unchanged. Each row is a
    separate document, even with a NULL or duplicate id, so duplicate rows count as repeats of each
    other. Other columns are ignored. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("a passage has at least one byte")
    keyed_df = docs.select("doc_id", row_key().alias("key"), utf8_bytes().alias("text"))
    keyed_df = keyed_df.select("doc_id", "key.*", "text")
    with steps(docs.sparkSession) as store:
        texts_df = keyed_df.selectExpr("id", "variant", "text", "1L AS copies")
        spans_df = keep(
            _merged(
                _spans(texts_df, length, _anchor_lengths(length), bucket_rows, store)
            )
        )
    retained_sql = _bind_text_bytes(
        """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (start, end) -> string(substr(bytes, start + 1, end - start)))"""
    )
    return (
        keyed_df.join(spans_df.hint("merge"), ["id", "variant"], "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "spans",
            f"binary(concat_ws('', {retained_sql})) AS kept",
        )
    )
