"""Deterministic sampling, train/test splits and cross-validation folds.

A row's assignment depends only on the seed and its key, so it is stable across retries,
repartitioning and reruns. Exact sizes need no global sort: the random thresholds between splits
are found in two scans of the key columns, and the rows themselves are never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import draws
from tablewright.functions.columns import column
from tablewright.operators.joins import Lookup, lookup_join, semi_join
from tablewright.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    with_row_numbers,
)
from tablewright.runtime import (
    MAX_STRATA,
    ROWS_PER_TASK,
    checkpoint,
    checkpoint_with_size,
    setting,
)

TRAIN, TEST = "train", "test"
FILE_POSITION = ("_file", "_row_in_file")
CONTENT_KEY = ("_content", "_ordinal")

BUCKET_BITS = 10

PartSizes = Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]]


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add ``FILE_POSITION`` to a Parquet scan: a cheap key, unique even for duplicate rows."""
    metadata = scan.metadataColumn("_metadata")
    return scan.withColumns(
        dict(zip(FILE_POSITION, (metadata.file_path, metadata.row_index)))
    )


def with_row_id(scan: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a deterministic 0-based row ID to a Parquet scan, in file order.

    Only one row per file is ranked; a row's ID is its file's offset plus its index in the file.
    Convert any other DataFrame to a Parquet scan with ``files.materialize_to_parquet``.
    """
    file_col, row_index_col = FILE_POSITION
    indexed = with_file_position(scan)
    row_counts = indexed.groupBy(file_col).agg(
        (F.max(row_index_col) + 1).alias("_length")
    )
    cumulative_counts = with_running_aggregates(
        row_counts, [file_col], _end=RunningAggregate("sum", "_length")
    )
    offsets = cumulative_counts.selectExpr(file_col, "_end - _length AS _offset")
    return (
        lookup_join(indexed, Lookup(offsets, file_col), spread_by=[row_index_col])
        .withColumn(name, F.col("_offset") + F.col(row_index_col))
        .drop("_offset", *FILE_POSITION)
    )


def _content(df: DataFrame) -> Column:
    """Build a row digest that, unlike a plain hash, is sensitive to which columns are NULL."""
    json_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return F.unhex(
        F.sha1(F.to_json(F.struct(*map(column, df.columns)), json_options))
    ).alias("_content")


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row ``_count`` times, numbered by ``_ordinal``, spreading hot rows over tasks."""
    rows_per_task = setting(counts.sparkSession, ROWS_PER_TASK)
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _count, {rows_per_task}))")
    )
    ordinals = F.expr(
        f"explode(sequence(_first, least(_first + {rows_per_task - 1}, _count)))"
    )
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, "_content", "_first")
    return repartitioned.withColumn("_ordinal", ordinals).drop("_first", "_count")


def with_content_key(df: DataFrame) -> DataFrame:
    """Add ``CONTENT_KEY``: a digest of the row's values and its ordinal among duplicate rows.

    The key is independent of storage location and layout, at the cost of shuffling the
    distinct rows.
    """
    counts = df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("_count"))
    return _explode_copies(checkpoint(counts.select("*", _content(df))))


def sample_fraction(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Sample each row with probability ``fraction``, independently of partitioning.

    Without a key, rows are sampled by ``CONTENT_KEY``, so duplicates are sampled independently.
    That takes three scans and shuffles little more than the digests and the sampled rows.
    """
    is_sampled = F.expr(draws.uniform(key or CONTENT_KEY, seed, "sample")) < fraction
    if key:
        return df.filter(is_sampled)
    duplicate_counts = (
        df.groupBy(_content(df)).agg(F.count("*").alias("_count")).filter("_count > 1")
    )
    sampled_copies = (
        _explode_copies(duplicate_counts)
        .filter(is_sampled & (F.col("_ordinal") > 1))
        .groupBy("_content")
    )
    sampled_copies = checkpoint_with_size(
        sampled_copies.agg(F.count("*").alias("_later"))
    )
    keyed = df.select("*", _content(df), F.expr("1L AS _ordinal"))
    later_copies_only = semi_join(
        keyed.filter(~is_sampled),
        replace(sampled_copies, frame=sampled_copies.frame.drop("_later")),
    )
    sampled = (
        keyed.filter(is_sampled)
        .union(later_copies_only)
        .distinct()
        .join(sampled_copies.frame, "_content", "left")
    )
    counts = sampled.withColumn(
        "_count", is_sampled.cast("long") + F.coalesce("_later", F.lit(0))
    )
    return _explode_copies(counts).select(*map(column, df.columns))


def sample_exact(
    df: DataFrame, key: Sequence[str], size: int, seed: int, stratify: str | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer.

    With ``stratify``, the sample is allocated across classes by the largest remainder method.
    """

    def get_sample_sizes(row_counts: Mapping[Any, int]) -> dict[Any, list[int]]:
        return {
            stratum: [quota]
            for stratum, quota in _allocate_proportionally(size, row_counts).items()
        }

    return df.filter(
        _assign_exact_splits(df, key, seed, "sample", stratify, get_sample_sizes) == 0
    )


def random_split(
    df: DataFrame, key: Sequence[str], train_probability: float | Column, seed: int
) -> DataFrame:
    """Add ``split``: train with probability ``train_probability``, else test. No extra scan."""
    is_train = F.expr(draws.uniform(key, seed, "split")) < train_probability
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def probability_by_class(label: Column, probabilities: Mapping[Any, float]) -> Column:
    """Build a per-class ``train_probability`` for ``random_split``. Unlisted classes get 0."""
    cases = [
        F.when(label == value, float(probability))
        for value, probability in probabilities.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def exact_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float,
    seed: int,
    stratify: str | None = None,
    purpose: str = "split",
) -> DataFrame:
    """Add ``split``, with exactly ``test_fraction`` of the rows, rounded up, in the test set.

    With ``stratify``, test rows are allocated across classes by the largest remainder method. Use
    a distinct ``purpose`` for a nested split so that it is independent of the outer one.
    """

    def get_test_sizes(row_counts: Mapping[Any, int]) -> dict[Any, list[int]]:
        test_size = math.ceil(sum(row_counts.values()) * Fraction(str(test_fraction)))
        return {
            stratum: [quota]
            for stratum, quota in _allocate_proportionally(
                test_size, row_counts
            ).items()
        }

    split_index = _assign_exact_splits(df, key, seed, purpose, stratify, get_test_sizes)
    return df.withColumn("split", F.when(split_index == 0, TEST).otherwise(TRAIN))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(F.col("split") == split)


def random_folds(
    df: DataFrame, key: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold`` column, assigned uniformly at random."""
    return df.withColumn(
        "fold",
        F.expr(f"int(pmod({draws.random_bits(key, seed, 'fold')}, {num_folds}))"),
    )


def stratified_folds(
    df: DataFrame, key: Sequence[str], label: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one, per class and overall."""

    def get_fold_sizes(row_counts: Mapping[Any, int]) -> dict[Any, list[int]]:
        sizes, offset = {}, 0
        for stratum, n in row_counts.items():
            # Assign remainder rows round-robin, continuing from where the previous class stopped.
            base_size, remainder = divmod(n, num_folds)
            sizes[stratum] = [
                base_size + ((fold - offset) % num_folds < remainder)
                for fold in range(num_folds - 1)
            ]
            offset += remainder
        return sizes

    return df.withColumn(
        "fold", _assign_exact_splits(df, key, seed, "fold", label, get_fold_sizes)
    )


def _allocate_proportionally(
    size: int, row_counts: Mapping[Any, int]
) -> dict[Any, int]:
    """Allocate ``size`` across strata by largest remainder; ties favour the earlier stratum."""
    total = sum(row_counts.values())
    quotas = {stratum: size * n // total for stratum, n in row_counts.items()}
    by_remainder = sorted(
        row_counts, key=lambda stratum: -(size * row_counts[stratum] % total)
    )
    for stratum in by_remainder[: size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _assign_exact_splits(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    purpose: str,
    stratify: str | None,
    get_split_sizes: PartSizes,
) -> Column:
    """Return each row's 0-based split index, ordering each stratum randomly by unique ``key``.

    ``get_split_sizes`` maps row counts per stratum to the sizes of all splits but the last. A
    histogram of the random keys locates each boundary's bucket, and only those buckets are ranked.
    """
    stratum = column(stratify) if stratify else F.lit(0)
    high, low = (
        draws.random_bits(key, seed, f"{purpose}:{half}") for half in ("high", "low")
    )
    random_key = F.expr(f"struct({high} AS high, {low} AS low)")
    bucket = F.expr(f"shiftright({high}, {64 - BUCKET_BITS})")
    bucketed = df.select(
        stratum.alias("stratum"), bucket.alias("bucket"), random_key.alias("draw")
    )

    histograms = _collect_histograms(bucketed)
    row_counts = {
        value: sum(histogram.values()) for value, histogram in histograms.items()
    }
    split_index = F.lit(0)
    in_boundary_bucket = F.lit(False)
    is_boundary = F.lit(False)
    for value, sizes in get_split_sizes(row_counts).items():
        for rank in accumulate(sizes):
            if rank == 0:
                split_index += stratum.eqNullSafe(value).cast("int")
            elif rank < row_counts[value]:
                bucket_id, rank_in_bucket = _locate_rank(rank, histograms[value])
                in_bucket = F.col("stratum").eqNullSafe(value) & F.expr(
                    f"bucket = {bucket_id}"
                )
                in_boundary_bucket |= in_bucket
                is_boundary |= in_bucket & F.expr(f"pos = {rank_in_bucket}")

    ranked = with_row_numbers(
        bucketed.filter(in_boundary_bucket), ["draw"], ["stratum", "bucket"]
    )
    for boundary in ranked.filter(is_boundary).collect():
        threshold = F.expr(
            f"struct({boundary.draw.high}L AS high, {boundary.draw.low}L AS low)"
        )
        split_index += (
            stratum.eqNullSafe(boundary.stratum) & (random_key > threshold)
        ).cast("int")
    return split_index


def _collect_histograms(bucketed: DataFrame) -> dict[Any, dict[int, int]]:
    """Collect row counts by stratum and bucket, both in ascending order."""
    max_strata = setting(bucketed.sparkSession, MAX_STRATA)
    counts = bucketed.groupBy("stratum", "bucket").count().orderBy("stratum", "bucket")
    histograms: dict[Any, dict[int, int]] = defaultdict(dict)
    for stratum, bucket, n in counts.take((max_strata << BUCKET_BITS) + 1):
        histograms[stratum][bucket] = n
    if len(histograms) > max_strata:
        raise ValueError(
            f"cannot stratify by more than {max_strata} classes; see {MAX_STRATA}"
        )
    return histograms


def _locate_rank(rank: int, histogram: Mapping[int, int]) -> tuple[int, int]:
    """Return the bucket containing ``rank`` and the corresponding rank within that bucket."""
    cumulative_counts = list(accumulate(histogram.values(), initial=0))
    index = bisect_left(cumulative_counts, rank) - 1
    return list(histogram)[index], rank - cumulative_counts[index]
