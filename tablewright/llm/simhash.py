"""Near-duplicate document detection using SimHash.

When split into blocks, fingerprints within Hamming distance d differ in at most d blocks
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). They are therefore
bucketed on each combination of blocks that could match, and compared only within those buckets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.columns import row_key, utf8_bytes
from tablewright.llm.components import connected_components, union_sets
from tablewright.llm.tasks import CHUNK_BYTES, rebatch_by_key
from tablewright.operators.relational import union_all
from tablewright.sources.steps import Store, keep, steps

FINGERPRINT_BITS = 64
SEED = 42
ROWS_PER_BATCH = 50_000

_WHITE_SPACE = re.compile(rb"\s|\Z")


def _iter_shingle_chunks(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles one chunk at a time."""
    words: list[bytes] = []
    start, has_full_shingle = 0, False
    while start < len(text):
        stop = _WHITE_SPACE.search(text, start + CHUNK_BYTES).end()
        words += text[start:stop].lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            words, has_full_shingle = words[len(words) - length + 1 :], True
        start = stop
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _compute_fingerprint(text: bytes, length: int) -> np.int64:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, length):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view("<i8")[0]


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text with too few words forms a
    single shingle; a NULL text or one with no words hashes to zero.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_fingerprint(text, shingle_words) for text in texts],
            dtype=np.int64,
        )

    return simhash(utf8_bytes(text_col))


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a bitmask per choice of ``key_blocks`` out of ``max_distance + key_blocks`` blocks."""
    num_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"cannot key on {key_blocks} of {num_blocks} blocks of a fingerprint"
        )
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    return exploded_df.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_oversized_buckets(
    df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return oversized buckets, each with masks that split its varying bits into new blocks."""
    num_blocks = max_distance + 1
    bucket_stats_df = df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    return (
        bucket_stats_df.where(
            f"size > {bucket_rows} AND bit_count(varying) >= {num_blocks}"
        )
        .selectExpr(
            "bucket",
            f"filter(sequence(0, {FINGERPRINT_BITS - 1}), b -> getbit(varying, b) = 1) bits",
        )
        .selectExpr(
            "bucket",
            f"""transform(sequence(0, {max_distance}), block -> aggregate(
                filter(bits, (b, place) -> place % {num_blocks} = block),
                0L, (mask, b) -> mask | shiftleft(1L, b))) AS masks""",
        )
    )


def _iter_bounded_buckets(
    df: DataFrame, max_distance: int, bucket_rows: int, store: Store
) -> Iterator[DataFrame]:
    """Repeatedly split oversized buckets; by the pigeonhole principle, no matching pair is lost."""
    while not (
        oversized_df := store(_find_oversized_buckets(df, max_distance, bucket_rows))
    ).isEmpty():
        yield df.join(oversized_df, "bucket", "left_anti")
        df = store(_split_buckets(df.join(oversized_df, "bucket"), F.col("masks")))
    yield df


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit a spanning forest of matching pairs."""
    for batch in rebatch_by_key(batches, "bucket", ROWS_PER_BATCH):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(nodes))
        left_indices = np.arange(len(batch))
        offset = 1
        while len(
            left_indices := left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
        ):
            matches = left_indices[
                np.bitwise_count(bits[left_indices] ^ bits[left_indices + offset])
                <= max_distance
            ]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
            offset += 1
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _assign_component_roots(
    fingerprints_df: DataFrame,
    max_distance: int,
    key_blocks: int,
    bucket_rows: int,
    store: Store,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its component's ``root``."""
    masks = F.lit(block_masks(max_distance, key_blocks)).cast("array<long>")
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    bucketed_df = _split_buckets(distinct_df.withColumn("bucket", F.lit(0)), masks)
    edges_df = (
        union_all(
            list(_iter_bounded_buckets(bucketed_df, max_distance, bucket_rows, store))
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_build_spanning_edges, max_distance=max_distance),
            "node LONG, parent LONG",
        )
    )
    roots_df = connected_components(edges_df, store).withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    return components_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(components_df: DataFrame) -> DataFrame:
    """Select the first row of each component as its representative (``leader``)."""
    return components_df.groupBy("root").agg(F.min("first").alias("leader"))


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    *,
    key_blocks: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Compute ``near_duplicate_groups`` from a stored table of ``doc_id`` and ``fingerprint``."""
    keyed_df = fingerprints_df.selectExpr(
        "doc_id", "coalesce(fingerprint, 0L) AS fingerprint", "0 AS key"
    )
    with steps(fingerprints_df.sparkSession) as store:
        components_df = store(
            _assign_component_roots(
                keyed_df, max_distance, key_blocks, bucket_rows, store
            )
        )
        representatives_df = keep(
            components_df.join(
                store(_select_representatives(components_df)), "root"
            ).select("fingerprint", "leader")
        )
    grouped_df = keyed_df.join(representatives_df, "fingerprint")
    return grouped_df.selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    key_blocks: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search. Buckets are keyed on ``key_blocks`` blocks (about 32 bits by default), and
    those with more than ``bucket_rows`` fingerprints are split further; neither setting affects the
    result.

    NULL and empty texts have fingerprint zero and are matched like any other. Duplicate rows are
    all returned. Rows with a NULL id are grouped too, but never supply the component id. Other
    columns are ignored. Empty input produces empty output.
    """
    fingerprints_df = keep(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(
        fingerprints_df, max_distance, key_blocks=key_blocks, bucket_rows=bucket_rows
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    key_blocks: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, with all columns.

    Rows with the same id and text are deduplicated. Representatives are selected by aggregation
    alone, so duplicates with different ids never skew a join key, however many there are.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    with steps(docs.sparkSession) as store:
        fingerprints_df = store(
            docs.select("doc_id", row_key().alias("key"), fingerprint_col)
        )
        components_df = _assign_component_roots(
            fingerprints_df, max_distance, key_blocks, bucket_rows, store
        )
        representatives_df = keep(
            _select_representatives(components_df).select("leader.key.*")
        )
    # Join on flat columns, not the struct, so dropDuplicates can reuse the join's partitioning.
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row")).select(
        "key.*", "row"
    )
    retained_df = keyed_df.join(
        representatives_df.hint("merge"), representatives_df.columns
    )
    return retained_df.dropDuplicates(representatives_df.columns).select("row.*")
