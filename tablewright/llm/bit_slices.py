"""Exact top-k inner-product search on a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Each block of rows stores
one bitmap per bit of each quantised component. Adding these bitmaps computes score bits for 64 rows
per machine word. The top rows are then selected by scanning from the most significant bit down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tasks import expand_counts
from tablewright.operators.relational import union_all
from tablewright.sources.steps import keep

_WORD_BITS = 64
_MAX_SCORE = 2.0**61
_MAX_TASKS = 100_000


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into 64-bit words along its last axis."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % _WORD_BITS)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_bitmaps(stacks: Iterator[np.ndarray], num_words: int) -> np.ndarray:
    """Sum bitmaps into bit slices, least significant first. Bitmaps in stack n have weight 2**n."""
    empty = np.zeros((0, num_words), np.uint64)
    sum_slices, carries = [empty], []
    while (addends := next(stacks, None)) is not None or carries:
        stack = np.concatenate([empty if addends is None else addends, *carries])
        carries = []
        while len(stack) > 2:
            num_triples = len(stack) // 3
            a, b, c = stack[: 3 * num_triples].reshape(3, num_triples, num_words)
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            c ^= partial_sum
            stack = stack[2 * num_triples :]
        if len(stack) == 2:
            carries.append(stack[:1] & stack[1:])
        sum_slices.append(np.bitwise_xor.reduce(stack, keepdims=True))
    return np.concatenate(sum_slices)


def top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return indices of the top k eligible rows by bit-sliced value, breaking ties by row order."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    remaining = k
    for bitmap in slices[::-1]:
        has_bit = candidates & bitmap
        count = int(np.bitwise_count(has_bit).sum())
        if count > remaining:
            candidates = has_bit
        else:
            selected = selected | has_bit
            candidates = candidates ^ has_bit
            remaining = remaining - count
    return np.concatenate(
        [_set_bit_indices(selected), _set_bit_indices(candidates)[:remaining]]
    )


class BitSlicedBlock:
    """Vectors sorted by id, with components stored as offsets from each dimension's minimum."""

    def __init__(
        self, ids: np.ndarray, minimums: np.ndarray, slices: np.ndarray
    ) -> None:
        self.ids = ids
        self.floors = minimums
        self.slices = slices
        self._signed = np.stack([slices, ~slices])

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        """Build a bit-sliced block from the rows of an integer matrix."""
        order = np.argsort(ids)
        minimums = vectors.min(axis=0)
        offsets = (vectors[order] - minimums).T
        bits = range(max(int(offsets.max()).bit_length(), 1))
        return cls(
            ids[order],
            minimums,
            np.stack([_pack_bitmap(offsets >> b & 1 > 0) for b in bits], 1),
        )

    @classmethod
    def load(cls, row: dict[str, bytes]) -> BitSlicedBlock:
        """Deserialize a block from one row of the index."""
        ids = np.frombuffer(row["ids"], "<i8")
        minimums = np.frombuffer(row["floors"], "<i8")
        shape = (len(minimums), -1, math.ceil(len(ids) / _WORD_BITS))
        return cls(ids, minimums, np.frombuffer(row["slices"], "<u8").reshape(shape))

    def search(
        self, query: np.ndarray, k: int, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top k rows, excluding rows with id ``skip``."""
        num_dims, num_bits, num_words = self.slices.shape
        query = np.pad(query[:num_dims], (0, max(num_dims - len(query), 0)))
        magnitudes, is_negative = np.abs(query), query < 0
        if magnitudes @ (np.abs(self.floors) + 2.0**num_bits) >= _MAX_SCORE:
            raise OverflowError("the scores of these vectors do not fit in 64 bits")

        # Shift-and-add multiplication: add a shifted component for each set bit of its weight.
        # Negative weights add the complement instead; the constant offset is corrected below.
        shift_count = int(magnitudes.max()).bit_length()
        shifts, dims = np.nonzero(magnitudes >> np.arange(shift_count)[:, None] & 1)
        base_indices = (is_negative[dims] * num_dims + dims) * num_bits - shifts
        bitmaps = self._signed.reshape(-1, num_words)
        stacks = (
            bitmaps[
                base_indices[(shifts <= bit_pos) & (bit_pos < shifts + num_bits)]
                + bit_pos
            ]
            for bit_pos in range(shift_count + num_bits - 1)
        )
        score_slices = add_bitmaps(stacks, num_words)
        score_offset = query @ self.floors - magnitudes[is_negative].sum() * (
            2**num_bits - 1
        )

        top_rows = top_k_rows(score_slices, _pack_bitmap(self.ids != skip), k)
        score_bits = (
            score_slices.view(np.int64)[:, top_rows // _WORD_BITS]
            >> top_rows % _WORD_BITS
            & 1
        )
        return (
            self.ids[top_rows],
            (score_bits << np.arange(len(score_slices))[:, None]).sum(axis=0)
            + score_offset,
        )


def quantise_vectors(vectors_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``codes``.

    Rows with a NULL id or vector, or with a NULL, NaN or infinite component, are dropped.
    """
    all_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    return vectors_df.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) codes",
    )


def _to_padded_matrix(codes: pa.Array) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padding the shorter ones."""
    lengths = codes.value_lengths().to_numpy()
    values = codes.flatten().to_numpy()
    if (np.abs(values.astype(float)) >= _MAX_SCORE).any():
        raise OverflowError("a quantised component does not fit in 64 bits")
    matrix = np.zeros((len(codes), lengths.max(initial=1)), np.int64)
    matrix[expand_counts(lengths)] = values
    return matrix


def _build_sliced_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := list(filter(len, batches)):
        rows = pa.concat_batches(non_empty_batches)
        block = BitSlicedBlock.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["codes"])
        )
        columns = {
            name: [getattr(block, name).tobytes()]
            for name in ("ids", "floors", "slices")
        }
        yield pa.record_batch(
            {"block": np.int32([TaskContext.get().partitionId()]), **columns}
        )


def build_index(codes_df: DataFrame, block_values: int = 2**20) -> DataFrame:
    """Build and materialize an index of ``quantise_vectors`` output, with one row per block.

    Rows are partitioned round-robin into blocks of about ``block_values`` components.
    The index can be written as Parquet and searched later.
    """
    [(num_rows, num_dims)] = codes_df.agg(
        F.count("*"), F.max(F.size("codes"))
    ).collect()
    partitioned_df = codes_df.repartition(
        max(math.ceil(num_rows * (num_dims or 1) / block_values), 1)
    )
    return keep(
        partitioned_df.mapInArrow(
            _build_sliced_block, "block INT, ids BINARY, floors BINARY, slices BINARY"
        )
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own: bool
) -> Iterator[pa.RecordBatch]:
    """Search each (block, query group) tile. Its block row must precede its query row, if any."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if row["queries"].null_count:
            block = BitSlicedBlock.load(*row.to_pylist())
            continue
        queries = row["queries"].flatten()
        query_ids = queries.field("vec_id").to_numpy()
        matches = [
            block.search(query, k, query_id if exclude_own else None)
            for query_id, query in zip(
                query_ids, _to_padded_matrix(queries.field("codes"))
            )
        ]
        ids, scores = zip(*matches)
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, list(map(len, ids))),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    group_values: int = 2**17,
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries_df`` is the output of ``quantise_vectors``. Queries are split into groups of at most
    about ``group_values`` components. Each group is paired with each block once and emits up to k
    rows per query, so neither side is broadcast. ``exclude_own`` skips rows with the query's id.

    Ties are broken by ascending id. If there are fewer than k candidates, all are returned. Shorter
    vectors are zero-padded. Duplicate indexed rows count as separate candidates, while queries are
    deduplicated by id, keeping the smallest ``codes``. Other columns are ignored. The result is
    empty if either input is empty. The search fails if a score could overflow a 64-bit integer.
    """
    unique_queries_df = queries_df.groupBy("vec_id").agg(F.min("codes").alias("codes"))
    [(num_queries, num_dims)] = queries_df.agg(
        F.count("*"), F.max(F.size("codes"))
    ).collect()
    [(max_block_id,)] = index_df.agg(F.coalesce(F.max("block"), F.lit(0))).collect()
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        math.ceil(num_queries * (num_dims or 1) / group_values),
        math.ceil(parallelism / (max_block_id + 1)),
    )
    query_groups_df = unique_queries_df.groupBy(
        F.pmod(F.xxhash64("vec_id"), num_groups).alias("group")
    ).agg(F.collect_list(F.struct("vec_id", "codes")).alias("queries"))

    def replicate_to_tiles(df: DataFrame, id_col: str, max_id: int) -> DataFrame:
        replicated_df = df.withColumn(
            id_col, F.explode(F.sequence(F.lit(0), F.lit(max_id)))
        )
        return replicated_df.withColumn(
            "tile", F.expr(f"bigint(block) * {num_groups} + group")
        )

    # Tiles are few and equal in cost, so partition round-robin instead of by hash to avoid skew.
    num_partitions = min(num_groups * (max_block_id + 1), _MAX_TASKS)
    candidates_df = (
        union_all(
            [
                replicate_to_tiles(index_df, "group", num_groups - 1),
                replicate_to_tiles(query_groups_df, "block", max_block_id),
            ]
        )
        .repartitionById(num_partitions, (F.col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile", F.isnotnull("queries"))
        .mapInArrow(
            partial(_search_tiles, k=k, exclude_own=exclude_own),
            "query_id LONG, vec_id LONG, score LONG",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(f"rank <= {k}")
