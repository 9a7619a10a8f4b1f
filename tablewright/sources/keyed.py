"""A Parquet table with one row per key, supporting batch upserts and optimized for lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.operators.joins import semi_join
from tablewright.operators.relational import (
    Keep,
    deduplicate_by_key,
    project,
    union_all,
)
from tablewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    map_concurrently,
    checkpoint_with_size,
)
from tablewright.sources.commits import Commit, CommitLog
from tablewright.sources.files import Schema, as_schema, inline_table

BYTES_PER_BUCKET = 8 * 2**30
MAX_BUCKETS = 4096
MAX_PENDING_PARTS = 16
MAX_DELTA_RATIO = 0.5
MAX_PUSHED_VALUES = 1000


class _Segment(NamedTuple):
    """A set of rows with unique keys, stored once per layout."""

    folder: str
    bytes: int
    buckets: int


class KeyedTable:
    """A table that keeps the first or last row per ``key`` by ``order`` across all merged batches.

    The table consists of a base segment and delta segments. Each segment stores one copy of its
    rows per entry in ``layouts``, sorted by those columns and hash-bucketed on the first. The first
    layout must start with a key column. A merge writes only changed rows; the deltas are compacted
    into the base once they exceed half its size.

    Deduplication does not depend on arrival order, so merges are idempotent. An interrupted merge
    leaves the table unchanged. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        order: Sequence[str],
        keep: Keep = "last",
        layouts: Sequence[Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self._log = CommitLog(spark, location)
        self.schema = as_schema(schema)
        self.key = list(key)
        self.order = list(order)
        self.keep = keep
        self.layouts = {columns[0]: list(columns) for columns in layouts or [key]}
        self._primary = next(iter(self.layouts))
        if self._primary not in self.key:
            raise ValueError("the first layout must start with a key column")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._parts(self._log.latest()), self._primary)

    def lookup(self, name: str, value: Any) -> DataFrame:
        """Return current rows where column ``name`` equals ``value``, using its layout if any."""
        literal = F.lit(value).cast(self.schema[name].dataType)
        if name not in self.layouts or value is None:
            return self.read().filter(column(name) == literal)
        return self._current(self._parts(self._log.latest()), name, [value])

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch and return its rows, deduplicated by key, with the ``action`` taken.

        The action is ``inserted``, ``replaced``, or ``kept`` if the stored row takes precedence
        or ties on ``order``.
        """
        previous_commit = self._log.latest()
        parts = self._parts(previous_commit)
        incoming = checkpoint_with_size(
            self._winners(project(batch, self.schema.names).to(self.schema))
        )
        if parts:
            result_df = checkpoint(self._compared(incoming, parts))
            changed_df = result_df.filter("action != 'kept'")
            changed_count = changed_df.count()
        else:
            result_df = changed_df = incoming.frame.withColumn(
                "action", F.lit("inserted")
            )
            changed_count = incoming.rows
        if changed_count:
            new_segment = self._write(
                changed_df, incoming.bytes * changed_count // incoming.rows
            )
            self._compact(
                self._log.commit(previous_commit, {"parts": [*parts, new_segment]})
            )
        return result_df

    def expire(self) -> list[str]:
        """Delete superseded versions written by this instance. Call only when no reader needs them.

        Returns the superseded folders from earlier runs, which are left for their owner to delete.
        """
        return self._log.expire(
            [segment.folder for segment in self._parts(self._log.latest())]
        )

    def _parts(self, commit: Commit) -> list[_Segment]:
        return [_Segment(*entry) for entry in commit.state.get("parts", [])]

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.key, self.order, self.keep)

    def _whole_key(self) -> Column:
        return F.struct(*map(column, self.key))

    def _scan(
        self, segment: _Segment, name: str, values: Sequence[Any] | None = None
    ) -> DataFrame:
        """Read a segment, optionally filtered to rows where column ``name`` is in ``values``.

        The filter prunes buckets and Parquet row groups.
        """
        reader = self.spark.read.schema(self.schema)
        df = reader.parquet(f"{self._log.location(segment.folder)}/by_{name}")
        if values is not None:
            values_df = inline_table(
                self.spark, list(zip(values)), project(df, [name]).schema
            )
            buckets = {
                row[0]
                for row in values_df.select(_bucket(name, segment.buckets)).collect()
            }
            predicate = column(name).isin(
                [value for value in values if value is not None]
            )
            predicate = (
                predicate | column(name).isNull() if None in values else predicate
            )
            df = df.filter(predicate & F.col("_bucket").isin(buckets))
        return project(df, self.schema.names)

    def _current(
        self, parts: Sequence[_Segment], name: str, values: Sequence[Any] | None = None
    ) -> DataFrame:
        """Return rows not superseded by a later segment, anti-joining on only the delta keys."""
        if not parts:
            return inline_table(self.spark, [], self.schema)
        scans = [self._scan(segment, name, values) for segment in parts]
        if len(parts) == 1:
            return scans[0]
        df = union_all(
            [scan.withColumn("_part", F.lit(i)) for i, scan in enumerate(scans)]
        )
        delta_keys = [
            self._scan(part, name).select(
                self._whole_key().alias("_key"), F.lit(i).alias("_later")
            )
            for i, part in enumerate(parts[1:], 1)
        ]
        is_superseded = (self._whole_key() == F.col("_key")) & (
            F.col("_part") < F.col("_later")
        )
        return df.join(union_all(delta_keys), is_superseded, "left_anti").drop("_part")

    def _compared(self, batch: SizedCheckpoint, parts: Sequence[_Segment]) -> DataFrame:
        """Add ``action`` by comparing order columns with the stored rows that have the same key."""
        values_df = project(batch.frame, [self._primary])
        pushdown = batch.rows <= MAX_PUSHED_VALUES
        values = [row[0] for row in values_df.collect()] if pushdown else None
        stored_df = union_all(
            [self._scan(segment, self._primary, values) for segment in parts]
        )
        batch_keys = SizedCheckpoint(
            project(batch.frame, self.key), batch.rows, batch.bytes
        )
        rank = F.struct(*map(column, self.order))
        agg_func = F.max if self.keep == "last" else F.min
        matched_df = semi_join(stored_df, batch_keys).groupBy(
            self._whole_key().alias("_key")
        )
        matched_df = matched_df.agg(agg_func(rank).alias("_stored"))
        replace = (
            rank > F.col("_stored") if self.keep == "last" else rank < F.col("_stored")
        )
        action = (
            F.when(F.isnull("_stored"), "inserted")
            .when(replace, "replaced")
            .otherwise("kept")
        )
        joined_df = batch.frame.join(
            matched_df, self._whole_key() == F.col("_key"), "left"
        )
        return joined_df.select(*map(column, self.schema.names), action.alias("action"))

    def _compact(self, commit: Commit) -> None:
        parts = self._parts(commit)
        base, *deltas = parts
        if sum(delta.bytes for delta in deltas) > MAX_DELTA_RATIO * base.bytes:
            retained, to_compact = [], parts
        elif len(deltas) > MAX_PENDING_PARTS:
            retained, to_compact = [base], deltas
        else:
            return
        merged = checkpoint_with_size(self._current(to_compact, self._primary))
        self._log.commit(
            commit, {"parts": [*retained, self._write(merged.frame, merged.bytes)]}
        )

    def _write(self, df: DataFrame, size: int) -> _Segment:
        buckets = min(math.ceil(size / BYTES_PER_BUCKET), MAX_BUCKETS)
        segment = _Segment(self._log.new_folder(), size, buckets)

        def write_layout(name: str) -> None:
            # Include the full key in the range partitioning to spread a skewed leading value
            # across many tasks.
            order = [
                column(n)
                for n in ("_bucket", *dict.fromkeys(self.layouts[name] + self.key))
            ]
            layout_df = project(df, self.schema.names).withColumn(
                "_bucket", _bucket(name, buckets)
            )
            layout_df.repartitionByRange(*order).sortWithinPartitions(
                *order
            ).write.parquet(
                f"{self._log.location(segment.folder)}/by_{name}", partitionBy="_bucket"
            )

        map_concurrently(self.spark, write_layout, self.layouts)
        return segment


def _bucket(name: str, buckets: int) -> Column:
    return F.pmod(F.hash(column(name)), buckets)
