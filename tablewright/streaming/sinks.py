"""Helpers for checkpointed streaming queries that can be stopped and resumed at any time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.sources.files import Schema
from tablewright.sources.keyed import KeyedTable


def stream_parquet(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``location``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all data that has arrived since the last run and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{location}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    location: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, as batches may be replayed."""
    return start(
        df.writeStream.outputMode("update").foreachBatch(handler), location, interval
    )


class AggregateTable(ABC):
    """The materialized result of a streaming aggregation.

    Spark's state store holds each group's running aggregate. There is no watermark, so late data is
    never dropped. Each micro-batch upserts the changed groups, keeping the latest version of each.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ) -> None:
        self._location = location
        self._table = KeyedTable(
            spark,
            f"{location}/table",
            f"{schema}, batch_id BIGINT",
            key,
            order=["batch_id"],
        )

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Group and aggregate the input stream into the table's columns."""

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the table after each micro-batch."""

        def upsert_batch(changed_df: DataFrame, batch_id: int) -> None:
            self._table.merge(changed_df.withColumn("batch_id", F.lit(batch_id)))

        return for_each_batch(
            self.aggregate(stream_df), upsert_batch, self._location, interval
        )

    def read(self) -> DataFrame:
        """Return each group's aggregate across all processed micro-batches."""
        return self._table.read().drop("batch_id")
