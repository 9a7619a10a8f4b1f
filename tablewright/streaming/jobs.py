"""Streaming counterparts of the batch jobs.

Each job reuses its batch transformations, and its result is independent of micro-batch boundaries,
arrival order and restarts. See ``sinks.start`` for the ``interval`` parameter.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.words import count_words
from tablewright.plans.cars import jobs as cars
from tablewright.plans.heart.exams import KEY as EXAM_KEY
from tablewright.plans.orders.jobs import OrderStore
from tablewright.sources.keyed import KeyedTable
from tablewright.sources.records import parse_files
from tablewright.streaming.sinks import AggregateTable, for_each_batch, start


def start_order_upsert_stream(
    feed_df: DataFrame, store: OrderStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming feed lines into the order table and quarantine each rejected line once."""
    return for_each_batch(
        feed_df, lambda batch, _: store.load(batch), store.location, interval
    )


class CarTable:
    """A table of the first record with a price for each car model across all ingested files.

    ``file_id_type`` is the SQL type of the IDs used to order files; use ``STRING`` for file paths.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_id_type: str = "STRING"
    ) -> None:
        schema = f"""car_model STRING, year_of_manufacture INT, price DOUBLE, fuel STRING,
            format_rank BIGINT, file_id {file_id_type}, record_no INT"""
        self._location = location
        self._table = KeyedTable(
            spark,
            f"{location}/table",
            schema,
            ["car_model"],
            cars.READING_ORDER,
            keep="first",
        )

    def follow(
        self, files_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Merge each micro-batch of files into the table and write a report of unreadable files."""
        return for_each_batch(files_df, self._load, self._location, interval)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_files(files_df, cars.FIELDS).persist()
        try:
            self._table.merge(
                cars.transform_cars(cars.extract_typed_records(parsed_df))
            )
            report_path = f"{self._location}/unreadable/batch={batch_id}"
            cars.unreadable(parsed_df).write.parquet(report_path, mode="overwrite")
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        """Return the current record for each car model."""
        return self._table.read().select(*cars.FIELDS)


class WordCounts(AggregateTable):
    """Running token counts over a stream of text lines."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, "word STRING, n BIGINT", ["word"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return count_words(stream_df)


class DailyDelays(AggregateTable):
    """Arrival-delay statistics per flight date and airline, including all late-arriving data."""

    KEY = ("flight_date", "reporting_airline")
    INPUT_SCHEMA = "flight_date DATE, reporting_airline STRING, arr_delay INT"

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = """flight_date DATE, reporting_airline STRING, n_flights BIGINT, n_missing BIGINT,
            mean DOUBLE, std DOUBLE, min_value INT, max_value INT"""
        super().__init__(spark, location, schema, self.KEY)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*self.KEY).agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.isnull("arr_delay")).alias("n_missing"),
            F.avg("arr_delay").alias("mean"),
            F.stddev("arr_delay").alias("std"),
            F.min("arr_delay").alias("min_value"),
            F.max("arr_delay").alias("max_value"),
        )


class ExamScores:
    """Disease probabilities for incoming exams, predicted by a saved model."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location

    def follow(
        self, exams_df: DataFrame, model_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Append each micro-batch's scores. The file sink commits exactly once, even on replay."""
        df = PipelineModel.load(model_path).transform(exams_df)
        writer = df.selectExpr(EXAM_KEY, "score AS probability").writeStream.format(
            "parquet"
        )
        return start(
            writer.option("path", f"{self._location}/table"), self._location, interval
        )

    def read(self) -> DataFrame:
        """Return the scores from all committed micro-batches."""
        reader = self._spark.read.schema(f"{EXAM_KEY} BIGINT, probability DOUBLE")
        return reader.parquet(f"{self._location}/table")
