"""Load the order feed into a keyed table and look up orders."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.relational import (
    except_rows,
    deduplicate_by_key,
    project,
    filter_by_range,
)
from tablewright.runtime import run_concurrently
from tablewright.sources import storage
from tablewright.sources.files import inline_table, read_csv_columns
from tablewright.sources.keyed import KeyedTable

KEY = ("customer_id", "order_id")
ORDER_COLUMNS = (*KEY, "order_date", "total_amount", "product_category", "quantity")

TABLE_SCHEMA = """
    customer_id STRING, order_id STRING, order_date STRING, total_amount DECIMAL(18,2),
    product_category STRING, quantity INT, line_id BIGINT"""
FEED_SCHEMA = f"{TABLE_SCHEMA}, received_at TIMESTAMP_NTZ"
REJECTED_SCHEMA = f"{FEED_SCHEMA}, reason STRING"
LOAD_SUMMARY_SCHEMA = """
    n_lines BIGINT, n_inserted BIGINT, n_replaced BIGINT, n_stale BIGINT, n_rejected_so_far BIGINT,
    n_orders BIGINT, customer_orders BIGINT, customer_amount DECIMAL(28,2), range_orders BIGINT,
    range_amount DECIMAL(28,2)"""

# Maps each rejection reason to the predicate that a valid feed line must satisfy.
_VALIDATION_RULES = {
    "missing customer_id": "customer_id != ''",
    "missing order_id": "order_id != ''",
    "missing order_date": "order_date != ''",
    "missing product_category": "product_category != ''",
    "missing quantity": "quantity IS NOT NULL",
}


def read_feed(
    spark: SparkSession, path: str, multiline: bool | None = False
) -> DataFrame:
    """Read feed lines from CSV files with headers.

    Each line is a full snapshot of an order; a higher ``line_id`` means a newer version.
    """
    return read_csv_columns(spark, path, FEED_SCHEMA, multiline=multiline)


def get_valid_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that have every field required to store and look up an order."""
    return feed.filter(" AND ".join(_VALIDATION_RULES.values()))


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the first failed rule as ``reason``."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'"
        for reason, predicate in _VALIDATION_RULES.items()
    )
    return feed.withColumn("reason", F.expr(f"CASE {cases} END")).filter(
        "reason IS NOT NULL"
    )


def get_latest_orders(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest valid line for each order."""
    valid_lines = get_valid_lines(feed).select(*ORDER_COLUMNS, "line_id")
    return deduplicate_by_key(valid_lines, KEY, ["line_id"], "last")


class OrderStore:
    """The order table, stored in two layouts: by customer and order, and by category and date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location
        self.table = KeyedTable(
            spark,
            f"{location}/orders",
            TABLE_SCHEMA,
            KEY,
            order=["line_id"],
            layouts=[KEY, ("product_category", "order_date")],
        )

    def load(self, feed: DataFrame) -> DataFrame:
        """Upsert a batch and return its latest line per order with the ``action`` taken.

        Idempotent: reloading the same lines changes neither the orders nor the rejected lines.
        """
        merged, _ = run_concurrently(
            self.spark,
            lambda: self.table.merge(get_valid_lines(feed)),
            lambda: self._set_aside(feed),
        )
        return merged

    def _set_aside(self, feed: DataFrame) -> None:
        existing = self.rejected()
        rejects = project(get_rejected_lines(feed), existing.columns).to(
            existing.schema
        )
        except_rows(rejects, existing).write.parquet(
            f"{self.location}/rejected", mode="append"
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rejected lines across all batches."""
        if not storage.exists(self.spark, f"{self.location}/rejected"):
            return inline_table(self.spark, [], REJECTED_SCHEMA)
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(
            f"{self.location}/rejected"
        )

    def of_customer(self, customer_id: str) -> DataFrame:
        """Return a customer's orders, with a row number ``pos`` ordered by order id."""
        orders = self.table.lookup("customer_id", customer_id).select(*ORDER_COLUMNS)
        return with_row_numbers(orders, ["order_id"])

    def of_category(self, category: str, start_date: str, end_date: str) -> DataFrame:
        """Return a category's orders in an inclusive date range, with row numbers ordered by date.

        Dates are compared as strings.
        """
        return with_row_numbers(
            self._dated(category, start_date, end_date), ["order_date", *KEY]
        )

    def _dated(self, category: str, start_date: str, end_date: str) -> DataFrame:
        orders = self.table.lookup("product_category", category).select(*ORDER_COLUMNS)
        return filter_by_range(orders, "order_date", start_date, end_date)

    def load_and_account(
        self,
        feed: DataFrame,
        customer_id: str,
        category: str,
        start_date: str,
        end_date: str,
    ) -> tuple[Any, ...]:
        """Load a batch and return post-load metrics matching ``LOAD_SUMMARY_SCHEMA``.

        The metrics cover the batch's merge actions, the store's row counts and both lookups.
        """

        def count_and_sum(orders: DataFrame) -> tuple[Any, ...]:
            return orders.agg(F.count("*"), F.sum("total_amount")).first()

        merged = self.load(feed)
        n_lines, action_counts, n_rejected, n_orders, customer_totals, range_totals = (
            run_concurrently(
                self.spark,
                feed.count,
                lambda: dict(merged.groupBy("action").count().collect()),
                self.rejected().count,
                lambda: self.table.read().count(),
                lambda: count_and_sum(self.table.lookup("customer_id", customer_id)),
                lambda: count_and_sum(self._dated(category, start_date, end_date)),
            )
        )
        merge_counts = [
            action_counts.get(action, 0) for action in ("inserted", "replaced", "kept")
        ]
        return (
            n_lines,
            *merge_counts,
            n_rejected,
            n_orders,
            *customer_totals,
            *range_totals,
        )
