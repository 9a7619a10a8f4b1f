"""Queries over the tables ``order_feed`` and ``order_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import except_rows
from tablewright.plans.orders.jobs import (
    LOAD_SUMMARY_SCHEMA,
    KEY,
    ORDER_COLUMNS,
    OrderStore,
    get_latest_orders,
)
from tablewright.plans.orders.requests import (
    answer_customer_requests,
    answer_range_requests,
)
from tablewright.runtime import new_scratch_path
from tablewright.sources.files import inline_table, read_table

BATCH_START = "TIMESTAMP_NTZ '2024-08-01 00:00:00'"

# Default lookup parameters.
CUSTOMER = "C001"
CATEGORY = "Electronics"
START_DATE = "2024-05-27"
END_DATE = "2024-06-29"


def _read_order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_feed")


def _split_history_and_batch(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return feed.filter(f"received_at < {BATCH_START}"), feed.filter(
        f"received_at >= {BATCH_START}"
    )


def _build_order_store(feed: DataFrame) -> OrderStore:
    store = OrderStore(feed.sparkSession, new_scratch_path(feed.sparkSession, "orders"))
    store.load(feed)
    return store


def order_batch_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load lines received before August, upsert the rest, and return each order with its action."""
    history, batch = _split_history_and_batch(_read_order_feed(spark, sf_dir))
    store = _build_order_store(history)
    actions = store.load(batch).select(*KEY, "action")
    return (
        store.table.read().join(actions, list(KEY), "left").fillna({"action": "kept"})
    )


def order_delivery_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed in monthly batches and return the load metrics and lookup totals for each."""
    feed = _read_order_feed(spark, sf_dir)
    month = F.trunc("received_at", "month")
    store = OrderStore(spark, new_scratch_path(spark, "orders"))
    summaries = []
    for month_start, next_month in sorted(
        feed.select(month, F.add_months(month, 1)).distinct().collect()
    ):
        batch = feed.filter(
            (F.col("received_at") >= month_start) & (F.col("received_at") < next_month)
        )
        metrics = store.load_and_account(
            batch, CUSTOMER, CATEGORY, START_DATE, END_DATE
        )
        summaries.append((month_start, *metrics))
        store.table.expire()
    return inline_table(spark, summaries, f"delivery_month DATE, {LOAD_SUMMARY_SCHEMA}")


def order_new_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct order versions first received on or after ``BATCH_START``."""
    history, batch = _split_history_and_batch(_read_order_feed(spark, sf_dir))
    return except_rows(batch.select(*ORDER_COLUMNS), history.select(*ORDER_COLUMNS))


def orders_by_customer(
    spark: SparkSession, sf_dir: str, customer_id: str = CUSTOMER
) -> DataFrame:
    """Load the order table and fetch one customer's orders, numbered by order id."""
    return _build_order_store(_read_order_feed(spark, sf_dir)).of_customer(customer_id)


def orders_by_category_dates(
    spark: SparkSession,
    sf_dir: str,
    category: str = CATEGORY,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Load the order table and fetch one category's orders in a date range, numbered by date."""
    return _build_order_store(_read_order_feed(spark, sf_dir)).of_category(
        category, start_date, end_date
    )


def order_customer_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of every customer lookup in the request table."""
    requests = read_table(spark, sf_dir, "order_requests")
    return answer_customer_requests(
        requests, get_latest_orders(_read_order_feed(spark, sf_dir))
    )


def order_range_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of every category and date-range lookup in the request table."""
    requests = read_table(spark, sf_dir, "order_requests")
    return answer_range_requests(
        requests, get_latest_orders(_read_order_feed(spark, sf_dir))
    )
