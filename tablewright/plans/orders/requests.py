"""Batch processing of order lookup requests.

Joining requests directly to orders would cause a many-to-many row explosion, and requests are
skewed towards a few customers and categories. The orders are therefore pre-aggregated, so each
request needs a fixed number of lookups regardless of how many orders it matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import Lookup, lookup_join
from tablewright.operators.ordering import RunningAggregate, with_running_aggregates
from tablewright.operators.relational import union_all
from tablewright.runtime import SizedCheckpoint, checkpoint_with_size


def answer_customer_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count, total and order id range for each request with a ``customer_id``."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        F.sum("total_amount").alias("total_amount"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    customer_requests = requests.filter("customer_id IS NOT NULL").select(
        "request_id", "customer_id"
    )
    return lookup_join(
        customer_requests, Lookup(customer_totals, "customer_id")
    ).selectExpr(
        "request_id",
        "coalesce(n_orders, 0) AS n_orders",
        "total_amount",
        "first_order_id",
        "last_order_id",
    )


def answer_range_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count, total and date range for each request with a ``product_category``.

    Orders match from ``start_date`` to ``end_date`` inclusive, compared as strings. Each result is
    the running total through the end date minus the running total before the start date.
    """
    range_requests = requests.filter("product_category IS NOT NULL")
    totals = checkpoint_with_size(
        _get_cumulative_totals_at_bounds(range_requests, orders)
    )

    def build_lookup(join_key: str, totals_column: str) -> Lookup:
        lookup_df = totals.frame.selectExpr(
            f"(product_category, order_date) AS {join_key}", totals_column
        )
        return Lookup(SizedCheckpoint(lookup_df, totals.rows, totals.bytes), join_key)

    keyed_requests = range_requests.selectExpr(
        "request_id",
        "(product_category, start_date AS order_date) AS start_key",
        "(product_category, end_date AS order_date) AS end_key",
    )
    joined = lookup_join(
        keyed_requests,
        build_lookup("start_key", "before"),
        build_lookup("end_key", "through"),
    )
    has_orders = "through.orders > before.orders"
    amount_expr = (
        "if(through.amounts > before.amounts, through.total - before.total, NULL)"
    )
    return joined.selectExpr(
        "request_id",
        f"if({has_orders}, through.orders - before.orders, 0) AS n_orders",
        f"CAST({amount_expr} AS DECIMAL(28,2)) AS total_amount",
        f"if({has_orders}, before.next_date, NULL) AS first_date",
        f"if({has_orders}, through.last_date, NULL) AS last_date",
    )


def _get_cumulative_totals_at_bounds(
    requests: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute per-category running totals ``before`` and ``through`` each requested date bound."""
    bounds = requests.filter("start_date <= end_date").selectExpr(
        "product_category",
        "explode(array(start_date, end_date)) AS order_date",
        "true AS asked",
    )
    order_rows = orders.selectExpr(
        "product_category", "order_date", "total_amount", "false AS asked"
    )
    daily_totals = (
        union_all([order_rows, bounds])
        .groupBy("product_category", "order_date")
        .agg(
            F.expr("bool_or(asked) AS asked"),
            F.expr("count_if(NOT asked) AS day_orders"),
            F.expr("count(total_amount) AS day_amounts"),
            F.expr("coalesce(sum(total_amount), 0) AS day_total"),
        )
    )
    order_date_expr = "if(day_orders > 0, order_date, NULL)"
    running_totals = with_running_aggregates(
        daily_totals,
        order=["order_date"],
        by=["product_category"],
        orders=RunningAggregate("sum", "day_orders"),
        amounts=RunningAggregate("sum", "day_amounts"),
        total=RunningAggregate("sum", "day_total"),
        last_date=RunningAggregate("max", order_date_expr),
        next_date=RunningAggregate("min", order_date_expr, "from"),
    )
    return running_totals.filter("asked").selectExpr(
        "product_category",
        "order_date",
        """(orders - day_orders AS orders, amounts - day_amounts AS amounts,
            total - day_total AS total, next_date) AS before""",
        "(orders, amounts, total, last_date) AS through",
    )
