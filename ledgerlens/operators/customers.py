"""Per-customer summary of the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import day_diff, exact_sum, month_start


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: first and last order, distinct invoices, lines and exact revenue.

    One hash aggregation keyed by customer.  Partial aggregation before the
    shuffle keeps a customer with a large share of all lines to one row per
    map task; the distinct-invoice count is planned as a two-level
    aggregation keyed first by (customer, invoice).
    """
    return clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
        F.count_distinct("invoice").alias("n_orders"),
        F.count(F.lit(1)).alias("n_line_items"),
        exact_sum(F.col("revenue")).cast("double").alias("total_revenue"),
    )


def with_recency(totals: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Adds tenure and recency in calendar days.

    ``snapshot`` is a one-row frame with column ``snapshot``; by default it
    is the latest last order, which equals the latest clean invoice time.
    It enters the plan as an uncorrelated scalar subquery, computed once.
    """
    if snapshot is None:
        snap = totals.agg(F.max("last_order_date")).scalar()
    else:
        snap = snapshot.select("snapshot").scalar()
    return (
        totals.select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            F.col("n_orders").cast("long").alias("n_orders"),
            F.col("n_line_items").cast("long").alias("n_line_items"),
            "total_revenue",
            day_diff(F.col("last_order_date"), F.col("first_order_date")).alias("tenure_days"),
            day_diff(snap, F.col("last_order_date")).alias("days_since_last_order"),
        )
    )


def customer_base(clean: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """One row per customer: dates, orders, lines, exact revenue, tenure and recency."""
    return with_recency(customer_totals(clean), snapshot)


def invoice_months(clean: DataFrame) -> DataFrame:
    """Per (customer, invoice, calendar month): line-level aggregates of the clean log.

    Every customer-, month- and log-level figure the analytics need is a
    combination of these rows (exact sums add, counts add, minima and
    maxima combine, distinct counts re-count keys), so one scan of the log
    feeds them all.  The table has one row per invoice in practice, far
    fewer than lines.
    """
    return clean.groupBy(
        "customer_id", "invoice", month_start(F.col("invoice_date")).alias("month")
    ).agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum(F.col("revenue")).alias("revenue"),
        F.count_if(F.col("revenue") < 0).alias("n_negative"),
        F.count_if(F.col("revenue") <= 0).alias("n_non_positive"),
    )


def totals_from_invoice_months(inv: DataFrame) -> DataFrame:
    """:func:`customer_totals` computed from :func:`invoice_months`."""
    return inv.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_order_date"),
        F.max("last_ts").alias("last_order_date"),
        F.count_distinct("invoice").alias("n_orders"),
        F.sum("n_lines").alias("n_line_items"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )
