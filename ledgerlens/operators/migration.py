"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import day_diff
from ledgerlens.operators.ranking import SortKey, with_tiles_in_groups
from ledgerlens.operators.rfm import segment_expr

NEW = "New"


def customer_months(invoice_months: DataFrame) -> DataFrame:
    """Every customer in every month from their first one on, with all totals up to that month's end.

    Computed from :func:`ledgerlens.operators.customers.invoice_months`; months in
    which nobody buys are included.  Recency counts from the latest order of
    any customer by then.
    """
    # An invoice whose lines are dated in two months counts once, in the first.
    invoices = invoice_months.groupBy("customer_id", "invoice").agg(F.min("month").alias("month"))
    orders = invoices.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    active = invoice_months.groupBy("customer_id", "month").agg(F.max("last_ts").alias("last_ts"), F.sum("revenue").alias("revenue"))

    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = active.join(orders, ["customer_id", "month"], "left").select(
        "customer_id",
        "month",
        F.max("last_ts").over(so_far).alias("last_order_date"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("frequency"),
        F.sum("revenue").over(so_far).cast("double").alias("monetary"),
        F.lead("month").over(Window.partitionBy("customer_id").orderBy("month")).alias("next"),
    )
    # One row per calendar month of the log.
    last = invoice_months.agg(F.max("month")).scalar()
    until = F.coalesce(F.add_months("next", -1), last)
    filled = totals.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    latest = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_month = filled.groupBy("month").agg(F.max("last_order_date").alias("latest"))
    snapshots = by_month.select("month", F.max("latest").over(latest).alias("snapshot"))
    return filled.join(F.broadcast(snapshots), "month").select(
        "month", "customer_id", day_diff(F.col("snapshot"), F.col("last_order_date")).alias("days_since_last_order"), "frequency", "monetary"
    )


def segments_by_month(invoice_months: DataFrame, buckets: int = R.RFM_BUCKETS) -> DataFrame:
    """The RFM segment of each customer at the end of each month, as if the log ended there."""
    tie = SortKey("customer_id")
    orders = {
        "r_score": [SortKey("days_since_last_order", descending=True), tie],
        "f_score": [SortKey("frequency"), tie],
        "m_score": [SortKey("monetary"), tie],
    }
    scored = with_tiles_in_groups(customer_months(invoice_months), "month", orders, buckets)
    return scored.select("month", "customer_id", segment_expr().alias("segment"))


def segment_migration(invoice_months: DataFrame) -> DataFrame:
    """Customers per month, segment of the month before (``New`` if there was none) and segment now."""
    earlier = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = segments_by_month(invoice_months).select(
        "month", F.coalesce(earlier, F.lit(NEW)).alias("from_segment"), F.col("segment").alias("to_segment")
    )
    counts = moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n_customers"))
    of_from = F.sum("n_customers").over(Window.partitionBy("month", "from_segment"))
    return counts.withColumn("share_of_from", F.col("n_customers") / of_from)
