"""Later text deliveries of invoice lines: typed read, quarantine, merge and audit.

A delivery (``batch_no``) is a set of invoice lines as text.  Rows whose
values all parse pass into the typed log; the others are set aside with the
first unreadable field.  An invoice's latest delivery replaces every
earlier version of it, including the history, so re-sent invoices count
once in their newest form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_sum
from ledgerlens.operators import cleaning
from ledgerlens.schema import RAW_NAMES
from ledgerlens.sources.readers import parse_text_log, with_parse_status

TEXT_COLUMNS = ("batch_no",) + RAW_NAMES


def feed_typed_read(feed_text: DataFrame) -> DataFrame:
    """Rows whose non-empty values all parse, with ``batch_no`` and the raw columns typed."""
    status = with_parse_status(feed_text.select(*TEXT_COLUMNS))
    return parse_text_log(status.where(F.col("reason").isNull()), keep=("batch_no",))


def feed_quarantine(feed_text: DataFrame) -> DataFrame:
    """Rows that cannot be read, unchanged, with ``reason`` = the first unreadable field."""
    status = with_parse_status(feed_text.select(*TEXT_COLUMNS))
    return status.where(F.col("reason").isNotNull())


def feed_clean_rows(feed_text: DataFrame) -> DataFrame:
    """Typed rows that pass the cleaning rules, in clean-log columns plus ``batch_no``."""
    return cleaning.transactions_clean(cleaning.flag_transactions(feed_typed_read(feed_text)), lead=("batch_no",))


def latest_deliveries(feed_text: DataFrame) -> DataFrame:
    """Per invoice, the highest delivery holding any of its rows, valid or not."""
    return feed_text.groupBy("invoice").agg(F.max("batch_no").alias("__latest"))


def merge_deliveries(history: DataFrame, feed_text: DataFrame) -> DataFrame:
    """The invoice log with deliveries applied, latest delivery of an invoice winning.

    History rows (``batch_no`` 0) survive only for invoices the feed never
    mentions.  An invoice's lines become the valid rows of its latest
    delivery; if none of them is valid the invoice vanishes.  Applying the
    deliveries one at a time in order gives the same table, and applying a
    delivery twice changes nothing.

    Both joins are keyed by invoice against a table with one row per
    invoice: adaptive execution broadcasts it when small and splits skewed
    invoice partitions otherwise.
    """
    latest = latest_deliveries(feed_text)
    typed = feed_typed_read(feed_text)
    current = typed.join(latest, "invoice").where(F.col("batch_no") == F.col("__latest"))
    kept = history.join(latest.select("invoice"), "invoice", "left_anti")
    cols = ["batch_no", *RAW_NAMES]
    return kept.select(F.lit(0).cast("long").alias("batch_no"), *RAW_NAMES).unionByName(current.select(*cols))


def delivery_audit(feed_text: DataFrame, history: DataFrame) -> DataFrame:
    """Per delivery: rows, rejected rows, repeated rows, invoices, re-sent and known invoices."""
    text = feed_text.select(*TEXT_COLUMNS)
    status = with_parse_status(text)
    rows = status.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("reason").isNotNull()).alias("n_quarantined")
    )
    distinct_rows = text.distinct().groupBy("batch_no").agg(F.count(F.lit(1)).alias("__distinct"))
    invoices = text.select("batch_no", "invoice").distinct()
    first_seen = invoices.groupBy("invoice").agg(F.min("batch_no").alias("__first"))
    known = history.select("invoice").distinct().withColumn("__known", F.lit(True))
    per_invoice = invoices.join(first_seen, "invoice").join(known, "invoice", "left")
    inv = per_invoice.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.count_if(F.col("__first") < F.col("batch_no")).alias("n_resent_invoices"),
        F.count_if(F.col("__known")).alias("n_history_invoices"),
    )
    return (
        rows.join(distinct_rows, "batch_no")
        .join(inv, "batch_no")
        .select(
            F.col("batch_no").cast("long"),
            F.col("n_rows").cast("long"),
            F.col("n_quarantined").cast("long"),
            (F.col("n_rows") - F.col("__distinct")).cast("long").alias("n_repeated_rows"),
            F.col("n_invoices").cast("long"),
            F.col("n_resent_invoices").cast("long"),
            F.col("n_history_invoices").cast("long"),
        )
        .orderBy("batch_no")
    )


def reactivated_targets(targets: DataFrame, snapshot: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """Targets who bought again after the snapshot, with their return orders and revenue."""
    snap = snapshot.select("snapshot").scalar()
    returns = (
        feed_clean.where(F.col("invoice_date") > snap)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_return_date"),
            F.count_distinct("invoice").alias("return_orders"),
            exact_sum(F.col("revenue")).cast("double").alias("return_revenue"),
        )
    )
    return targets.select("customer_id", "segment", "revenue_at_stake").join(returns, "customer_id").select(
        "customer_id",
        "segment",
        "revenue_at_stake",
        "first_return_date",
        F.col("return_orders").cast("long").alias("return_orders"),
        "return_revenue",
    )
