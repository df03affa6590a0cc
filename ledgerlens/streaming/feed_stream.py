"""Continuous processing of invoice-line deliveries.

Deliveries land as Parquet files of text columns in a folder.  Two jobs
read them as a stream, oldest file first, one file per micro-batch:

* ``start_clean_append``: parses and cleans each delivery and appends the
  clean rows (and, apart, the unreadable rows) to Parquet tables.  File
  sinks commit each micro-batch in their own log, and the checkpoint
  records which files were read, so a restart neither drops nor repeats a
  delivery.  Late rows of any age are kept: there is no watermark.
* ``start_daily_revenue``: lines, distinct invoices, distinct customers and
  exact revenue per (invoice day, country).  Each micro-batch writes one row
  per invoice and customer to a folder named by its batch id, and readers
  add these up, so no state grows with the number of invoices.  A
  replayed micro-batch writes the same rows again as a second attempt, and
  readers take one attempt per batch, so the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import exact_sum
from ledgerlens.operators import feed
from ledgerlens.schema import FEED_TEXT_SCHEMA
from ledgerlens.sources import writers


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Deliveries as a stream of text rows, oldest file first."""
    return (
        spark.readStream.schema(FEED_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def start_clean_append(
    spark: SparkSession, landing: str, clean_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the clean-append and quarantine streams; returns both queries."""
    src = delivery_stream(spark, landing)
    queries = []
    for name, frame, out in (
        ("clean", feed.feed_clean_rows(src), clean_dir),
        ("quarantine", feed.feed_quarantine(src), quarantine_dir),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def daily_invoices(clean: DataFrame) -> DataFrame:
    """Lines and exact revenue per day, country, invoice and customer."""
    return clean.groupBy(F.to_date("invoice_date").alias("invoice_day"), "country", "invoice", "customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum(F.col("revenue")).alias("revenue")
    )


def start_daily_revenue(
    spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the daily-revenue stream; each micro-batch writes its invoices under ``out_dir``."""

    def write_batch(clean: DataFrame, batch_id: int) -> None:
        writers.write_attempt(daily_invoices(clean), f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        feed.feed_clean_rows(delivery_stream(spark, landing))
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/daily_revenue")
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily revenue table, added up from the invoices of all micro-batches."""
    return (
        writers.read_attempts(spark, out_dir)
        .groupBy("invoice_day", "country")
        .agg(
            F.sum("n_lines").cast("long").alias("n_lines"),
            F.count_distinct("invoice").cast("long").alias("n_invoices"),
            F.count_distinct("customer_id").cast("long").alias("n_customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
