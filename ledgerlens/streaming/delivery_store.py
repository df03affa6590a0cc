"""Deliveries applied to a stored invoice log, and a customer table kept current.

Three tables live in one store (:mod:`ledgerlens.sources.keyed_store`) and always
move on together:

* ``lines``: the invoice log by invoice.  A line's version is its delivery number
  (``batch_no``, 0 for history), so the latest delivery of an invoice counts,
  even if it comes in before an earlier one;
* ``invoices``: per invoice and customer, the totals of the lines that pass cleaning;
* ``customers``: the customer table.

A delivery reads its own rows, the earlier lines of its invoices, and the invoice
totals (far fewer rows than lines) of the customers it touches.  The store notes
which micro-batches and which deliveries it holds, so a replayed micro-batch or
a delivery that is sent again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import day_diff, exact_money
from ledgerlens.functions.numeric import MONEY_TYPE
from ledgerlens.operators import cleaning, customers, feed
from ledgerlens.schema import FEED_TEXT_SCHEMA, RAW_NAMES
from ledgerlens.sources import keyed_store
from ledgerlens.sources.keyed_store import Files, State
from ledgerlens.streaming.feed_stream import delivery_stream

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "n_orders",
    "n_line_items",
    "total_revenue",
    "tenure_days",
)


def clean_lines(log: DataFrame) -> DataFrame:
    return cleaning.clean_log(log.drop("batch_no"))


def customer_rows(clean: DataFrame) -> DataFrame:
    """Customer totals and tenure over clean lines."""
    return customers.with_recency(customers.customer_totals(clean)).select(*CUSTOMER_COLUMNS)


def invoice_totals(lines: DataFrame, step: int) -> DataFrame:
    """Per (invoice, customer) of cleaned ``lines``: first and last time, lines and exact revenue."""
    return clean_lines(lines.select(*RAW_NAMES)).groupBy("invoice", "customer_id").agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(exact_money(F.col("revenue"))).cast(MONEY_TYPE).alias("revenue"),
    ).withColumn("version", F.lit(step).cast("long"))


def _customers(invoices: DataFrame, step: int) -> DataFrame:
    return customers.totals_from_invoice_months(invoices).select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.col("n_orders").cast("long"),
        F.col("n_line_items").cast("long"),
        "total_revenue",
        day_diff(F.col("last_order_date"), F.col("first_order_date")).alias("tenure_days"),
        F.lit(step).cast("long").alias("version"),
    )


def init_store(spark: SparkSession, root: str, history: DataFrame) -> None:
    """Store the history, its invoice totals and its customer table, unless the store exists."""
    if keyed_store.load(spark, root):
        return

    def stored(rows: DataFrame, table: str) -> str:
        return keyed_store.write(rows.withColumn("live", F.lit(True)), root, table)

    lines = stored(history.select(*RAW_NAMES, F.lit(0).cast("long").alias("version")), "lines")
    invoices = stored(invoice_totals(spark.read.parquet(f"{root}/{lines}"), 0), "invoices")
    table = stored(_customers(spark.read.parquet(f"{root}/{invoices}"), 0), "customers")
    files = {"lines": ("invoice", lines), "invoices": ("invoice", invoices), "customers": ("customer_id", table)}
    tables = {name: Files(key, base, newest=0) for name, (key, base) in files.items()}
    keyed_store.commit(spark, root, State(0, tables, {"epoch": -1, "deliveries": []}))


def _not_yet_applied(text: DataFrame, known: list[str]) -> tuple[DataFrame, list[str]]:
    """Rows of deliveries, or of parts of them, that are not in ``known``, and names for these."""
    rows = F.sum(F.xxhash64(*text.columns).cast("decimal(20,0)")).alias("rows")
    parts = text.groupBy("batch_no").agg(F.count("*").alias("n"), rows).collect()
    names = {r["batch_no"]: f"{r['batch_no']}:{r['n']}:{r['rows']}" for r in parts}
    new = {number: name for number, name in names.items() if name not in known}
    return text.where(F.col("batch_no").isin(list(new))), list(new.values())


def apply_delivery(spark: SparkSession, root: str, delivery: DataFrame, epoch: int) -> None:
    """Update the log by the invoices of one micro-batch of delivered text, and the customers it touches.

    Parts of one delivery may come in several micro-batches; they add up.
    """
    state = keyed_store.load(spark, root)
    if epoch <= state.notes["epoch"]:
        return
    step = state.number + 1
    text, names = _not_yet_applied(delivery.select(*FEED_TEXT_SCHEMA.names), state.notes["deliveries"])
    if names:
        tables = state.tables

        def change(table: str, rows: DataFrame, keys: DataFrame) -> None:
            rows = keyed_store.with_marks(rows, keys, tables[table].key)
            tables[table].changes.append(keyed_store.write(rows, root, table))

        def current(table: str, keys: DataFrame) -> DataFrame:
            return keyed_store.read(spark, root, tables[table], keys)

        def keys_of_change(table: str) -> DataFrame:
            return spark.read.parquet(f"{root}/{tables[table].changes[-1]}").select(tables[table].key).distinct()

        latest = feed.latest_deliveries(text).withColumnRenamed("__latest", "version")
        typed = feed.feed_typed_read(text).withColumnRenamed("batch_no", "version").join(latest, ["invoice", "version"])
        change("lines", typed.select(*RAW_NAMES, "version"), latest)
        invoices = keys_of_change("lines")
        before = current("invoices", invoices).select("customer_id")
        change("invoices", invoice_totals(keyed_store.read_changed(spark, root, tables["lines"]), step), invoices.withColumn("version", F.lit(step).cast("long")))
        touched = before.unionByName(keyed_store.read_changed(spark, root, tables["invoices"]).select("customer_id")).distinct()
        touched = spark.read.parquet(f"{root}/{keyed_store.write(touched, root, 'touched')}")
        everything = keyed_store.read(spark, root, tables["invoices"]).join(touched, "customer_id", "left_semi")
        change("customers", _customers(everything, step), touched.withColumn("version", F.lit(step).cast("long")))
        state = keyed_store.compacted(spark, root, state)
    notes = {"epoch": epoch, "deliveries": state.notes["deliveries"] + names}
    keyed_store.commit(spark, root, State(step, state.tables, notes))


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored log with every delivery applied, latest delivery of an invoice winning."""
    lines = keyed_store.read(spark, root, keyed_store.load(spark, root).tables["lines"])
    return lines.select(F.col("version").alias("batch_no"), *RAW_NAMES)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table with every delivery applied."""
    return keyed_store.read(spark, root, keyed_store.load(spark, root).tables["customers"]).select(*CUSTOMER_COLUMNS)


def start_delivery_upsert(
    spark: SparkSession, landing: str, root: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Apply deliveries from ``landing``, some files per micro-batch (``init_store`` first).

    A delivery may come as several files, in one micro-batch or in several.
    """

    def apply(df: DataFrame, epoch: int) -> None:
        apply_delivery(spark, root, df, epoch)

    return (
        delivery_stream(spark, landing, files_per_batch)
        .writeStream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/delivery_upsert")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
