"""Cleaning of the raw invoice-line log and its audit.

Four independent flags mark lines that cannot be used for customer
analysis: cancellations, non-product codes, guest checkouts and
non-positive quantity or price.  The clean log keeps lines whose flags
are all false; the audit puts each line under the first rule it fails.
Nothing is de-duplicated: a cancellation removes only itself, never the
sale it reverses, so revenue is gross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import exact_sum, round_decimal_half_up, round_half_even, round_half_up
from ledgerlens.schema import RAW_NAMES, SHEET, TEXT_COLUMNS


def normalize_raw(df: DataFrame, null_text: str | None = "nan") -> DataFrame:
    """Force the text columns to text; a missing value becomes ``null_text``.

    Existing text, including an existing ``nan``, is unchanged.  With
    ``null_text=None`` missing values stay NULL.
    """
    cols = []
    for name in df.columns:
        if name in TEXT_COLUMNS:
            c = F.col(name).cast("string")
            if null_text is not None:
                c = F.coalesce(c, F.lit(null_text))
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def combine_sources(sources: list[tuple[str | None, DataFrame]], column: str = SHEET) -> DataFrame:
    """Stack labelled extracts by column name, keeping every row.

    Each source is ``(label, frame)``; a ``None`` label means the frame
    already carries its label in ``column``.  The label comes first, then
    the raw columns; a column missing from a source is NULL there.
    """
    parts = []
    for label, df in sources:
        if label is not None:
            df = df.select(F.lit(label).alias(column), *[c for c in df.columns if c != column])
        parts.append(df)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    lead = [column] + [n for n in RAW_NAMES if n in out.columns]
    rest = [c for c in out.columns if c not in lead]
    return out.select(*lead, *rest)


def non_product_codes(spark: SparkSession, codes: tuple[str, ...] = R.NON_PRODUCT_CODES) -> DataFrame:
    """The non-product blocklist as a one-column table ``stock_code``."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in codes])).alias("stock_code"))


def flag_transactions(raw: DataFrame, rules: R.CleaningRules = R.CleaningRules()) -> DataFrame:
    """Adds the four cleaning flags under three-valued logic.

    Matching is case-sensitive with no trimming.  ``is_non_positive`` is
    NULL when neither quantity nor price is known to be <= 0 and one of
    them is NULL.
    """
    return raw.withColumns(
        {
            "is_cancelled": F.col("invoice").startswith(rules.cancellation_prefix),
            "is_non_product": F.col("stock_code").isin(list(rules.non_product_codes))
            | F.col("stock_code").startswith(rules.gift_prefix)
            | F.col("stock_code").endswith(rules.fee_suffix),
            "is_missing_customer": F.col("customer_id").isNull(),
            "is_non_positive": (F.col("quantity") <= 0) | (F.col("price") <= 0),
        }
    )


def transactions_clean(flagged: DataFrame, lead: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose four flags are all false, renamed, with line revenue.

    A NULL flag drops the line.  The customer id becomes a whole number
    (rounded, not truncated).  ``lead`` names extra columns to keep in front.
    """
    keep = (
        ~F.col("is_cancelled")
        & ~F.col("is_non_product")
        & ~F.col("is_missing_customer")
        & ~F.col("is_non_positive")
    )
    return flagged.where(keep).select(
        *lead,
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        F.col("price").alias("unit_price"),
        F.rint("customer_id").cast("long").alias("customer_id"),
        "country",
        (F.col("quantity") * F.col("price")).alias("revenue"),
    )


def clean_log(raw: DataFrame, rules: R.CleaningRules = R.CleaningRules()) -> DataFrame:
    """Raw log to clean log in one step."""
    return transactions_clean(flag_transactions(raw, rules))


def removal_reason(flagged: DataFrame) -> DataFrame:
    """Adds ``removal_reason``: the first rule that holds, else ``kept``.

    A NULL flag does not hold, so a line with only a NULL flag is ``kept``
    here although the clean log drops it.
    """
    reason = (
        F.when(F.col("is_cancelled"), F.lit(R.REASON_CANCELLED))
        .when(F.col("is_non_product"), F.lit(R.REASON_NON_PRODUCT))
        .when(F.col("is_missing_customer"), F.lit(R.REASON_MISSING_CUSTOMER))
        .when(F.col("is_non_positive"), F.lit(R.REASON_NON_POSITIVE))
        .otherwise(F.lit(R.REASON_KEPT))
    )
    return flagged.withColumn("removal_reason", reason)


def share_of_total(grouped: DataFrame, column: str, digits: int, out: str) -> DataFrame:
    """Adds ``out`` = 100 x column / total over a small grouped table, halves away from zero.

    The window has no partition key, so use it only on tables of a few rows
    (one row per reason or segment).
    """
    total = F.sum(column).over(Window.partitionBy())
    return grouped.withColumn(out, round_half_up(F.lit(100.0) * F.col(column) / total, digits))


def removed_rows_summary(flagged: DataFrame) -> DataFrame:
    """Lines per removal reason with their percent of all lines, largest first."""
    counts = removal_reason(flagged).groupBy("removal_reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return share_of_total(counts, "n_rows", 2, "pct_of_total").orderBy(
        F.desc("n_rows"), "removal_reason"
    )


def kept_removed_totals(summary: DataFrame) -> DataFrame:
    """Raw, kept and removed line counts with their percents (1 place, halves to even)."""
    agg = summary.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(
            F.sum(F.when(F.col("removal_reason") == R.REASON_KEPT, F.col("n_rows"))), F.lit(0)
        ).cast("long").alias("kept_rows"),
    )
    def pct(c: str):
        share = F.lit(100.0) * F.col(c) / F.col("raw_rows")
        return F.when(F.col("raw_rows") > 0, round_half_even(share, 1))

    return agg.withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows")).select(
        "raw_rows",
        "kept_rows",
        "removed_rows",
        pct("kept_rows").alias("kept_pct"),
        pct("removed_rows").alias("removed_pct"),
    )


def clean_checks(clean: DataFrame) -> DataFrame:
    """One row of sanity figures over the clean log; the last three should be 0."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        round_decimal_half_up(exact_sum(F.col("revenue")), 2).alias("total_revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue_rows"),
        F.count_if(F.col("revenue") <= 0).alias("non_positive_revenue_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
    )


def clean_kpis(clean: DataFrame) -> DataFrame:
    """Distinct customers and exact total revenue (2 places, halves away from zero)."""
    return clean.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.coalesce(round_decimal_half_up(exact_sum(F.col("revenue")), 2), F.lit(0.0)).alias(
            "total_revenue"
        ),
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """The analysis date: the latest clean invoice time, as one row ``snapshot``."""
    return clean.agg(F.max("invoice_date").alias("snapshot"))


def clean_checks_from_invoice_months(inv: DataFrame) -> DataFrame:
    """:func:`clean_checks` computed from per-(customer, invoice, month) aggregates."""
    return inv.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.min("first_ts").alias("first_invoice_date"),
        F.max("last_ts").alias("last_invoice_date"),
        round_decimal_half_up(F.sum("revenue"), 2).alias("total_revenue"),
        F.coalesce(F.sum("n_negative"), F.lit(0)).cast("long").alias("negative_revenue_rows"),
        F.coalesce(F.sum("n_non_positive"), F.lit(0)).cast("long").alias("non_positive_revenue_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n_lines"))), F.lit(0))
        .cast("long")
        .alias("null_customer_rows"),
    )


def clean_kpis_from_invoice_months(inv: DataFrame) -> DataFrame:
    """:func:`clean_kpis` computed from per-(customer, invoice, month) aggregates."""
    return inv.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.coalesce(round_decimal_half_up(F.sum("revenue"), 2), F.lit(0.0)).alias("total_revenue"),
    )
