"""Declared schemas of the invoice-line log and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw log columns and their declared types, in order.  A leading ``sheet``
# column (the period-extract label) is optional and kept when present.
RAW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("invoice", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoice_date", T.TimestampNTZType()),
    ("price", T.DoubleType()),
    ("customer_id", T.DoubleType()),
    ("country", T.StringType()),
)
RAW_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_COLUMNS)
TEXT_COLUMNS: tuple[str, ...] = ("invoice", "stock_code", "description", "country")
SHEET = "sheet"

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
SHEETED_RAW_SCHEMA = T.StructType(
    [T.StructField(SHEET, T.StringType(), True)] + list(RAW_SCHEMA.fields)
)

# A text delivery: every raw column as text, plus the delivery number.
FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("batch_no", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in RAW_NAMES]
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
)

FLAG_COLUMNS: tuple[str, ...] = (
    "is_cancelled",
    "is_non_product",
    "is_missing_customer",
    "is_non_positive",
)

CUSTOMER_BASE_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "n_orders",
    "n_line_items",
    "total_revenue",
    "tenure_days",
    "days_since_last_order",
)

RFM_SCORE_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "days_since_last_order",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
)

TARGET_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "segment",
    "last_order_date",
    "days_since_last_order",
    "n_orders",
    "historical_value",
    "projected_12m_value",
    "transparent_clv_12m",
    "revenue_at_stake",
)

COHORT_RETENTION_COLUMNS: tuple[str, ...] = (
    "cohort_month",
    "months_since_acquisition",
    "cohort_size",
    "active_customers",
    "retention_pct",
)
