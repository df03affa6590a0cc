"""Strict parsing of text-typed invoice fields.

Text deliveries hold numbers and dates as text, written by hand-kept
exports.  Each field has one accepted shape; anything else is unreadable
and becomes NULL (and marks the row as invalid for the typed read).
Surrounding white space is ignored and empty text is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, as regular expressions anchored at both ends (\z: end of text).
QUANTITY_PATTERN = r"^-?[0-9]+(\.0)?\z"  # 12, -3, 12.0
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"  # 2.95 (no comma, no currency sign)
CUSTOMER_ID_PATTERN = r"^[0-9]+(\.0)?\z"  # 20417.0 or 20417
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def clean_text(col: Column) -> Column:
    """Text without surrounding white space, with empty text as NULL."""
    t = F.btrim(col, F.lit(" \t\n\r\f\v"))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def parse_quantity(text: Column) -> Column:
    t = clean_text(text)
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(QUANTITY_PATTERN), whole.try_cast("long"))


def parse_price(text: Column) -> Column:
    t = clean_text(text)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("double"))


def parse_customer_id(text: Column) -> Column:
    t = clean_text(text)
    return F.when(t.rlike(CUSTOMER_ID_PATTERN), t.try_cast("double"))


def parse_invoice_date(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or day-first ``dd/MM/yyyy HH:mm``; else NULL."""
    t = clean_text(text)
    day_first_iso = F.regexp_replace(t, DAY_FIRST_PATTERN, "$3-$2-$1 $4:$5:00")
    return (
        F.when(t.rlike(ISO_DATETIME_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(DAY_FIRST_PATTERN), day_first_iso.try_cast("timestamp_ntz"))
    )


# Field order decides the reported reason when several fields are unreadable.
PARSERS: tuple[tuple[str, object, str], ...] = (
    ("invoice_date", parse_invoice_date, "bad_invoice_date"),
    ("quantity", parse_quantity, "bad_quantity"),
    ("price", parse_price, "bad_price"),
    ("customer_id", parse_customer_id, "bad_customer_id"),
)


def unreadable(text: Column, parsed: Column) -> Column:
    """True when non-empty text did not parse."""
    return clean_text(text).isNotNull() & parsed.isNull()
