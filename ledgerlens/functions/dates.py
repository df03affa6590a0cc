"""Calendar arithmetic on timestamp-without-zone columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_diff(end: Column, start: Column) -> Column:
    """Calendar days between the dates of two timestamps (times ignored)."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def month_diff(end: Column, start: Column) -> Column:
    """Calendar-month difference: 12 x years + months, ignoring days."""
    return (
        (F.year(end) - F.year(start)) * F.lit(12) + F.month(end) - F.month(start)
    ).cast("long")
