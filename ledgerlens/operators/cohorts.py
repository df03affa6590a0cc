"""Monthly acquisition cohorts and their retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import exact_sum, month_diff, month_start, round_half_even, round_half_up
from ledgerlens.schema import COHORT_RETENTION_COLUMNS


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Distinct (customer, calendar month) pairs of the clean log."""
    return clean.select("customer_id", month_start(F.col("invoice_date")).alias("activity_month")).distinct()


def monthly_activity_from_invoice_months(inv: DataFrame) -> DataFrame:
    """:func:`monthly_activity` computed from per-(customer, invoice, month) aggregates."""
    return inv.select("customer_id", F.col("month").alias("activity_month")).distinct()


def customer_cohorts(base: DataFrame) -> DataFrame:
    """Each customer's acquisition month and the size of that cohort.

    The size table has one row per calendar month of the data's span (at
    most 12 per year of dates), so it is broadcast back to the customers.
    """
    cohorts = base.select("customer_id", month_start(F.col("first_order_date")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cohorts.join(F.broadcast(sizes), "cohort_month").select(
        "customer_id", "cohort_month", F.col("cohort_size").cast("long").alias("cohort_size")
    )


def cohort_activity(cohorts: DataFrame, activity: DataFrame) -> DataFrame:
    """Every active month of a customer, as months since the acquisition month."""
    return (
        activity.join(cohorts, "customer_id", "inner")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .select(
            "customer_id",
            "cohort_month",
            "cohort_size",
            "activity_month",
            month_diff(F.col("activity_month"), F.col("cohort_month")).alias("months_since_acquisition"),
        )
    )


def cohort_retention_of_activity(activity: DataFrame) -> DataFrame:
    """Active customers and retention percent per cohort and age; empty cells have no row.

    Activity is already distinct per (customer, month), so a count is the
    number of distinct customers.
    """
    cells = activity.groupBy("cohort_month", "months_since_acquisition", "cohort_size").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return cells.select(
        "cohort_month",
        "months_since_acquisition",
        "cohort_size",
        F.col("active_customers").cast("long").alias("active_customers"),
        round_half_up(F.lit(100.0) * F.col("active_customers") / F.col("cohort_size"), 2).alias(
            "retention_pct"
        ),
    ).orderBy("cohort_month", "months_since_acquisition")


def cohort_retention(clean: DataFrame, base: DataFrame) -> DataFrame:
    """Monthly cohort retention of the clean log."""
    return cohort_retention_of_activity(cohort_activity(customer_cohorts(base), monthly_activity(clean)))


def mature_cohorts(retention: DataFrame, months: int = R.MATURE_MONTHS) -> DataFrame:
    """First-year cells of cohorts at least ``months`` older than the newest cohort."""
    newest = retention.agg(F.max("cohort_month")).scalar()
    return (
        retention.where(
            F.col("months_since_acquisition").between(0, months)
            & (F.col("cohort_month") <= F.add_months(newest, -months))
        )
        .select(*COHORT_RETENTION_COLUMNS)
        .orderBy("cohort_month", "months_since_acquisition")
    )


def month_one_retention(mature: DataFrame, age: int = 1) -> DataFrame:
    """Unweighted mean retention at ``age`` over mature cohorts (1 place, halves to even)."""
    cells = mature.where(F.col("months_since_acquisition") == age)
    mean = exact_sum(F.col("retention_pct")).cast("double") / F.count("retention_pct")
    return cells.agg(round_half_even(mean, 1).alias("month_one_retention_pct"))


def mature_cohort_matrix(mature: DataFrame, months: int = R.MATURE_MONTHS) -> DataFrame:
    """Mature cohorts as rows labelled yyyy-MM, ages 0..months as columns m0..; gaps are NULL."""
    ages = list(range(months + 1))
    wide = (
        mature.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"))
        .pivot("months_since_acquisition", ages)
        .agg(F.first("retention_pct"))
    )
    return wide.select("cohort", *[F.col(str(a)).cast("double").alias(f"m{a}") for a in ages]).orderBy("cohort")


def cohort_matrix(retention: DataFrame, max_age: int | None = None) -> DataFrame:
    """All cohorts by ages 0..max_age, mean retention per cell; gaps are NULL.

    The top age comes from the data unless given; a given one that would
    leave out cells is refused.
    """
    top = retention.agg(F.max("months_since_acquisition")).first()[0] or 0
    max_age = top if max_age is None else max_age
    if top > max_age:
        raise ValueError(f"ages up to {top} do not fit in a matrix up to {max_age}")
    ages = list(range(max_age + 1))
    wide = (
        retention.groupBy("cohort_month")
        .pivot("months_since_acquisition", ages)
        .agg(F.avg("retention_pct"))
    )
    return wide.select("cohort_month", *[F.col(str(a)).cast("double").alias(f"m{a}") for a in ages]).orderBy(
        "cohort_month"
    )
