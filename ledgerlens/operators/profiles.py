"""Value projection for an outside customer table with an outside retention table.

A CRM extract carries its own customer figures (dates as text, its own
segment labels and monetary score), and a planning source carries monthly
retention cells.  The projection rules are those of the customer value
projection; only the inputs differ.  Rows are projected as exported,
repeats included, and labels must match exactly to be flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import rules as R
from ledgerlens.functions import exact_sum, round_decimal_half_even, round_half_even
from ledgerlens.operators import clv

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

PROFILE_CLV_COLUMNS = (
    "customer_id",
    "segment",
    "m_score",
    "age_months",
    "observed_months",
    "historical_value",
    "monthly_value",
    "retention_multiplier_12m",
    "projected_12m_value",
    "transparent_clv_12m",
    "is_slipping_high_value",
    "revenue_at_stake",
)


def parse_date_text(col) -> F.Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp; anything else NULL."""
    return F.when(col.rlike(DATE_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def missing_columns(profiles: DataFrame) -> DataFrame:
    """One row: the required projection columns absent from ``profiles``, sorted."""
    schema = T.StructType([T.StructField("missing_columns", T.ArrayType(T.StringType()))])
    return profiles.sparkSession.createDataFrame([(clv.missing_required_columns(profiles),)], schema)


def project_profiles(
    profiles: DataFrame, multipliers: DataFrame, value_rules: R.ValueRules = R.ValueRules()
) -> DataFrame:
    """Projection per input row; the snapshot is the latest parsed last order date.

    Keeps ``last_order_text`` and ``days_since_last_order`` of the same row
    for target lists.
    """
    clv.require_columns(profiles)
    typed = profiles.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        parse_date_text(F.col("first_order_date")).alias("first_order_date"),
        parse_date_text(F.col("last_order_date")).alias("last_order_date"),
        F.col("last_order_date").alias("last_order_text"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("tenure_days").cast("long").alias("tenure_days"),
        F.col("n_orders").cast("long").alias("n_orders"),
        F.col("segment"),
        F.col("m_score").cast("long").alias("m_score"),
        F.col("days_since_last_order").cast("long").alias("days_since_last_order"),
    )
    snapshot = typed.agg(F.max("last_order_date").alias("snapshot"))
    return clv.project_value(typed, multipliers, snapshot, value_rules)


def profile_clv(projected: DataFrame) -> DataFrame:
    return projected.select(*PROFILE_CLV_COLUMNS)


def profile_targets(projected: DataFrame) -> DataFrame:
    """Flagged rows with their own last order text and recency, ranked; NULLs last."""
    return projected.where(F.col("is_slipping_high_value")).select(
        "customer_id",
        "segment",
        F.col("last_order_text").alias("last_order_date"),
        "days_since_last_order",
        "historical_value",
        "projected_12m_value",
        "transparent_clv_12m",
        "revenue_at_stake",
    ).orderBy(
        F.desc_nulls_last("revenue_at_stake"),
        F.desc_nulls_last("historical_value"),
        F.asc_nulls_last("customer_id"),
    )


def profile_risk_by_segment(targets: DataFrame) -> DataFrame:
    """Per segment of the targets: rows, exact sums ignoring NULLs and mean recency, 2 places, halves to even."""
    return targets.groupBy("segment").agg(
        F.count(F.lit(1)).alias("target_customers"),
        round_decimal_half_even(exact_sum(F.col("historical_value")), 2).alias("historical_value"),
        round_decimal_half_even(exact_sum(F.col("projected_12m_value")), 2).alias("projected_12m_value"),
        round_decimal_half_even(exact_sum(F.col("revenue_at_stake")), 2).alias("revenue_at_stake"),
        round_half_even(F.avg("days_since_last_order"), 2).alias("avg_days_since_last_order"),
    ).orderBy(F.desc_nulls_last("revenue_at_stake"), "segment")
