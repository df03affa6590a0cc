"""Revenue concentration: Pareto ranks, cumulative shares and top-N% shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import round_half_up
from ledgerlens.operators.ranking import with_rank_and_running_sum


def revenue_concentration(base: DataFrame) -> DataFrame:
    """Per customer: revenue rank (ties share, gaps follow) and cumulative shares.

    ``cumulative_revenue_pct`` sums revenue exactly in the order revenue
    descending, then customer id, so tied customers get distinct, stable
    partial sums; the last row has 100.
    """
    ranked, n, total = with_rank_and_running_sum(
        base.select("customer_id", "total_revenue"),
        value="total_revenue",
        tie="customer_id",
        rank_out="revenue_rank",
        running_out="__running",
    )
    total_d = float(total)
    rev_pct = (
        round_half_up(F.lit(100.0) * F.col("__running").cast("double") / F.lit(total_d), 2)
        if total_d != 0
        else F.lit(None).cast("double")
    )
    cust_pct = round_half_up(F.lit(100.0) * F.col("revenue_rank") / F.lit(max(n, 1)), 4)
    return ranked.select(
        "customer_id",
        "total_revenue",
        "revenue_rank",
        cust_pct.alias("cumulative_customer_pct"),
        rev_pct.alias("cumulative_revenue_pct"),
    ).orderBy("revenue_rank", "customer_id")


def revenue_concentration_summary(
    concentration: DataFrame, thresholds: tuple[int, ...] = R.CONCENTRATION_THRESHOLDS
) -> DataFrame:
    """Revenue share of the top N% of customers, one row per threshold, in one pass.

    The share is the largest cumulative revenue percent among rows whose
    rounded customer percent is within the threshold; NULL when none is.
    """
    wide = concentration.agg(
        *[
            F.max(
                F.when(F.col("cumulative_customer_pct") <= F.lit(float(t)), F.col("cumulative_revenue_pct"))
            ).alias(f"t{t}")
            for t in thresholds
        ]
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).cast("long").alias("top_pct_of_customers"), F.col(f"t{t}").alias("revenue_share_pct"))
                for t in thresholds
            ]
        )
    )
    return wide.select(pairs.alias("p")).select("p.*").orderBy("top_pct_of_customers")


def pareto_curve(concentration: DataFrame) -> DataFrame:
    """Cumulative customer share against cumulative revenue share, in rank order."""
    return concentration.select(
        "customer_id", "revenue_rank", "cumulative_customer_pct", "cumulative_revenue_pct"
    ).orderBy("revenue_rank", "customer_id")
