"""RFM scoring and segmentation.

Each score splits all customers into five equal-count tiles of one global
order (ties broken by customer id), as SQL ``NTILE(5)`` would, computed
with the bucketed exact ranking in :mod:`ledgerlens.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import exact_sum, round_decimal_half_up, round_half_up
from ledgerlens.operators.ranking import SortKey, tile_of_position, with_positions
from ledgerlens.schema import RFM_SCORE_COLUMNS


def rfm_scores(base: DataFrame, buckets: int = R.RFM_BUCKETS) -> DataFrame:
    """Recency, frequency and monetary scores 1..buckets (best = buckets) and their sum."""
    values = base.select(
        F.col("customer_id"),
        F.col("days_since_last_order"),
        F.col("n_orders").cast("long").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )
    cid = SortKey("customer_id")
    positioned, n = with_positions(
        values,
        {
            "__r": [SortKey("days_since_last_order", descending=True), cid],
            "__f": [SortKey("frequency"), cid],
            "__m": [SortKey("monetary"), cid],
        },
    )
    scored = positioned.withColumns(
        {
            "r_score": tile_of_position(F.col("__r"), n, buckets),
            "f_score": tile_of_position(F.col("__f"), n, buckets),
            "m_score": tile_of_position(F.col("__m"), n, buckets),
        }
    ).withColumn("rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score"))
    return scored.select(*RFM_SCORE_COLUMNS)


def _rule_condition(rule: R.SegmentRule) -> Column:
    cond = F.lit(True)
    for col, lo, hi in (
        ("r_score", rule.r_min, rule.r_max),
        ("f_score", rule.f_min, rule.f_max),
        ("m_score", rule.m_min, rule.m_max),
    ):
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
    return cond


def segment_expr(rules: tuple[R.SegmentRule, ...] = R.SEGMENT_RULES) -> Column:
    """The label of the first matching rule."""
    expr = None
    for rule in rules:
        cond = _rule_condition(rule)
        expr = F.when(cond, F.lit(rule.segment)) if expr is None else expr.when(cond, F.lit(rule.segment))
    return expr


def rfm_segments(scores: DataFrame, rules: tuple[R.SegmentRule, ...] = R.SEGMENT_RULES) -> DataFrame:
    """Scores plus ``segment``, the first of the eight rules that matches."""
    return scores.withColumn("segment", segment_expr(rules))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: size, exact revenue, means and shares of customers and revenue."""
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        exact_sum(F.col("monetary")).alias("__revenue"),
        F.avg("days_since_last_order").alias("__avg_days"),
        F.avg("frequency").alias("__avg_orders"),
    )
    everything = Window.partitionBy()
    total_customers = F.sum("n_customers").over(everything)
    total_revenue = F.sum("__revenue").over(everything).cast("double")
    revenue = F.col("__revenue").cast("double")
    return grouped.select(
        "segment",
        F.col("n_customers").cast("long").alias("n_customers"),
        round_decimal_half_up(F.col("__revenue"), 2).alias("revenue"),
        round_half_up(revenue / F.col("n_customers"), 2).alias("avg_customer_revenue"),
        round_half_up(F.col("__avg_days"), 1).alias("avg_days_since_last_order"),
        round_half_up(F.col("__avg_orders"), 1).alias("avg_orders"),
        round_half_up(F.lit(100.0) * F.col("n_customers") / total_customers, 1).alias("customer_pct"),
        F.when(total_revenue != 0, round_half_up(F.lit(100.0) * revenue / total_revenue, 1)).alias(
            "revenue_pct"
        ),
    ).orderBy(F.desc("revenue"), "segment")


def lowest_rfm(scores: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the lowest ``rfm_total`` (ties by customer id)."""
    return scores.orderBy("rfm_total", "customer_id").limit(n)


def top_segment(summary: DataFrame) -> DataFrame:
    """The segment with the most revenue; a tie goes to the first name."""
    return summary.orderBy(F.desc("revenue"), "segment").limit(1).select("segment", "n_customers", "revenue")
