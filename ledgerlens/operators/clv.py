"""Customer value projection from cohort survival, and revenue at risk.

The survival curve S(t) is the mean retention at each month of age.  A
customer of age a is expected to be active in month a+h with probability
S(a+h)/S(a), capped at 1, so the multiplier over a horizon of H months is
the sum of those ratios.  The multiplier depends only on age, so it is
computed once per age (a table of at most one row per month of the data's
span) and joined to customers by broadcast, instead of once per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import (
    exact_money,
    exact_sum,
    month_diff,
    round_decimal_half_even,
    round_half_even,
)


def _null_safe(col: Column, expr: Column) -> Column:
    """``expr`` when ``col`` is known, else NULL (GREATEST/LEAST skip NULLs)."""
    return F.when(col.isNotNull(), expr)


def survival_curve(retention: DataFrame) -> DataFrame:
    """Mean retention by age as a proportion clipped to [0, 1]; age 0 is 1.0 if absent.

    NULL retention values are ignored; an age with only NULLs gets NULL.
    Ages missing inside the range get no row.
    """
    n = F.count("retention_pct")
    mean = F.when(n > 0, exact_sum(F.col("retention_pct")).cast("double") / n)
    curve = retention.groupBy(F.col("months_since_acquisition").cast("long").alias("months_since_acquisition")).agg(
        mean.alias("__mean")
    )
    clipped = _null_safe(
        F.col("__mean"), F.least(F.greatest(F.col("__mean") / F.lit(100.0), F.lit(0.0)), F.lit(1.0))
    )
    observed = curve.select("months_since_acquisition", clipped.alias("survival"), F.lit(0).alias("__p"))
    age_zero = curve.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("months_since_acquisition"),
        F.lit(1.0).alias("survival"),
        F.lit(1).alias("__p"),
    )
    return (
        observed.unionByName(age_zero)
        .groupBy("months_since_acquisition")
        .agg(F.min_by("survival", "__p").alias("survival"))
        .orderBy("months_since_acquisition")
    )


def cohort_retention_weighted(retention: DataFrame) -> DataFrame:
    """Share of customers still buying by age, with cohorts weighted by size, beside the plain curve."""
    ages = retention.groupBy(F.col("months_since_acquisition").cast("long").alias("months_since_acquisition")).agg(
        F.count(F.lit(1)).alias("n_cohorts"),
        F.sum("cohort_size").alias("cohort_customers"),
        F.sum("active_customers").alias("active_customers"),
    )
    weighted = ages.withColumn("weighted_survival", F.col("active_customers") / F.col("cohort_customers"))
    return weighted.join(survival_curve(retention), "months_since_acquisition").orderBy("months_since_acquisition")


def dense_survival(curve: DataFrame) -> DataFrame:
    """The curve on every age 0..T, a missing or NULL age taking the nearest smaller age's value.

    The curve has one row per month of age, so the single ordered window is
    over a table of at most a few hundred rows.
    """
    top = curve.agg(F.max("months_since_acquisition").alias("__t"))
    ages = top.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("__t"))).alias("months_since_acquisition"))
    filled = ages.join(curve, "months_since_acquisition", "left").withColumn(
        "survival",
        F.last("survival", ignorenulls=True).over(
            Window.orderBy("months_since_acquisition").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return filled


def retention_multipliers(curve: DataFrame, horizon_months: int = R.HORIZON_MONTHS) -> DataFrame:
    """Expected active months over the horizon for each age 0..T.

    multiplier(a) = sum over h = 1..H of min(S(min(a+h, T)) / max(S(a), 1e-9), 1),
    summed in order of h; 0 when H <= 0.
    """
    dense = dense_survival(curve)
    ordered = F.array_sort(F.collect_list(F.struct("months_since_acquisition", "survival")))
    curve_array = dense.agg(F.transform(ordered, lambda x: x["survival"])).scalar()
    top_age = dense.agg(F.max("months_since_acquisition")).scalar()
    with_arr = dense.select("months_since_acquisition", curve_array.alias("__s"), top_age.alias("__t"))
    a = F.col("months_since_acquisition")
    t = F.col("__t")
    s_a = F.element_at(F.col("__s"), (a + 1).cast("int"))
    if horizon_months <= 0:
        mult = F.lit(0.0)
    else:
        mult = F.aggregate(
            F.sequence(F.lit(1).cast("long"), F.lit(horizon_months).cast("long")),
            F.lit(0.0),
            lambda acc, h: acc
            + F.least(
                F.element_at(F.col("__s"), (F.least(a + h, t) + 1).cast("int"))
                / F.greatest(s_a, F.lit(R.SURVIVAL_FLOOR)),
                F.lit(1.0),
            ),
        )
        mult = _null_safe(s_a, mult)
    return with_arr.select(
        "months_since_acquisition", mult.alias("retention_multiplier")
    ).orderBy("months_since_acquisition")


def customer_segments(segments: DataFrame, base: DataFrame) -> DataFrame:
    """Customer base joined one-to-one with RFM scores and segment.

    Both sides are aggregated by customer, so their hash partitioning on
    ``customer_id`` already matches and the join adds no shuffle of its own.
    """
    left = base.select(
        "customer_id", "first_order_date", "last_order_date", "n_orders", "tenure_days", "total_revenue"
    )
    right = segments.select(
        "customer_id",
        "days_since_last_order",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
        "segment",
    )
    return left.join(right, "customer_id", "inner")


def missing_required_columns(df: DataFrame, required: tuple[str, ...] = R.CLV_REQUIRED_COLUMNS) -> list[str]:
    """Required projection columns absent from ``df``, sorted."""
    return sorted(c for c in required if c not in df.columns)


def require_columns(df: DataFrame, required: tuple[str, ...] = R.CLV_REQUIRED_COLUMNS) -> None:
    missing = missing_required_columns(df, required)
    if missing:
        raise ValueError(f"customer table lacks required columns: {missing}")


def value_features(customers: DataFrame, snapshot: Column) -> dict[str, Column]:
    """Age in months, observed months, historical value and monthly value, NULL-safe."""
    first = F.col("first_order_date")
    tenure = F.col("tenure_days")
    age = _null_safe(first, F.greatest(month_diff(snapshot, first), F.lit(0).cast("long")))
    observed = _null_safe(
        tenure,
        F.greatest(F.greatest(tenure, F.lit(0)) / F.lit(R.DAYS_PER_MONTH) + F.lit(1.0), F.lit(1.0)),
    )
    historical = round_half_even(F.col("total_revenue"), 2)
    return {
        "age_months": age.cast("long"),
        "observed_months": observed.cast("double"),
        "historical_value": historical,
        "monthly_value": historical / observed,
    }


def customer_value_features(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per customer: age_months, observed_months, historical_value, monthly_value."""
    feats = value_features(customers, snapshot.select("snapshot").scalar())
    return customers.select("customer_id", *[v.alias(k) for k, v in feats.items()])


def slipping_flag(rules: R.ValueRules = R.ValueRules()) -> Column:
    """Slipping high-value: an exact slipping segment and a high monetary score."""
    return F.coalesce(
        F.col("segment").isin(list(rules.slipping_segments)) & (F.col("m_score") >= rules.min_m_score),
        F.lit(False),
    )


def project_value(
    customers: DataFrame,
    multipliers: DataFrame,
    snapshot: DataFrame,
    rules: R.ValueRules = R.ValueRules(),
) -> DataFrame:
    """Customers plus value features, multiplier, projection, CLV, flag and stake.

    ``customers`` needs the required columns; ``multipliers`` is the table of
    :func:`retention_multipliers` (one row per age, broadcast); ``snapshot``
    is a one-row frame.  Every input column is kept in front.
    """
    require_columns(customers)
    cols = customers.columns
    top_age = multipliers.agg(F.max("months_since_acquisition")).scalar()
    feats = value_features(customers, snapshot.select("snapshot").scalar())
    with_feats = customers.withColumns(feats).withColumn(
        # A missing age has no multiplier; least() alone would take the top age.
        "__age", F.when(F.col("age_months").isNotNull(), F.least(F.col("age_months"), top_age))
    )
    mults = multipliers.select(
        F.col("months_since_acquisition").alias("__age"),
        F.col("retention_multiplier").alias("retention_multiplier_12m"),
    )
    joined = with_feats.join(F.broadcast(mults), "__age", "left")
    projected = round_half_even(F.col("monthly_value") * F.col("retention_multiplier_12m"), 2)
    out = joined.withColumn("projected_12m_value", projected).withColumn(
        "transparent_clv_12m", round_half_even(F.col("historical_value") + F.col("projected_12m_value"), 2)
    ).withColumn("is_slipping_high_value", slipping_flag(rules))
    out = out.withColumn(
        "revenue_at_stake",
        F.when(F.col("is_slipping_high_value"), F.col("projected_12m_value")).otherwise(F.lit(0.0)),
    )
    return out.select(
        *cols,
        *feats.keys(),
        "retention_multiplier_12m",
        "projected_12m_value",
        "transparent_clv_12m",
        "is_slipping_high_value",
        "revenue_at_stake",
    )


def revenue_at_stake_flags(clv: DataFrame) -> DataFrame:
    """Per customer: segment, m_score, the slipping flag and the stake."""
    return clv.select("customer_id", "segment", "m_score", "is_slipping_high_value", "revenue_at_stake")


def stake_order() -> list[Column]:
    """Stake descending, historical value descending, customer id ascending."""
    return [F.desc("revenue_at_stake"), F.desc("historical_value"), F.asc("customer_id")]


def targeting_list(clv: DataFrame) -> DataFrame:
    """Flagged customers, nine columns, by stake then historical value."""
    return clv.where(F.col("is_slipping_high_value")).select(
        "customer_id",
        "segment",
        "last_order_date",
        "days_since_last_order",
        "n_orders",
        "historical_value",
        "projected_12m_value",
        "transparent_clv_12m",
        "revenue_at_stake",
    ).orderBy(*stake_order())


def rank_by_stake(clv: DataFrame, n: int | None = None) -> DataFrame:
    """Every customer with a 1-based position by stake, historical value, then id.

    Positions come from the bucketed global ordering, not one ordered task.
    ``n`` keeps only the first n positions (a preview).
    """
    from ledgerlens.operators.ranking import SortKey, with_positions

    values = clv.select("customer_id", "revenue_at_stake", "historical_value")
    positioned, _ = with_positions(
        values,
        {
            "__pos": [
                SortKey("revenue_at_stake", descending=True),
                SortKey("historical_value", descending=True),
                SortKey("customer_id"),
            ]
        },
    )
    out = positioned.select(
        "customer_id", (F.col("__pos") + 1).alias("position"), "revenue_at_stake", "historical_value"
    )
    if n is not None:
        out = out.where(F.col("position") <= n)
    return out.orderBy("position")


def clv_summary(clv: DataFrame) -> DataFrame:
    """Over targets: count, stake, historical value (2 places) and mean recency (1 place), halves to even.

    With no targets the row is (0, 0.0, 0.0, NULL).
    """
    for c in ("is_slipping_high_value", "revenue_at_stake", "historical_value", "days_since_last_order"):
        if c not in clv.columns:
            raise ValueError(f"value table lacks column {c!r}")
    targets = clv.where(F.col("is_slipping_high_value"))
    return targets.agg(
        F.count(F.lit(1)).alias("target_customers"),
        F.coalesce(round_decimal_half_even(exact_sum(F.col("revenue_at_stake")), 2), F.lit(0.0)).alias(
            "revenue_at_stake"
        ),
        F.coalesce(round_decimal_half_even(exact_sum(F.col("historical_value")), 2), F.lit(0.0)).alias(
            "historical_value"
        ),
        round_half_even(F.avg("days_since_last_order"), 1).alias("avg_days_since_last_order"),
    )


def risk_by_segment(clv: DataFrame) -> DataFrame:
    """Per segment over targets: count, exact sums and mean recency, all 2 places, halves to even."""
    targets = clv.where(F.col("is_slipping_high_value"))
    return targets.groupBy("segment").agg(
        F.count(F.lit(1)).alias("target_customers"),
        round_decimal_half_even(exact_sum(F.col("historical_value")), 2).alias("historical_value"),
        round_decimal_half_even(exact_sum(F.col("projected_12m_value")), 2).alias("projected_12m_value"),
        round_decimal_half_even(exact_sum(F.col("revenue_at_stake")), 2).alias("revenue_at_stake"),
        round_half_even(F.avg("days_since_last_order"), 2).alias("avg_days_since_last_order"),
    ).orderBy(F.desc("revenue_at_stake"), "segment")


def backtest(projected: DataFrame, later: DataFrame) -> DataFrame:
    """Projected against actual revenue, per segment and slipping flag.

    ``projected`` is a value table made from the past alone, ``later`` the
    clean lines since then.  A customer without later lines counts with
    revenue 0; customers first seen later are left out.
    """
    spent = later.groupBy("customer_id").agg(exact_sum(F.col("revenue")).alias("spent"))
    projection, actual = exact_money(F.col("projected_12m_value")), F.coalesce("spent", F.lit(0))
    return (
        projected.join(spent, "customer_id", "left")
        .groupBy("segment", "is_slipping_high_value")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count("spent").alias("returned_customers"),
            F.sum(projection).cast("double").alias("projected_value"),
            F.sum(actual).cast("double").alias("actual_value"),
            (F.sum(F.abs(projection - actual)).cast("double") / F.count(F.lit(1))).alias("mean_abs_error"),
        )
    )


def kpi_summary(clv_totals: DataFrame, clean_totals: DataFrame, concentration_summary: DataFrame) -> DataFrame:
    """One KPI row from three one-row results."""
    top10 = concentration_summary.agg(
        F.max(F.when(F.col("top_pct_of_customers") == 10, F.col("revenue_share_pct")))
    ).scalar()
    return clv_totals.select(
        F.col("target_customers").cast("long").alias("target_customers"),
        "revenue_at_stake",
        "historical_value",
        "avg_days_since_last_order",
        clean_totals.select(F.col("n_customers").cast("long")).scalar().alias("n_customers"),
        clean_totals.select("total_revenue").scalar().alias("total_revenue"),
        top10.alias("top_10_revenue_share"),
    )
