"""Reference SQL (DuckDB dialect) for the analytics relations.

Each constant states one relation directly over the stored tables
(``invoice_lines`` and friends, registered as views), with plain global
window functions where the Spark operators use bucketed ranking.  The test
suite runs both and compares them.

Money sums mirror the library's exact arithmetic: each double is summed as
the decimal of its shortest text form, and the exact sum is read back as a
double through text.
"""

from __future__ import annotations


def _exact(x: str) -> str:
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def _double(d: str) -> str:
    return f"CAST(CAST({d} AS VARCHAR) AS DOUBLE)"


def _round_up(x: str, digits: int) -> str:
    s = f"{10 ** digits}.0"
    return f"(ROUND(({x}) * {s}) / {s})"


def _round_even(x: str, digits: int) -> str:
    s = f"{10 ** digits}.0"
    return f"(ROUND_EVEN(({x}) * {s}, 0) / {s})"


HUNDRED = "CAST(100.0 AS DOUBLE)"

NON_PRODUCT_LIST = (
    "'ADJUST', 'ADJUST2', 'B', 'BANK CHARGES', 'C2', 'C3', 'CRUK', 'D', 'DOT', 'GIFT', "
    "'M', 'm', 'PADS', 'POST', 'S', 'TEST001', 'TEST002'"
)


def _with(*ctes: tuple[str, str]) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)


RAW = (
    "raw",
    """SELECT sheet, invoice, stock_code, description, quantity, invoice_date, price,
       CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END AS customer_id, country
FROM invoice_lines""",
)
FLAGGED = (
    "flagged",
    f"""SELECT *,
       starts_with(invoice, 'C') AS is_cancelled,
       (stock_code IN ({NON_PRODUCT_LIST}) OR starts_with(stock_code, 'gift_')
        OR ends_with(stock_code, 'FEE')) AS is_non_product,
       customer_id IS NULL AS is_missing_customer,
       (quantity <= 0 OR price <= 0) AS is_non_positive
FROM raw""",
)
CLEAN = (
    "clean",
    """SELECT invoice, stock_code, description, quantity, invoice_date, price AS unit_price,
       CAST(ROUND_EVEN(customer_id, 0) AS BIGINT) AS customer_id, country,
       quantity * price AS revenue
FROM flagged
WHERE NOT is_cancelled AND NOT is_non_product AND NOT is_missing_customer AND NOT is_non_positive""",
)
REASONS = (
    "reasons",
    """SELECT CASE WHEN is_cancelled THEN 'cancelled_invoice'
            WHEN is_non_product THEN 'non_product_stock_code'
            WHEN is_missing_customer THEN 'missing_customer_id'
            WHEN is_non_positive THEN 'non_positive_quantity_or_price'
            ELSE 'kept' END AS removal_reason
FROM flagged""",
)
REMOVED = (
    "removed",
    f"""SELECT removal_reason, COUNT(*) AS n_rows,
       {_round_up(f"{HUNDRED} * COUNT(*) / SUM(COUNT(*)) OVER ()", 2)} AS pct_of_total
FROM reasons GROUP BY removal_reason""",
)
BASE0 = (
    "base0",
    f"""SELECT customer_id, MIN(invoice_date) AS first_order_date, MAX(invoice_date) AS last_order_date,
       COUNT(DISTINCT invoice) AS n_orders, COUNT(*) AS n_line_items,
       SUM({_exact('revenue')}) AS revenue_dec
FROM clean GROUP BY customer_id""",
)
BASE = (
    "base",
    f"""SELECT customer_id, first_order_date, last_order_date,
       CAST(n_orders AS BIGINT) AS n_orders, CAST(n_line_items AS BIGINT) AS n_line_items,
       {_double('revenue_dec')} AS total_revenue,
       CAST(date_diff('day', CAST(first_order_date AS DATE), CAST(last_order_date AS DATE)) AS BIGINT) AS tenure_days,
       CAST(date_diff('day', CAST(last_order_date AS DATE),
            CAST((SELECT MAX(last_order_date) FROM base0) AS DATE)) AS BIGINT) AS days_since_last_order
FROM base0""",
)
SCORES = (
    "scores",
    """SELECT customer_id, days_since_last_order, n_orders AS frequency, total_revenue AS monetary,
       CAST(NTILE(5) OVER (ORDER BY days_since_last_order DESC, customer_id) AS BIGINT) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY n_orders, customer_id) AS BIGINT) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY total_revenue, customer_id) AS BIGINT) AS m_score
FROM base""",
)
SCORES_T = (
    "scores_t",
    "SELECT *, r_score + f_score + m_score AS rfm_total FROM scores",
)
SEGMENTS = (
    "segments",
    """SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
    WHEN r_score = 3 THEN 'Need Attention'
    ELSE 'Potential Loyalist' END AS segment
FROM scores_t""",
)
SEGMENT_SUMMARY = (
    "segment_summary",
    f"""SELECT segment, COUNT(*) AS n_customers,
       {_double(f"ROUND(SUM({_exact('monetary')}), 2)")} AS revenue,
       {_round_up(f"{_double(f'SUM({_exact('monetary')})')} / COUNT(*)", 2)} AS avg_customer_revenue,
       {_round_up('AVG(days_since_last_order)', 1)} AS avg_days_since_last_order,
       {_round_up('AVG(frequency)', 1)} AS avg_orders,
       {_round_up(f"{HUNDRED} * COUNT(*) / SUM(COUNT(*)) OVER ()", 1)} AS customer_pct,
       {_round_up(f"{HUNDRED} * {_double(f'SUM({_exact('monetary')})')} / {_double(f'SUM(SUM({_exact('monetary')})) OVER ()')}", 1)} AS revenue_pct
FROM segments GROUP BY segment""",
)
CONCENTRATION = (
    "concentration",
    f"""SELECT customer_id, total_revenue,
       CAST(RANK() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank,
       {_round_up(f"{HUNDRED} * RANK() OVER (ORDER BY total_revenue DESC) / COUNT(*) OVER ()", 4)} AS cumulative_customer_pct,
       {_round_up(f"{HUNDRED} * {_double(f'SUM({_exact('total_revenue')}) OVER (ORDER BY total_revenue DESC, customer_id ROWS UNBOUNDED PRECEDING)')} / {_double(f'SUM({_exact('total_revenue')}) OVER ()')}", 2)} AS cumulative_revenue_pct
FROM base""",
)
CONCENTRATION_SUMMARY = (
    "concentration_summary",
    """SELECT t.top_pct_of_customers,
       (SELECT MAX(cumulative_revenue_pct) FROM concentration
        WHERE cumulative_customer_pct <= t.top_pct_of_customers) AS revenue_share_pct
FROM (SELECT CAST(unnest([5, 10, 20]) AS BIGINT) AS top_pct_of_customers) t""",
)
ACTIVITY = (
    "activity",
    """SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month FROM clean""",
)
COHORTS = (
    "cohorts",
    """SELECT customer_id, c.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM (SELECT customer_id, CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month FROM base) c
JOIN (SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month, COUNT(*) AS cohort_size
      FROM base GROUP BY 1) s USING (cohort_month)""",
)
COHORT_ACTIVITY = (
    "cohort_activity",
    """SELECT a.customer_id, c.cohort_month, c.cohort_size, a.activity_month,
       CAST((year(a.activity_month) - year(c.cohort_month)) * 12
            + month(a.activity_month) - month(c.cohort_month) AS BIGINT) AS months_since_acquisition
FROM activity a JOIN cohorts c USING (customer_id)
WHERE a.activity_month >= c.cohort_month""",
)
RETENTION = (
    "retention",
    f"""SELECT cohort_month, months_since_acquisition, cohort_size, COUNT(*) AS active_customers,
       {_round_up(f"{HUNDRED} * COUNT(*) / cohort_size", 2)} AS retention_pct
FROM cohort_activity GROUP BY cohort_month, months_since_acquisition, cohort_size""",
)
MATURE = (
    "mature",
    """SELECT * FROM retention
WHERE months_since_acquisition BETWEEN 0 AND 12
  AND cohort_month <= (SELECT MAX(cohort_month) FROM retention) - INTERVAL 12 MONTH""",
)


def _curve(source: str) -> tuple[str, str]:
    return (
        "curve",
        f"""SELECT months_since_acquisition,
       CASE WHEN m IS NULL THEN NULL ELSE LEAST(GREATEST(m / {HUNDRED}, 0.0), 1.0) END AS survival
FROM (SELECT CAST(months_since_acquisition AS BIGINT) AS months_since_acquisition,
             {_double(f"SUM({_exact('retention_pct')})")} / NULLIF(COUNT(retention_pct), 0) AS m
      FROM {source} GROUP BY 1)
UNION ALL
SELECT CAST(0 AS BIGINT), CAST(1.0 AS DOUBLE)
WHERE NOT EXISTS (SELECT 1 FROM {source} WHERE months_since_acquisition = 0)""",
    )


DENSE = (
    "dense",
    """SELECT a AS months_since_acquisition,
       LAST_VALUE(c.survival IGNORE NULLS) OVER (ORDER BY a ROWS UNBOUNDED PRECEDING) AS survival
FROM (SELECT CAST(unnest(range(0, (SELECT MAX(months_since_acquisition) FROM curve) + 1)) AS BIGINT) AS a) g
LEFT JOIN curve c ON c.months_since_acquisition = g.a""",
)


def _multipliers(horizon: int = 12) -> tuple[str, str]:
    return (
        "multipliers",
        f"""SELECT d.months_since_acquisition,
       CASE WHEN {horizon} <= 0 THEN 0.0
            WHEN s[d.months_since_acquisition + 1] IS NULL THEN NULL
            ELSE list_reduce(
              list_transform(range(1, {horizon} + 1),
                lambda h: LEAST(s[LEAST(d.months_since_acquisition + h, t) + 1]
                          / GREATEST(s[d.months_since_acquisition + 1], 1e-9), 1.0)),
              lambda x, y: x + y) END AS retention_multiplier
FROM dense d,
     (SELECT list(survival ORDER BY months_since_acquisition) AS s, MAX(months_since_acquisition) AS t FROM dense) l""",
    )


CUSTOMER_SEGMENTS = (
    "customer_segments",
    """SELECT b.customer_id, b.first_order_date, b.last_order_date, b.n_orders, b.tenure_days, b.total_revenue,
       s.days_since_last_order, s.frequency, s.monetary, s.r_score, s.f_score, s.m_score, s.rfm_total, s.segment
FROM base b JOIN segments s USING (customer_id)""",
)
SNAP = ("snap", "SELECT MAX(last_order_date) AS snapshot FROM base")
FEATURES = (
    "features",
    f"""SELECT *,
       CAST(GREATEST((year(snapshot) - year(first_order_date)) * 12 + month(snapshot) - month(first_order_date), 0) AS BIGINT) AS age_months,
       GREATEST(GREATEST(tenure_days, 0) / CAST(30.4375 AS DOUBLE) + CAST(1.0 AS DOUBLE), CAST(1.0 AS DOUBLE)) AS observed_months,
       {_round_even('total_revenue', 2)} AS historical_value
FROM customer_segments, snap""",
)
CLV = (
    "clv",
    f"""SELECT f.*, m.retention_multiplier AS retention_multiplier_12m,
       {_round_even('f.historical_value / f.observed_months * m.retention_multiplier', 2)} AS projected_12m_value,
       COALESCE(f.segment IN ('Can''t Lose', 'At Risk') AND f.m_score >= 4, false) AS is_slipping_high_value
FROM features f
LEFT JOIN multipliers m
  ON m.months_since_acquisition = LEAST(f.age_months, (SELECT MAX(months_since_acquisition) FROM multipliers))""",
)
CLV_FULL = (
    "clv_full",
    f"""SELECT customer_id, first_order_date, last_order_date, n_orders, tenure_days, total_revenue,
       days_since_last_order, frequency, monetary, r_score, f_score, m_score, rfm_total, segment,
       age_months, observed_months, historical_value, historical_value / observed_months AS monthly_value,
       retention_multiplier_12m, projected_12m_value,
       {_round_even('historical_value + projected_12m_value', 2)} AS transparent_clv_12m,
       is_slipping_high_value,
       CASE WHEN is_slipping_high_value THEN projected_12m_value ELSE 0.0 END AS revenue_at_stake
FROM clv""",
)
TARGETS = (
    "targets",
    """SELECT customer_id, segment, last_order_date, days_since_last_order, n_orders, historical_value,
       projected_12m_value, transparent_clv_12m, revenue_at_stake
FROM clv_full WHERE is_slipping_high_value""",
)
CLV_SUMMARY = (
    "clv_summary",
    f"""SELECT CAST(COUNT(*) AS BIGINT) AS target_customers,
       COALESCE({_double(f"ROUND_EVEN(SUM({_exact('revenue_at_stake')}), 2)")}, 0.0) AS revenue_at_stake,
       COALESCE({_double(f"ROUND_EVEN(SUM({_exact('historical_value')}), 2)")}, 0.0) AS historical_value,
       {_round_even('AVG(days_since_last_order)', 1)} AS avg_days_since_last_order
FROM targets""",
)
CLEAN_KPIS = (
    "clean_kpis",
    f"""SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS n_customers,
       COALESCE({_double(f"ROUND(SUM({_exact('revenue')}), 2)")}, 0.0) AS total_revenue
FROM clean""",
)

_CLEAN_CHAIN = (RAW, FLAGGED, CLEAN)
_BASE_CHAIN = _CLEAN_CHAIN + (BASE0, BASE)
_SEGMENT_CHAIN = _BASE_CHAIN + (SCORES, SCORES_T, SEGMENTS)
_RETENTION_CHAIN = _BASE_CHAIN + (ACTIVITY, COHORTS, COHORT_ACTIVITY, RETENTION)
_CLV_CHAIN = (
    _SEGMENT_CHAIN
    + (ACTIVITY, COHORTS, COHORT_ACTIVITY, RETENTION, _curve("retention"), DENSE, _multipliers(12))
    + (CUSTOMER_SEGMENTS, SNAP, FEATURES, CLV, CLV_FULL)
)

READ_PARQUET_LOG_SQL = _with(RAW) + "\nSELECT * FROM raw"
NORMALIZE_RAW_TEXT_SQL = (
    _with(RAW)
    + """
SELECT sheet, COALESCE(invoice, 'nan') AS invoice, COALESCE(stock_code, 'nan') AS stock_code,
       COALESCE(description, 'nan') AS description, quantity, invoice_date, price, customer_id,
       COALESCE(country, 'nan') AS country
FROM raw"""
)
FLAGGED_TRANSACTIONS_SQL = _with(RAW, FLAGGED) + "\nSELECT * FROM flagged"
CLEAN_TRANSACTIONS_SQL = _with(*_CLEAN_CHAIN) + "\nSELECT * FROM clean"
REMOVED_ROWS_SUMMARY_SQL = _with(RAW, FLAGGED, REASONS, REMOVED) + "\nSELECT * FROM removed ORDER BY n_rows DESC"
KEPT_REMOVED_TOTALS_SQL = (
    _with(RAW, FLAGGED, REASONS, REMOVED)
    + f"""
SELECT raw_rows, kept_rows, raw_rows - kept_rows AS removed_rows,
       {_round_even(f"{HUNDRED} * kept_rows / raw_rows", 1)} AS kept_pct,
       {_round_even(f"{HUNDRED} * (raw_rows - kept_rows) / raw_rows", 1)} AS removed_pct
FROM (SELECT CAST(SUM(n_rows) AS BIGINT) AS raw_rows,
             CAST(COALESCE(SUM(n_rows) FILTER (WHERE removal_reason = 'kept'), 0) AS BIGINT) AS kept_rows
      FROM removed)"""
)
CLEAN_CHECKS_SQL = (
    _with(*_CLEAN_CHAIN)
    + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS n_customers,
       CAST(COUNT(DISTINCT invoice) AS BIGINT) AS n_invoices,
       MIN(invoice_date) AS first_invoice_date, MAX(invoice_date) AS last_invoice_date,
       {_double(f"ROUND(SUM({_exact('revenue')}), 2)")} AS total_revenue,
       CAST(COUNT(*) FILTER (WHERE revenue < 0) AS BIGINT) AS negative_revenue_rows,
       CAST(COUNT(*) FILTER (WHERE revenue <= 0) AS BIGINT) AS non_positive_revenue_rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_rows
FROM clean"""
)
CLEAN_KPIS_SQL = _with(*_CLEAN_CHAIN, CLEAN_KPIS) + "\nSELECT * FROM clean_kpis"
SNAPSHOT_DATE_SQL = _with(*_CLEAN_CHAIN) + "\nSELECT MAX(invoice_date) AS snapshot FROM clean"
CUSTOMER_BASE_SQL = _with(*_BASE_CHAIN) + "\nSELECT * FROM base"
RFM_SCORES_SQL = _with(*_BASE_CHAIN, SCORES, SCORES_T) + "\nSELECT * FROM scores_t"
RFM_SEGMENTS_SQL = _with(*_SEGMENT_CHAIN) + "\nSELECT * FROM segments"
RFM_SEGMENT_SUMMARY_SQL = (
    _with(*_SEGMENT_CHAIN, SEGMENT_SUMMARY) + "\nSELECT * FROM segment_summary ORDER BY revenue DESC, segment"
)
# Scores every month's customers anew from all lines up to its end.
SEGMENT_MIGRATION_SQL = (
    _with(
        *_CLEAN_CHAIN,
        (
            "months",
            """SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(invoice_date)), date_trunc('month', MAX(invoice_date)),
       INTERVAL 1 MONTH)) AS DATE) AS month FROM clean""",
        ),
        (
            "states",
            f"""SELECT month, customer_id, MAX(invoice_date) AS last_order_date, COUNT(DISTINCT invoice) AS n_orders,
       {_double(f"SUM({_exact('revenue')})")} AS total_revenue
FROM months JOIN clean ON invoice_date < month + INTERVAL 1 MONTH GROUP BY month, customer_id""",
        ),
        (
            "aged",
            """SELECT *, date_diff('day', CAST(last_order_date AS DATE),
       CAST(MAX(last_order_date) OVER (PARTITION BY month) AS DATE)) AS days_since_last_order FROM states""",
        ),
        (
            "scores_t",
            """SELECT month, customer_id, NTILE(5) OVER (PARTITION BY month ORDER BY days_since_last_order DESC, customer_id) AS r_score,
       NTILE(5) OVER (PARTITION BY month ORDER BY n_orders, customer_id) AS f_score,
       NTILE(5) OVER (PARTITION BY month ORDER BY total_revenue, customer_id) AS m_score FROM aged""",
        ),
        SEGMENTS,
        (
            "moves",
            """SELECT month, COALESCE(LAG(segment) OVER (PARTITION BY customer_id ORDER BY month), 'New') AS from_segment,
       segment AS to_segment FROM segments""",
        ),
    )
    + """
SELECT month, from_segment, to_segment, COUNT(*) AS n_customers,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month, from_segment) AS share_of_from
FROM moves GROUP BY month, from_segment, to_segment"""
)
LOWEST_RFM_SQL = _with(*_BASE_CHAIN, SCORES, SCORES_T) + "\nSELECT * FROM scores_t ORDER BY rfm_total, customer_id LIMIT 3"
TOP_SEGMENT_SQL = (
    _with(*_SEGMENT_CHAIN, SEGMENT_SUMMARY)
    + "\nSELECT segment, n_customers, revenue FROM segment_summary ORDER BY revenue DESC, segment LIMIT 1"
)
REVENUE_CONCENTRATION_SQL = (
    _with(*_BASE_CHAIN, CONCENTRATION) + "\nSELECT * FROM concentration ORDER BY revenue_rank, customer_id"
)
REVENUE_CONCENTRATION_SUMMARY_SQL = (
    _with(*_BASE_CHAIN, CONCENTRATION, CONCENTRATION_SUMMARY)
    + "\nSELECT * FROM concentration_summary ORDER BY top_pct_of_customers"
)
PARETO_CURVE_SQL = (
    _with(*_BASE_CHAIN, CONCENTRATION)
    + """
SELECT customer_id, revenue_rank, cumulative_customer_pct, cumulative_revenue_pct
FROM concentration ORDER BY revenue_rank, customer_id"""
)
MONTHLY_ACTIVITY_SQL = _with(*_CLEAN_CHAIN, ACTIVITY) + "\nSELECT * FROM activity"
CUSTOMER_COHORTS_SQL = _with(*_BASE_CHAIN, COHORTS) + "\nSELECT * FROM cohorts"
COHORT_ACTIVITY_SQL = _with(*_BASE_CHAIN, ACTIVITY, COHORTS, COHORT_ACTIVITY) + "\nSELECT * FROM cohort_activity"
COHORT_RETENTION_SQL = (
    _with(*_RETENTION_CHAIN) + "\nSELECT * FROM retention ORDER BY cohort_month, months_since_acquisition"
)
MATURE_COHORTS_SQL = (
    _with(*_RETENTION_CHAIN, MATURE) + "\nSELECT * FROM mature ORDER BY cohort_month, months_since_acquisition"
)
MONTH_ONE_RETENTION_SQL = (
    _with(*_RETENTION_CHAIN, MATURE)
    + f"""
SELECT {_round_even(f"{_double(f'SUM({_exact('retention_pct')})')} / NULLIF(COUNT(retention_pct), 0)", 1)} AS month_one_retention_pct
FROM mature WHERE months_since_acquisition = 1"""
)
MATURE_COHORT_MATRIX_SQL = (
    _with(*_RETENTION_CHAIN, MATURE)
    + "\nSELECT strftime(cohort_month, '%Y-%m') AS cohort, "
    + ", ".join(f"MAX(CASE WHEN months_since_acquisition = {a} THEN retention_pct END) AS m{a}" for a in range(13))
    + "\nFROM mature GROUP BY cohort_month ORDER BY cohort"
)
COHORT_MATRIX_SQL = (
    _with(*_RETENTION_CHAIN)
    + "\nSELECT cohort_month, "
    + ", ".join(f"AVG(CASE WHEN months_since_acquisition = {a} THEN retention_pct END) AS m{a}" for a in range(25))
    + "\nFROM retention GROUP BY cohort_month ORDER BY cohort_month"
)
SURVIVAL_CURVE_SQL = (
    _with(*_RETENTION_CHAIN, _curve("retention")) + "\nSELECT * FROM curve ORDER BY months_since_acquisition"
)
RETENTION_MULTIPLIERS_SQL = (
    _with(*_RETENTION_CHAIN, _curve("retention"), DENSE, _multipliers(12))
    + "\nSELECT * FROM multipliers ORDER BY months_since_acquisition"
)
CUSTOMER_SEGMENTS_SQL = _with(*_SEGMENT_CHAIN, CUSTOMER_SEGMENTS) + "\nSELECT * FROM customer_segments"
CUSTOMER_VALUE_FEATURES_SQL = (
    _with(*_SEGMENT_CHAIN, CUSTOMER_SEGMENTS, SNAP, FEATURES)
    + "\nSELECT customer_id, age_months, observed_months, historical_value, "
    + "historical_value / observed_months AS monthly_value FROM features"
)
CUSTOMER_CLV_SQL = _with(*_CLV_CHAIN) + "\nSELECT * FROM clv_full"
REVENUE_AT_STAKE_FLAGS_SQL = (
    _with(*_CLV_CHAIN)
    + "\nSELECT customer_id, segment, m_score, is_slipping_high_value, revenue_at_stake FROM clv_full"
)
RANK_BY_STAKE_SQL = (
    _with(*_CLV_CHAIN)
    + """
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue_at_stake DESC, historical_value DESC, customer_id) AS BIGINT) AS position,
       revenue_at_stake, historical_value
FROM clv_full ORDER BY position"""
)
TARGETING_LIST_SQL = (
    _with(*_CLV_CHAIN, TARGETS)
    + "\nSELECT * FROM targets ORDER BY revenue_at_stake DESC, historical_value DESC, customer_id"
)
CLV_SUMMARY_SQL = _with(*_CLV_CHAIN, TARGETS, CLV_SUMMARY) + "\nSELECT * FROM clv_summary"
RISK_BY_SEGMENT_SQL = (
    _with(*_CLV_CHAIN)
    + f"""
SELECT segment, CAST(COUNT(*) AS BIGINT) AS target_customers,
       {_double(f"ROUND_EVEN(SUM({_exact('historical_value')}), 2)")} AS historical_value,
       {_double(f"ROUND_EVEN(SUM({_exact('projected_12m_value')}), 2)")} AS projected_12m_value,
       {_double(f"ROUND_EVEN(SUM({_exact('revenue_at_stake')}), 2)")} AS revenue_at_stake,
       {_round_even('AVG(days_since_last_order)', 2)} AS avg_days_since_last_order
FROM clv_full WHERE is_slipping_high_value
GROUP BY segment ORDER BY revenue_at_stake DESC, segment"""
)
KPI_SUMMARY_SQL = (
    _with(*_CLV_CHAIN, TARGETS, CLV_SUMMARY, CLEAN_KPIS, CONCENTRATION, CONCENTRATION_SUMMARY)
    + """
SELECT c.target_customers, c.revenue_at_stake, c.historical_value, c.avg_days_since_last_order,
       k.n_customers, k.total_revenue,
       (SELECT revenue_share_pct FROM concentration_summary WHERE top_pct_of_customers = 10) AS top_10_revenue_share
FROM clv_summary c, clean_kpis k"""
)


def _describe(source: str, columns: list[tuple[str, str]], with_std: set[str]) -> str:
    parts = []
    for name, expr in columns:
        mean = f"(SELECT {_double(f'SUM({_exact(expr)})')} / COUNT({expr}) FROM {source})"
        sq = f"CAST(CAST(({expr} - {mean}) * ({expr} - {mean}) AS VARCHAR) AS DECIMAL(38,12))"
        std = (
            f"CASE WHEN COUNT({expr}) >= 2 THEN SQRT({_double(f'SUM({sq})')} / (COUNT({expr}) - 1)) END"
            if name in with_std
            else "CAST(NULL AS DOUBLE)"
        )
        parts.append(
            f"""SELECT '{name}' AS column_name, CAST(COUNT({expr}) AS BIGINT) AS n,
       {_double(f"SUM({_exact(f'CAST({expr} AS DOUBLE)')})")} / COUNT({expr}) AS mean,
       {std} AS std, CAST(MIN({expr}) AS DOUBLE) AS min,
       CAST(QUANTILE_CONT({expr}, 0.25) AS DOUBLE) AS p25, CAST(QUANTILE_CONT({expr}, 0.5) AS DOUBLE) AS p50,
       CAST(QUANTILE_CONT({expr}, 0.75) AS DOUBLE) AS p75, CAST(MAX({expr}) AS DOUBLE) AS max
FROM {source}"""
        )
    return "\nUNION ALL\n".join(parts)


def _epoch(c: str) -> str:
    return f"CAST(epoch({c}) AS DOUBLE)"


DESCRIBE_CUSTOMERS_SQL = _with(*_BASE_CHAIN) + "\n" + _describe(
    "base",
    [
        ("n_orders", "CAST(n_orders AS DOUBLE)"),
        ("n_line_items", "CAST(n_line_items AS DOUBLE)"),
        ("total_revenue", "total_revenue"),
        ("tenure_days", "CAST(tenure_days AS DOUBLE)"),
        ("days_since_last_order", "CAST(days_since_last_order AS DOUBLE)"),
        ("first_order_date", _epoch("first_order_date")),
        ("last_order_date", _epoch("last_order_date")),
    ],
    {"n_orders", "n_line_items", "total_revenue", "tenure_days", "days_since_last_order"},
)
RFM_TOTAL_DISTRIBUTION_SQL = _with(*_BASE_CHAIN, SCORES, SCORES_T) + "\n" + _describe(
    "scores_t", [("rfm_total", "CAST(rfm_total AS DOUBLE)")], {"rfm_total"}
)
CUSTOMER_HEADLINE_SQL = (
    _with(*_BASE_CHAIN)
    + f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_customers,
       {_double(f"SUM({_exact('total_revenue')})")} AS total_revenue,
       CAST(QUANTILE_CONT(total_revenue, 0.5) AS DOUBLE) AS median_revenue,
       CAST(QUANTILE_CONT(n_orders, 0.5) AS DOUBLE) AS median_orders
FROM base"""
)


def _clean_text(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


def _parse_quantity(c: str) -> str:
    t = _clean_text(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS BIGINT) END"
    )


def _parse_price(c: str) -> str:
    t = _clean_text(c)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _parse_customer(c: str) -> str:
    t = _clean_text(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _parse_date(c: str) -> str:
    t = _clean_text(c)
    day_first = f"regexp_replace({t}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}):([0-9]{{2}})$', '\\3-\\2-\\1 \\4:\\5:00')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST({day_first} AS TIMESTAMP) END"
    )


def _bad(c: str, parsed: str) -> str:
    return f"({_clean_text(c)} IS NOT NULL AND ({parsed}) IS NULL)"


FEED_STATUS = (
    "feed_status",
    f"""SELECT batch_no, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CASE WHEN {_bad('invoice_date', _parse_date('invoice_date'))} THEN 'bad_invoice_date'
            WHEN {_bad('quantity', _parse_quantity('quantity'))} THEN 'bad_quantity'
            WHEN {_bad('price', _parse_price('price'))} THEN 'bad_price'
            WHEN {_bad('customer_id', _parse_customer('customer_id'))} THEN 'bad_customer_id' END AS reason
FROM invoice_feed""",
)
FEED_PARSED = (
    "feed_parsed",
    f"""SELECT batch_no, invoice, stock_code, description, {_parse_quantity('quantity')} AS quantity,
       {_parse_date('invoice_date')} AS invoice_date, {_parse_price('price')} AS price,
       {_parse_customer('customer_id')} AS customer_id, country, reason
FROM feed_status""",
)
FEED_TYPED = ("feed_typed", "SELECT * EXCLUDE (reason) FROM feed_parsed WHERE reason IS NULL")
HISTORY = (
    "history",
    """SELECT invoice, stock_code, description, quantity, invoice_date, price,
       CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END AS customer_id, country
FROM invoice_lines""",
)
LATEST = ("latest", "SELECT invoice, MAX(batch_no) AS latest FROM invoice_feed GROUP BY invoice")
MERGED = (
    "merged",
    """SELECT CAST(0 AS BIGINT) AS batch_no, h.* FROM history h
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.invoice = h.invoice)
UNION ALL
SELECT t.* FROM feed_typed t JOIN latest l ON t.invoice = l.invoice AND t.batch_no = l.latest""",
)
_MERGED_CHAIN = (FEED_STATUS, FEED_PARSED, FEED_TYPED, HISTORY, LATEST, MERGED)
_MERGED_AS_RAW = ("raw", "SELECT * EXCLUDE (batch_no) FROM merged")
FEED_CLEAN = (
    "feed_clean",
    f"""SELECT batch_no, invoice, stock_code, description, quantity, invoice_date, price AS unit_price,
       CAST(ROUND_EVEN(customer_id, 0) AS BIGINT) AS customer_id, country, quantity * price AS revenue
FROM feed_typed
WHERE NOT starts_with(invoice, 'C')
  AND NOT (stock_code IN ({NON_PRODUCT_LIST}) OR starts_with(stock_code, 'gift_') OR ends_with(stock_code, 'FEE'))
  AND customer_id IS NOT NULL AND NOT (quantity <= 0 OR price <= 0)""",
)

READ_CSV_LOG_SQL = (
    _with(FEED_STATUS, FEED_PARSED)
    + "\nSELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM feed_parsed"
)
COMBINE_SOURCES_SQL = (
    _with(RAW, FEED_STATUS, FEED_PARSED)
    + """
SELECT * FROM raw
UNION ALL
SELECT 'Feed', invoice, stock_code, description, quantity, invoice_date, price, customer_id, country FROM feed_parsed"""
)
FEED_TYPED_READ_SQL = _with(FEED_STATUS, FEED_PARSED, FEED_TYPED) + "\nSELECT * FROM feed_typed"
FEED_QUARANTINE_SQL = _with(FEED_STATUS) + "\nSELECT * FROM feed_status WHERE reason IS NOT NULL"
FEED_INVOICE_UPSERT_SQL = _with(*_MERGED_CHAIN) + "\nSELECT * FROM merged"
FEED_DELIVERY_AUDIT_SQL = (
    _with(FEED_STATUS)
    + """,
inv AS (SELECT DISTINCT batch_no, invoice FROM invoice_feed),
firsts AS (SELECT invoice, MIN(batch_no) AS first_batch FROM inv GROUP BY invoice),
known AS (SELECT DISTINCT invoice FROM invoice_lines),
per_inv AS (
  SELECT i.batch_no, CAST(COUNT(*) AS BIGINT) AS n_invoices,
         CAST(COUNT(*) FILTER (WHERE f.first_batch < i.batch_no) AS BIGINT) AS n_resent_invoices,
         CAST(COUNT(*) FILTER (WHERE k.invoice IS NOT NULL) AS BIGINT) AS n_history_invoices
  FROM inv i JOIN firsts f USING (invoice) LEFT JOIN known k USING (invoice) GROUP BY i.batch_no),
per_rows AS (
  SELECT batch_no, CAST(COUNT(*) AS BIGINT) AS n_rows,
         CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_quarantined
  FROM feed_status GROUP BY batch_no),
per_distinct AS (SELECT batch_no, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM invoice_feed) GROUP BY batch_no)
SELECT r.batch_no, r.n_rows, r.n_quarantined, CAST(r.n_rows - d.n_distinct AS BIGINT) AS n_repeated_rows,
       p.n_invoices, p.n_resent_invoices, p.n_history_invoices
FROM per_rows r JOIN per_distinct d USING (batch_no) JOIN per_inv p USING (batch_no) ORDER BY r.batch_no"""
)
MONTHLY_REFRESH_SQL = (
    _with(*_MERGED_CHAIN, _MERGED_AS_RAW, *_CLV_CHAIN[1:], TARGETS)
    + "\nSELECT * FROM targets ORDER BY revenue_at_stake DESC, historical_value DESC, customer_id"
)
FEED_CUSTOMER_BASE_UPSERT_SQL = (
    _with(*_MERGED_CHAIN, _MERGED_AS_RAW, *_BASE_CHAIN[1:])
    + "\nSELECT * EXCLUDE (days_since_last_order) FROM base"
)
REACTIVATED_TARGETS_SQL = (
    _with(*_CLV_CHAIN, TARGETS, FEED_STATUS, FEED_PARSED, FEED_TYPED, FEED_CLEAN)
    + f"""
SELECT t.customer_id, t.segment, t.revenue_at_stake, MIN(f.invoice_date) AS first_return_date,
       CAST(COUNT(DISTINCT f.invoice) AS BIGINT) AS return_orders,
       {_double(f"SUM({_exact('f.revenue')})")} AS return_revenue
FROM targets t JOIN feed_clean f USING (customer_id)
WHERE f.invoice_date > (SELECT snapshot FROM snap)
GROUP BY t.customer_id, t.segment, t.revenue_at_stake"""
)
MAKE_DATA_JOB_SQL = CLEAN_TRANSACTIONS_SQL
RAW_LOG_INGEST_SQL = NORMALIZE_RAW_TEXT_SQL
LOAD_TRANSACTIONS_FALLBACK_SQL = READ_PARQUET_LOG_SQL
TARGETING_LIST_CSV_SQL = TARGETING_LIST_SQL
CLV_TARGETING_REPORT_SQL = TARGETING_LIST_SQL
DATA_QUALITY_REPORT_SQL = CLEAN_CHECKS_SQL
CUSTOMER_BASE_REPORT_SQL = CUSTOMER_HEADLINE_SQL
SQL_VIEWS_ENTRY_SQL = (
    _with(*_SEGMENT_CHAIN, REASONS, REMOVED, SEGMENT_SUMMARY, ACTIVITY, COHORTS, COHORT_ACTIVITY, RETENTION)
    + ", "
    + CONCENTRATION[0] + " AS (\n" + CONCENTRATION[1] + "\n), "
    + CONCENTRATION_SUMMARY[0] + " AS (\n" + CONCENTRATION_SUMMARY[1] + "\n)"
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{view}' AS view_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {cte}"
        for view, cte in (
            ("transactions_raw", "raw"),
            ("non_product_codes", f"(SELECT unnest([{NON_PRODUCT_LIST}]))"),
            ("transactions_flagged", "flagged"),
            ("removed_rows_summary", "removed"),
            ("transactions_clean", "clean"),
            ("customer_base", "base"),
            ("rfm_scores", "scores_t"),
            ("rfm_segments", "segments"),
            ("rfm_segment_summary", "segment_summary"),
            ("cohort_retention", "retention"),
            ("revenue_concentration", "concentration"),
            ("revenue_concentration_summary", "concentration_summary"),
        )
    )
)
DASHBOARD_EXPORTS_SQL = (
    _with(*_CLV_CHAIN, SEGMENT_SUMMARY, CONCENTRATION)
    + """
SELECT 'segment_summary' AS export_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM segment_summary
UNION ALL SELECT 'cohort_retention', CAST(COUNT(*) AS BIGINT) FROM retention
UNION ALL SELECT 'pareto_curve', CAST(COUNT(*) AS BIGINT) FROM concentration
UNION ALL SELECT 'revenue_at_risk_by_segment', CAST(COUNT(DISTINCT segment) AS BIGINT) FROM clv_full WHERE is_slipping_high_value
UNION ALL SELECT 'kpi_summary', CAST(1 AS BIGINT)"""
)


def _parse_profile_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST({c} AS TIMESTAMP) END"
    )


PROFILE_ROWS = (
    "prof",
    f"""SELECT customer_id, segment, m_score, tenure_days, total_revenue, days_since_last_order,
       last_order_date AS last_text, {_parse_profile_date('first_order_date')} AS first_ts,
       {_parse_profile_date('last_order_date')} AS last_ts
FROM customer_profiles""",
)
PROFILE_CLV = (
    "pclv",
    f"""SELECT p.*, m.retention_multiplier AS retention_multiplier_12m
FROM (SELECT *,
        CASE WHEN first_ts IS NULL THEN NULL ELSE CAST(GREATEST((year(s.snapshot) - year(first_ts)) * 12
             + month(s.snapshot) - month(first_ts), 0) AS BIGINT) END AS age_months,
        CASE WHEN tenure_days IS NULL THEN NULL ELSE GREATEST(GREATEST(tenure_days, 0) / CAST(30.4375 AS DOUBLE)
             + CAST(1.0 AS DOUBLE), CAST(1.0 AS DOUBLE)) END AS observed_months,
        {_round_even('total_revenue', 2)} AS historical_value
      FROM prof, (SELECT MAX(last_ts) AS snapshot FROM prof) s) p
LEFT JOIN multipliers m
  ON m.months_since_acquisition = LEAST(p.age_months, (SELECT MAX(months_since_acquisition) FROM multipliers))""",
)
PROFILE_CLV_FULL = (
    "pclv_full",
    f"""SELECT *,
       {_round_even('historical_value + projected_12m_value', 2)} AS transparent_clv_12m,
       CASE WHEN is_slipping_high_value THEN projected_12m_value ELSE 0.0 END AS revenue_at_stake
FROM (SELECT *, historical_value / observed_months AS monthly_value,
             {_round_even('historical_value / observed_months * retention_multiplier_12m', 2)} AS projected_12m_value,
             COALESCE(segment IN ('Can''t Lose', 'At Risk') AND m_score >= 4, false) AS is_slipping_high_value
      FROM pclv)""",
)
PROFILE_TARGETS = (
    "ptargets",
    """SELECT customer_id, segment, last_text AS last_order_date, days_since_last_order, historical_value,
       projected_12m_value, transparent_clv_12m, revenue_at_stake
FROM pclv_full WHERE is_slipping_high_value""",
)
_PROFILE_CHAIN = (_curve("cohort_cells"), DENSE, _multipliers(12), PROFILE_ROWS, PROFILE_CLV, PROFILE_CLV_FULL)

PROFILE_SURVIVAL_CURVE_SQL = _with(_curve("cohort_cells")) + "\nSELECT * FROM curve ORDER BY months_since_acquisition"
PROFILE_RETENTION_MULTIPLIERS_SQL = (
    _with(_curve("cohort_cells"), DENSE, _multipliers(12)) + "\nSELECT * FROM multipliers ORDER BY months_since_acquisition"
)
PROFILE_CLV_SQL = (
    _with(*_PROFILE_CHAIN)
    + """
SELECT customer_id, segment, m_score, age_months, observed_months, historical_value, monthly_value,
       retention_multiplier_12m, projected_12m_value, transparent_clv_12m, is_slipping_high_value, revenue_at_stake
FROM pclv_full"""
)
PROFILE_TARGETS_SQL = (
    _with(*_PROFILE_CHAIN, PROFILE_TARGETS)
    + "\nSELECT * FROM ptargets ORDER BY revenue_at_stake DESC NULLS LAST, historical_value DESC NULLS LAST, customer_id"
)
PROFILE_RISK_BY_SEGMENT_SQL = (
    _with(*_PROFILE_CHAIN, PROFILE_TARGETS)
    + f"""
SELECT segment, CAST(COUNT(*) AS BIGINT) AS target_customers,
       {_double(f"ROUND_EVEN(SUM({_exact('historical_value')}), 2)")} AS historical_value,
       {_double(f"ROUND_EVEN(SUM({_exact('projected_12m_value')}), 2)")} AS projected_12m_value,
       {_double(f"ROUND_EVEN(SUM({_exact('revenue_at_stake')}), 2)")} AS revenue_at_stake,
       {_round_even('AVG(days_since_last_order)', 2)} AS avg_days_since_last_order
FROM ptargets GROUP BY segment ORDER BY revenue_at_stake DESC NULLS LAST, segment"""
)

PROFILE_CLV_REQUIRED_COLUMNS_SQL = """
WITH present AS (SELECT list(column_name) AS have FROM (DESCRIBE customer_profiles))
SELECT list_sort(list_filter(
         ['customer_id', 'first_order_date', 'last_order_date', 'total_revenue', 'tenure_days', 'n_orders',
          'segment', 'm_score'],
         lambda c: NOT list_contains(have, c)
       )) AS missing_columns
FROM present"""


def _z(x: str, mean: str, std: str) -> str:
    return f"CASE WHEN {std} > 0 THEN (CAST({x} AS DOUBLE) - {mean}) / {std} ELSE 0.0 END"


def _sq(x: str, mean: str) -> str:
    d = f"(CAST({x} AS DOUBLE) - {mean})"
    return f"CAST(CAST({d} * {d} AS VARCHAR) AS DECIMAL(38,12))"


STANDARDIZED_RFM_SQL = (
    _with(*_BASE_CHAIN, SCORES, SCORES_T)
    + f""",
means AS (
  SELECT COUNT(*) AS n,
         {_double(f"SUM({_exact('CAST(days_since_last_order AS DOUBLE)')})")} / COUNT(*) AS mr,
         {_double(f"SUM({_exact('CAST(frequency AS DOUBLE)')})")} / COUNT(*) AS mf,
         {_double(f"SUM({_exact('monetary')})")} / COUNT(*) AS mm
  FROM scores_t),
devs AS (
  SELECT SQRT({_double(f"SUM({_sq('days_since_last_order', 'mr')})")} / n) AS sr,
         SQRT({_double(f"SUM({_sq('frequency', 'mf')})")} / n) AS sf,
         SQRT({_double(f"SUM({_sq('monetary', 'mm')})")} / n) AS sm
  FROM scores_t, means GROUP BY n)
SELECT customer_id, {_z('days_since_last_order', 'mr', 'sr')} AS z_recency,
       {_z('frequency', 'mf', 'sf')} AS z_frequency, {_z('monetary', 'mm', 'sm')} AS z_monetary
FROM scores_t, means, devs"""
)


def by_relation() -> dict[str, str]:
    """Relation name -> reference SQL."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
