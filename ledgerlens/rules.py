"""Business rules and constants of the analytics.

The values here define what the numbers mean, so they are kept together
and stated plainly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Stock codes that are not products (fees, postage, manual entries, tests).
# Matching is exact and case-sensitive.
NON_PRODUCT_CODES: tuple[str, ...] = (
    "ADJUST",
    "ADJUST2",
    "B",
    "BANK CHARGES",
    "C2",
    "C3",
    "CRUK",
    "D",
    "DOT",
    "GIFT",
    "M",
    "m",
    "PADS",
    "POST",
    "S",
    "TEST001",
    "TEST002",
)

# A stock code that starts with this literal text is a gift voucher.
GIFT_VOUCHER_PREFIX = "gift_"
# A stock code that ends with this text is a marketplace or bank fee.
FEE_SUFFIX = "FEE"
# An invoice that starts with this letter (upper case only) is a cancellation.
CANCELLATION_PREFIX = "C"

# Removal reasons, in priority order; the first that holds wins.
REASON_CANCELLED = "cancelled_invoice"
REASON_NON_PRODUCT = "non_product_stock_code"
REASON_MISSING_CUSTOMER = "missing_customer_id"
REASON_NON_POSITIVE = "non_positive_quantity_or_price"
REASON_KEPT = "kept"

# RFM segment labels.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
PROMISING = "Promising"
CANT_LOSE = "Can't Lose"
AT_RISK = "At Risk"
HIBERNATING = "Hibernating"
NEED_ATTENTION = "Need Attention"
POTENTIAL_LOYALIST = "Potential Loyalist"


@dataclass(frozen=True)
class SegmentRule:
    """A segment and the score bounds it requires (inclusive, None = any)."""

    segment: str
    r_min: int | None = None
    r_max: int | None = None
    f_min: int | None = None
    f_max: int | None = None
    m_min: int | None = None
    m_max: int | None = None


# RFM segment rules, first match wins; the last rule matches everything.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule(CHAMPIONS, r_min=4, f_min=4, m_min=4),
    SegmentRule(LOYAL, r_min=3, f_min=4),
    SegmentRule(PROMISING, r_min=4, f_max=2),
    SegmentRule(CANT_LOSE, r_max=2, f_min=4, m_min=4),
    SegmentRule(AT_RISK, r_max=2, f_min=3),
    SegmentRule(HIBERNATING, r_max=2, f_max=2),
    SegmentRule(NEED_ATTENTION, r_min=3, r_max=3),
    SegmentRule(POTENTIAL_LOYALIST),
)

# Number of equal-count tiles for each RFM score.
RFM_BUCKETS = 5

# Revenue-concentration thresholds, in percent of customers.
CONCENTRATION_THRESHOLDS: tuple[int, ...] = (5, 10, 20)

# Customer value projection.
HORIZON_MONTHS = 12
DAYS_PER_MONTH = 30.4375
SURVIVAL_FLOOR = 1e-9
SLIPPING_SEGMENTS: tuple[str, ...] = (CANT_LOSE, AT_RISK)
MIN_SLIPPING_M_SCORE = 4

# Columns the value projection needs from a customer table.
CLV_REQUIRED_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "total_revenue",
    "tenure_days",
    "n_orders",
    "segment",
    "m_score",
)

# Cohort maturity: a cohort needs this many months of history.
MATURE_MONTHS = 12

# K-Means sweep.
KMEANS_KS: tuple[int, ...] = tuple(range(2, 9))
KMEANS_RESTARTS = 25
KMEANS_SEED = 20260921


@dataclass(frozen=True)
class CleaningRules:
    """The four independent cleaning rules."""

    non_product_codes: tuple[str, ...] = NON_PRODUCT_CODES
    gift_prefix: str = GIFT_VOUCHER_PREFIX
    fee_suffix: str = FEE_SUFFIX
    cancellation_prefix: str = CANCELLATION_PREFIX


@dataclass(frozen=True)
class ValueRules:
    """Parameters of the customer value projection and its target flag."""

    horizon_months: int = HORIZON_MONTHS
    slipping_segments: tuple[str, ...] = field(default=SLIPPING_SEGMENTS)
    min_m_score: int = MIN_SLIPPING_M_SCORE
