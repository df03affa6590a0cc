"""Column-expression helpers: rounding, exact money sums, dates and text parsing."""

from ledgerlens.functions.dates import day_diff, month_diff, month_start
from ledgerlens.functions.numeric import (
    exact_money,
    exact_sum,
    round_decimal_half_even,
    round_decimal_half_up,
    round_half_even,
    round_half_up,
)

__all__ = [
    "day_diff",
    "exact_money",
    "exact_sum",
    "month_diff",
    "month_start",
    "round_decimal_half_even",
    "round_decimal_half_up",
    "round_half_even",
    "round_half_up",
]
