"""Rounding and exact money arithmetic as Spark column expressions.

Two rounding styles are used by the reports: SQL style (halves away from
zero) and banker's style (halves to even).  On doubles both are applied
to the value scaled by ``10**digits``, which is what a SQL engine or NumPy
does, so results agree bit for bit with those engines.

Money sums are exact: each double is taken at its shortest decimal text
(the value a person reads), summed as DECIMAL(38, 18) and only then turned
back into a double.  A plain double sum depends on the order rows arrive
in, which changes between runs and partitionings; the exact sum does not,
so equal-count tiles and ranks built on it are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,18)"


def _scale(digits: int) -> float:
    return float(10**digits)


def round_half_up(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero."""
    s = _scale(digits)
    return F.round(col * F.lit(s), 0) / F.lit(s)


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even."""
    s = _scale(digits)
    return F.rint(col * F.lit(s)) / F.lit(s)


def exact_money(col: Column) -> Column:
    """A double money value as an exact decimal of its shortest text form."""
    return col.cast(MONEY_TYPE)


def exact_sum(col: Column) -> Column:
    """Exact decimal sum of a double column (returns a decimal)."""
    return F.sum(exact_money(col))


def round_decimal_half_up(dec: Column, digits: int) -> Column:
    """Round an exact decimal, halves away from zero, and return a double."""
    return F.round(dec, digits).cast("double")


def round_decimal_half_even(dec: Column, digits: int) -> Column:
    """Round an exact decimal, halves to even, and return a double."""
    return F.bround(dec, digits).cast("double")
