"""Descriptive statistics of the customer base.

Exact quartiles and medians are order statistics: the values at positions
floor(q(n-1)) and ceil(q(n-1)) of the sorted column, interpolated
linearly.  They are found with the bucketed global ordering of
:mod:`ledgerlens.operators.ranking` on a stacked (column, value, key)
table, so no task ever holds a whole column; only the handful of picked
values and one row of moments per column reach the driver.  For very large
bases, :func:`approx_quantiles` answers in one pass with a bounded rank
error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import exact_sum
from ledgerlens.operators.ranking import SortKey, with_positions

QUARTILES = (0.25, 0.5, 0.75)

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp without zone (no time-zone shift)."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return (
        days * F.lit(86400) + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)
    ).cast("double")


def _stacked(df: DataFrame, columns: list[str], key: str, time_columns: tuple[str, ...]) -> DataFrame:
    parts = []
    for i, c in enumerate(columns):
        value = epoch_seconds(F.col(c)) if c in time_columns else F.col(c).cast("double")
        parts.append(F.struct(F.lit(i).alias("__idx"), value.alias("__value")))
    return (
        df.select(F.col(key).alias("__key"), F.explode(F.array(*parts)).alias("__s"))
        .select("__s.__idx", "__s.__value", "__key")
        .where(F.col("__value").isNotNull())
    )


SQUARES_TYPE = "decimal(38,12)"


def _squared_deviations(stacked: DataFrame, means: list[float]) -> dict[int, float]:
    """Per column, the exact decimal sum of the squared deviations from the mean.

    Each squared deviation is a double; summing them exactly makes the
    sample deviation independent of row order and partitioning.
    """
    mean = F.element_at(F.array(*[F.lit(float(m)) for m in means]), F.col("__idx") + F.lit(1))
    dev = F.col("__value") - mean
    rows = stacked.groupBy("__idx").agg(F.sum((dev * dev).cast(SQUARES_TYPE)).cast("double").alias("ss"))
    return {r["__idx"]: r["ss"] for r in rows.collect()}


def order_statistics(
    df: DataFrame,
    columns: list[str],
    fractions: tuple[float, ...],
    key: str,
    time_columns: tuple[str, ...] = (),
) -> dict[str, dict]:
    """Per column: n, exact mean, sample std, min, max and interpolated quantiles.

    ``key`` must be unique per row of ``df``; it breaks ties so the order is total.
    """
    stacked = _stacked(df, columns, key, time_columns)
    moments = {
        r["__idx"]: r
        for r in stacked.groupBy("__idx")
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_sum(F.col("__value")).cast("double").alias("sum"),
            F.min("__value").alias("min"),
            F.max("__value").alias("max"),
        )
        .collect()
    }
    means = [moments[i]["sum"] / moments[i]["n"] if i in moments else 0.0 for i in range(len(columns))]
    squares = _squared_deviations(stacked, means)
    offsets, wanted, acc = {}, {}, 0
    for i in range(len(columns)):
        offsets[i] = acc
        n = moments[i]["n"] if i in moments else 0
        for q in fractions:
            if n:
                pos = q * (n - 1)
                for p in {math.floor(pos), math.ceil(pos)}:
                    wanted[acc + p] = (i, p)
        acc += n
    picks: dict[tuple[int, int], float] = {}
    if wanted:
        positioned, _ = with_positions(
            stacked, {"__p": [SortKey("__idx"), SortKey("__value"), SortKey("__key")]}
        )
        for r in positioned.where(F.col("__p").isin(list(wanted))).select("__p", "__value").collect():
            picks[wanted[r["__p"]]] = r["__value"]
    out = {}
    for i, c in enumerate(columns):
        m = moments.get(i)
        n = m["n"] if m else 0
        stats = {"n": n, "mean": None, "std": None, "min": None, "max": None}
        if n:
            std = math.sqrt(squares[i] / (n - 1)) if n >= 2 else None
            stats.update(mean=m["sum"] / n, std=std, min=m["min"], max=m["max"])
        qs = {}
        for q in fractions:
            if not n:
                qs[q] = None
                continue
            pos = q * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = picks[(i, lo)], picks[(i, hi)]
            qs[q] = v_lo + (v_hi - v_lo) * (pos - lo)
        stats["quantiles"] = qs
        out[c] = stats
    return out


def describe(
    df: DataFrame, columns: list[str], key: str, time_columns: tuple[str, ...] = ()
) -> DataFrame:
    """One row per column: n, mean, sample std, min, exact p25/p50/p75, max.

    Time columns are measured in seconds since 1970 and get no deviation.
    """
    stats = order_statistics(df, columns, QUARTILES, key, time_columns)
    rows = []
    for c in columns:
        s = stats[c]
        q = s["quantiles"]
        std = None if c in time_columns else s["std"]
        rows.append((c, s["n"], s["mean"], std, s["min"], q[0.25], q[0.5], q[0.75], s["max"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


CUSTOMER_COLUMNS = [
    "n_orders",
    "n_line_items",
    "total_revenue",
    "tenure_days",
    "days_since_last_order",
    "first_order_date",
    "last_order_date",
]


def describe_customers(base: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Statistics of every customer-base column (dates as epoch seconds)."""
    cols = columns or CUSTOMER_COLUMNS
    times = tuple(c for c in cols if c in ("first_order_date", "last_order_date"))
    return describe(base, cols, "customer_id", times)


def rfm_total_distribution(scores: DataFrame) -> DataFrame:
    """The same statistics for ``rfm_total``."""
    return describe(scores, ["rfm_total"], "customer_id")


HEADLINE_SCHEMA = T.StructType(
    [
        T.StructField("n_customers", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("median_revenue", T.DoubleType()),
        T.StructField("median_orders", T.DoubleType()),
    ]
)


def customer_headline(base: DataFrame) -> DataFrame:
    """Customers, exact total revenue, and exact medians of revenue and orders."""
    stats = order_statistics(base, ["total_revenue", "n_orders"], (0.5,), "customer_id")
    total = base.agg(exact_sum(F.col("total_revenue")).cast("double").alias("t")).collect()[0]["t"]
    row = (
        stats["total_revenue"]["n"],
        total,
        stats["total_revenue"]["quantiles"][0.5],
        stats["n_orders"]["quantiles"][0.5],
    )
    return base.sparkSession.createDataFrame([row], HEADLINE_SCHEMA)


APPROX_FRACTIONS = (0.25, 0.5, 0.75, 0.9, 0.99)
APPROX_COLUMNS = ["total_revenue", "n_orders", "tenure_days", "days_since_last_order"]


def approx_quantiles(
    df: DataFrame,
    columns: list[str] = APPROX_COLUMNS,
    fractions: tuple[float, ...] = APPROX_FRACTIONS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles in one pass: rank error at most 1/accuracy of n.

    Each returned value is a value of the column.  ``n`` is the exact
    non-null count.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), list(fractions), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    names = [f"p{int(round(q * 100))}" for q in fractions]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("long").alias("n"),
                    *[F.col(f"q{i}")[j].alias(names[j]) for j in range(len(fractions))],
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")
