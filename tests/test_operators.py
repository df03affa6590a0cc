"""Known answers on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.functions import round_half_even, round_half_up
from ledgerlens.operators import cleaning, clv, concentration, customers, profile, ranking, rfm
from ledgerlens.schema import RAW_SCHEMA
from ledgerlens.sources.readers import parse_text_log, with_parse_status

T0 = dt.datetime(2023, 1, 2, 10, 0)


def raw_rows(spark, rows):
    full = [(inv, code, "item", q, T0, p, c, "UK") for inv, code, q, p, c in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


EDGE = [
    ("1001", "85123A", 2, 2.5, 1.0),
    ("1001", "85123A", 2, 2.5, 1.0),
    ("C1002", "POST", -1, 18.0, None),
    ("c1003", "85123A", 1, 1.0, 1.0),
    ("1004", "m", 1, 1.0, None),
    ("1005", "gift_0001_20", 1, 20.0, 2.0),
    ("1006", "giftX1", 1, 1.0, 2.0),
    ("1007", "AMAZONFEE", 1, 1.0, 2.0),
    ("1008", "DCGS0058", 1, 1.0, 2.0),
    ("1009", "15056BL", 0, 1.0, None),
    ("1010", "15056BL", 0, 1.0, 2.0),
    ("1011", "15056BL", 1, 0.0, 2.0),
    ("1012", "15056BL", None, 1.0, 2.0),
]


def test_cleaning_edge_cases(spark):
    flagged = cleaning.flag_transactions(raw_rows(spark, EDGE))
    summary = {r["removal_reason"]: r["n_rows"] for r in cleaning.removed_rows_summary(flagged).collect()}
    assert summary == {
        "kept": 6,
        "cancelled_invoice": 1,
        "non_product_stock_code": 3,
        "missing_customer_id": 1,
        "non_positive_quantity_or_price": 2,
    }
    clean = cleaning.transactions_clean(flagged)
    assert clean.count() == 5
    kpis = cleaning.clean_kpis(clean).collect()[0]
    assert (kpis["n_customers"], kpis["total_revenue"]) == (2, 13.0)
    totals = cleaning.kept_removed_totals(cleaning.removed_rows_summary(flagged)).collect()[0]
    assert (totals["raw_rows"], totals["kept_rows"], totals["removed_rows"]) == (13, 6, 7)


def test_unknown_flag_is_kept_in_audit_but_dropped(spark):
    flagged = cleaning.flag_transactions(raw_rows(spark, [("1012", "15056BL", None, 1.0, 2.0)]))
    assert flagged.collect()[0]["is_non_positive"] is None
    assert cleaning.removed_rows_summary(flagged).collect()[0]["removal_reason"] == "kept"
    assert cleaning.transactions_clean(flagged).count() == 0


def test_normalize_writes_nan_for_missing_text(spark):
    df = spark.createDataFrame([(None, "A", None, 1, T0, 1.0, 1.0, "nan")], RAW_SCHEMA)
    row = cleaning.normalize_raw(df).collect()[0]
    assert (row["invoice"], row["description"], row["country"]) == ("nan", "nan", "nan")


def test_rounding_styles(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.5,), (-0.125,)], "x double")
    got = df.select(round_half_up(F.col("x"), 2).alias("u"), round_half_even(F.col("x"), 2).alias("e")).collect()
    assert [r["u"] for r in got] == [0.13, 1.0, 2.5, -0.13]
    assert [r["e"] for r in got] == [0.12, 1.0, 2.5, -0.12]


def test_day_and_month_boundaries(spark):
    rows = [
        ("1", "A", 1, 1.0, 1.0, dt.datetime(2023, 1, 31, 23, 59)),
        ("2", "A", 1, 1.0, 1.0, dt.datetime(2023, 2, 1, 0, 1)),
    ]
    df = spark.createDataFrame([(i, c, "x", q, t, p, cid, "UK") for i, c, q, p, cid, t in rows], RAW_SCHEMA)
    base = customers.customer_base(cleaning.clean_log(df)).collect()[0]
    assert base["tenure_days"] == 1 and base["days_since_last_order"] == 0


@pytest.mark.parametrize("n", [1, 3, 5, 7, 11, 997])
def test_tiles_match_ntile_across_buckets(spark, n):
    rng = np.random.default_rng(n)
    vals = [(i, int(v)) for i, v in enumerate(rng.integers(0, 4, size=n))]
    df = spark.createDataFrame(vals, "customer_id long, v long")
    pos, total = ranking.with_positions(df, {"p": [ranking.SortKey("v", True), ranking.SortKey("customer_id")]})
    got = pos.select("customer_id", ranking.tile_of_position(F.col("p"), total, 5).alias("t"))
    want = df.select("customer_id", F.ntile(5).over(Window.orderBy(F.desc("v"), "customer_id")).alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted((a, int(b)) for a, b in want.collect())


def test_equal_values_get_uneven_tiles(spark):
    base = spark.createDataFrame(
        [(i, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), 1, 1, 10.0, 0, 5) for i in range(1, 8)],
        "customer_id long, first_order_date timestamp_ntz, last_order_date timestamp_ntz, n_orders long,"
        " n_line_items long, total_revenue double, tenure_days long, days_since_last_order long",
    )
    scores = rfm.rfm_scores(base).orderBy("customer_id").collect()
    assert [r["f_score"] for r in scores] == [1, 1, 2, 2, 3, 4, 5]


def test_segment_rule_cell_counts(spark):
    cells = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(cells, "r_score long, f_score long, m_score long")
    counts = {r["segment"]: r["count"] for r in rfm.rfm_segments(df).groupBy("segment").count().collect()}
    assert counts == {
        "Champions": 8,
        "Loyal": 22,
        "Promising": 20,
        "Can't Lose": 8,
        "At Risk": 22,
        "Hibernating": 20,
        "Need Attention": 15,
        "Potential Loyalist": 10,
    }


def test_revenue_ties_share_rank_across_buckets(spark):
    base = spark.createDataFrame([(1, 50.0), (2, 20.0), (3, 20.0), (4, 10.0)], "customer_id long, total_revenue double")
    conc = concentration.revenue_concentration(base).orderBy("customer_id").collect()
    assert [r["revenue_rank"] for r in conc] == [1, 2, 2, 4]
    assert [r["cumulative_customer_pct"] for r in conc] == [25.0, 50.0, 50.0, 100.0]
    assert [r["cumulative_revenue_pct"] for r in conc] == [50.0, 70.0, 90.0, 100.0]
    summary = concentration.revenue_concentration_summary(concentration.revenue_concentration(base)).collect()
    assert [r["revenue_share_pct"] for r in summary] == [None, None, None]


def test_large_tie_group_rank_matches_window(spark):
    vals = [(i, 7.0 if i % 3 else float(i)) for i in range(300)]
    base = spark.createDataFrame(vals, "customer_id long, total_revenue double")
    got = {r["customer_id"]: r["revenue_rank"] for r in concentration.revenue_concentration(base).collect()}
    want = {
        r["customer_id"]: r["rk"]
        for r in base.select("customer_id", F.rank().over(Window.orderBy(F.desc("total_revenue"))).alias("rk")).collect()
    }
    assert got == want


def small_curve(spark):
    cells = [(0, 100.0), (1, 80.0), (2, 40.0), (3, 20.0)]
    return clv.survival_curve(spark.createDataFrame(cells, "months_since_acquisition long, retention_pct double"))


def test_multipliers_add_up_later_survival(spark):
    three = {r[0]: r[1] for r in clv.retention_multipliers(small_curve(spark), 3).collect()}
    # Age 0: 0.8 + 0.4 + 0.2; age 1: (0.4 + 0.2 + 0.2) / 0.8; the last age stays level.
    assert (three[0], three[1], three[3]) == (pytest.approx(1.4), pytest.approx(1.0), pytest.approx(3.0))


def test_curve_gap_is_filled_forward(spark):
    ret = spark.createDataFrame([(0, 100.0), (1, 50.0), (3, 25.0)], "months_since_acquisition long, retention_pct double")
    mult = {r[0]: r[1] for r in clv.retention_multipliers(clv.survival_curve(ret), 3).collect()}
    assert mult[0] == pytest.approx(1.25)


def test_value_projection_worked_by_hand(spark):
    # 487 days are 16 mean months, so the first customer spent 340 in 17 months: 20 a month.
    customers = spark.createDataFrame(
        [
            (41, dt.datetime(2021, 3, 15), 340.0, 487, 9, 120, "Can't Lose", 5),
            (52, dt.datetime(2022, 8, 30), 35.0, 0, 1, 21, "Champions", 4),
            (63, None, 10.0, 0, 1, 300, "Can't Lose", 5),
        ],
        "customer_id long, first_order_date timestamp_ntz, total_revenue double, tenure_days long, n_orders long,"
        " days_since_last_order long, segment string, m_score long",
    ).withColumn("last_order_date", F.col("first_order_date"))
    snapshot = spark.createDataFrame([(dt.datetime(2022, 9, 20),)], "snapshot timestamp_ntz")
    out = clv.project_value(customers, clv.retention_multipliers(small_curve(spark), 3), snapshot)
    columns = ("age_months", "projected_12m_value", "transparent_clv_12m", "revenue_at_stake")
    got = {r["customer_id"]: tuple(r[c] for c in columns) for r in out.collect()}
    # An unknown first order leaves age, projection and stake unknown.
    assert got == {41: (18, 60.0, 400.0, 60.0), 52: (1, 35.0, 70.0, 0.0), 63: (None, None, None, None)}
    assert tuple(clv.clv_summary(out.where("customer_id < 60")).first()) == (1, 60.0, 340.0, 120.0)


def test_weighted_retention_counts_customers(spark):
    cells = spark.createDataFrame(
        [("a", 0, 10, 10, 100.0), ("b", 0, 90, 90, 100.0), ("a", 2, 10, 5, 50.0), ("b", 2, 90, 9, 10.0)],
        "cohort_month string, months_since_acquisition long, cohort_size long, active_customers long, retention_pct double",
    )
    got = [tuple(r) for r in clv.cohort_retention_weighted(cells).collect()]
    assert got == [(0, 2, 100, 100, 1.0, 1.0), (2, 2, 100, 14, 0.14, 0.3)]


def test_missing_required_columns_are_refused(spark):
    df = spark.createDataFrame([(1, "x")], "customer_id long, segment string")
    with pytest.raises(ValueError, match="first_order_date"):
        clv.require_columns(df)


def test_empty_targets_summary(spark):
    df = spark.createDataFrame(
        [(1, False, 0.0, 1.0, 3)], "customer_id long, is_slipping_high_value boolean, revenue_at_stake double,"
        " historical_value double, days_since_last_order long"
    )
    assert tuple(clv.clv_summary(df).collect()[0]) == (0, 0.0, 0.0, None)


def random_points(spark, n):
    rng = np.random.default_rng(8)
    label = rng.integers(0, 3, size=n)
    x = rng.normal(size=(n, 3)) + label[:, None]
    rows = [(i, *map(float, x[i]), int(label[i])) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double, label int")


def test_backtest_counts_customers_who_stayed_away(spark):
    projected = spark.createDataFrame(
        [(1, "Loyal", False, 10.0), (2, "Loyal", False, 4.0), (3, "At Risk", True, 7.5)],
        "customer_id long, segment string, is_slipping_high_value boolean, projected_12m_value double",
    )
    later = spark.createDataFrame([(1, 6.0), (1, 6.5), (9, 100.0)], "customer_id long, revenue double")
    got = sorted(tuple(r) for r in clv.backtest(projected, later).collect())
    assert got == [("At Risk", True, 1, 0, 7.5, 0.0, 7.5), ("Loyal", False, 2, 1, 14.0, 12.5, 3.25)]


def test_order_statistics_interpolate(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "customer_id long, x double")
    row = profile.describe(df, ["x"], "customer_id").collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert row["std"] == pytest.approx(math.sqrt(5 / 3))


def test_text_parsing_rules(spark):
    # Made-up delivery rows with deliberately malformed values.
    rows = [
        (1, "1", "A", "d", " 12.0", "2023-12-04 10:02:00", "2.95", " 20417.0", "UK"),
        (1, "2", "A", "d", "N/A", "04/12/2023 10:20", "2,95", "20417", "UK"),
        (1, "3", "A", "d", "", "", "£2.95", "", "UK"),
        (1, "4", "A", "d", "3", "2023-02-30 10:00:00", "", "x", "UK"),
    ]
    df = spark.createDataFrame(
        rows,
        "batch_no long, invoice string, stock_code string, description string, quantity string,"
        " invoice_date string, price string, customer_id string, country string",
    )
    typed = {r["invoice"]: r for r in parse_text_log(df).collect()}
    assert typed["1"]["quantity"] == 12 and typed["1"]["price"] == 2.95 and typed["1"]["customer_id"] == 20417.0
    assert typed["2"]["invoice_date"] == dt.datetime(2023, 12, 4, 10, 20) and typed["2"]["quantity"] is None
    assert typed["3"]["price"] is None and typed["3"]["invoice_date"] is None
    reasons = {r["invoice"]: r["reason"] for r in with_parse_status(df).collect()}
    assert reasons == {"1": None, "2": "bad_quantity", "3": "bad_price", "4": "bad_invoice_date"}


def test_approx_quantiles_within_rank_error(spark):
    vals = [(i, float((i * 7919) % 1000)) for i in range(5000)]
    df = spark.createDataFrame(vals, "customer_id long, total_revenue double")
    row = profile.approx_quantiles(df, ["total_revenue"]).collect()[0]
    xs = np.array([v for _, v in vals])
    for q, name in zip(profile.APPROX_FRACTIONS, ["p25", "p50", "p75", "p90", "p99"]):
        v = row[name]
        assert (xs < v).mean() <= q + 0.01 and (xs <= v).mean() >= q - 0.01


FEED_SCHEMA = (
    "batch_no long, invoice string, stock_code string, description string, quantity string,"
    " invoice_date string, price string, customer_id string, country string"
)


def test_latest_delivery_wins_and_invalid_latest_vanishes(spark):
    from ledgerlens.operators import feed

    history = raw_rows(spark, [("A1", "X", 1, 1.0, 1.0), ("A2", "X", 2, 1.0, 1.0), ("A3", "X", 3, 1.0, 2.0)])
    # Made-up deliveries: A1 re-sent twice, A2 re-sent with only an unreadable row.
    text = spark.createDataFrame(
        [
            (1, "A1", "X", "d", "5", "2023-01-02 10:00:00", "1.0", "1", "UK"),
            (2, "A1", "X", "d", "7", "2023-01-02 10:00:00", "1.0", "1", "UK"),
            (2, "A1", "Y", "d", "1", "2023-01-02 10:00:00", "1.0", "1", "UK"),
            (1, "A2", "X", "d", "N/A", "2023-01-02 10:00:00", "1.0", "1", "UK"),
            (1, "B9", "X", "d", "4", "2023-01-03 10:00:00", "2.0", "3", "UK"),
        ],
        FEED_SCHEMA,
    )
    merged = feed.merge_deliveries(history, text)
    got = sorted((r["invoice"], r["batch_no"], r["stock_code"], r["quantity"]) for r in merged.collect())
    assert got == [("A1", 2, "X", 7), ("A1", 2, "Y", 1), ("A3", 0, "X", 3), ("B9", 1, "X", 4)]
    one_at_a_time = history
    for b in (1, 2):
        one_at_a_time = feed.merge_deliveries(one_at_a_time.drop("batch_no"), text.where(f"batch_no = {b}"))
    assert sorted(map(tuple, one_at_a_time.drop("batch_no").collect())) == sorted(
        map(tuple, merged.drop("batch_no").collect())
    )
    twice = feed.merge_deliveries(merged.drop("batch_no"), text.where("batch_no = 2"))
    assert sorted(map(tuple, twice.drop("batch_no").collect())) == sorted(map(tuple, merged.drop("batch_no").collect()))


def test_delivery_audit_counts(spark):
    from ledgerlens.operators import feed

    history = raw_rows(spark, [("A1", "X", 1, 1.0, 1.0)])
    # Made-up deliveries with a repeated row and a re-sent invoice.
    row = (1, "A1", "X", "d", "1", "2023-01-02 10:00:00", "1.0", "1", "UK")
    text = spark.createDataFrame(
        [row, row, (1, "B1", "X", "d", "x", "", "1.0", "1", "UK"), (2, "B1", "X", "d", "1", "", "1.0", "1", "UK")],
        FEED_SCHEMA,
    )
    audit = {r["batch_no"]: tuple(r)[1:] for r in feed.delivery_audit(text, history).collect()}
    assert audit[1] == (3, 1, 1, 2, 0, 1)
    assert audit[2] == (1, 0, 0, 1, 1, 0)


def test_reliable_tables_match_cached_ones(spark, small_dir):
    from ledgerlens.plans.analytics import CustomerAnalytics
    from ledgerlens.sources.readers import read_invoice_lines

    raw = read_invoice_lines(spark, small_dir)
    cached = CustomerAnalytics(raw).rfm_segment_summary.collect()
    reliable = CustomerAnalytics(raw, reliable=True).rfm_segment_summary.collect()
    assert cached == reliable
