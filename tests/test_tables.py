"""Runs over the small and odd tables: laws that must hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import from_tables as q


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_audit_accounts_for_every_line(spark, tables):
    raw = q.read_parquet_log(spark, tables).count()
    summary = q.removed_rows_summary(spark, tables).collect()
    assert sum(r["n_rows"] for r in summary) == raw
    kept = sum(r["n_rows"] for r in summary if r["removal_reason"] == "kept")
    assert kept >= q.clean_transactions(spark, tables).count()


def test_cohort_sizes_sum_to_customers(spark, tables):
    ret = q.cohort_retention(spark, tables)
    sizes = ret.select("cohort_month", "cohort_size").distinct().agg(F.sum("cohort_size")).collect()[0][0]
    assert sizes == q.customer_base(spark, tables).count()
    assert ret.where("months_since_acquisition = 0 AND retention_pct != 100").count() == 0


def test_pareto_curve_ends_at_100(spark, tables):
    last = q.pareto_curve(spark, tables).collect()[-1]
    assert last["cumulative_revenue_pct"] == 100.0


def test_multipliers_within_horizon(spark, tables):
    for r in q.retention_multipliers(spark, tables).collect():
        assert 0.0 <= r["retention_multiplier"] <= 12.0


def test_feed_rows_split_between_typed_and_quarantine(spark, tables):
    total = spark.read.parquet(f"{tables}/invoice_feed.parquet").count()
    assert q.feed_typed_read(spark, tables).count() + q.feed_quarantine(spark, tables).count() == total


def test_targets_are_flagged_and_ranked(spark, tables):
    rows = q.targeting_list(spark, tables).collect()
    keys = [(-r["revenue_at_stake"], -r["historical_value"], r["customer_id"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["revenue_at_stake"] == r["projected_12m_value"] for r in rows)


def test_write_once_job_is_idempotent(spark, small_dir):
    first = q.make_data_job(spark, small_dir).count()
    again = q.make_data_job(spark, small_dir).count()
    assert first == again == q.clean_transactions(spark, small_dir).count()


def test_targeting_list_csv_round_trip(spark, small_dir):
    written = [tuple(r) for r in q.targeting_list_csv(spark, small_dir).collect()]
    assert written == [tuple(r) for r in q.targeting_list(spark, small_dir).collect()]


def test_fallback_reads_the_other_location(spark, small_dir, scratch):
    from ledgerlens.sources.readers import load_transactions

    csv_path = f"{scratch}/sample.csv"
    q.read_parquet_log(spark, small_dir).drop("sheet").limit(50).write.option("header", True).csv(csv_path)
    got = load_transactions(spark, f"{scratch}/missing.parquet", fallback=csv_path)
    assert got.count() == 50
    assert got.schema["quantity"].dataType.simpleString() == "bigint"


def test_csv_round_trip_keeps_quotes_and_line_breaks(spark, mid_dir, scratch):
    from ledgerlens.sources.readers import parse_text_log, read_csv_log
    from ledgerlens.sources.writers import csv_writer

    text = spark.read.parquet(f"{mid_dir}/invoice_feed.parquet").drop("batch_no")
    assert text.where(F.col("description").contains("\n")).count() > 0
    path = f"{scratch}/feed_csv"
    csv_writer(text.write).csv(path)
    got = sorted(map(tuple, read_csv_log(spark, path).collect()), key=repr)
    want = sorted(map(tuple, parse_text_log(text).collect()), key=repr)
    # A CSV cannot tell an empty text from a missing one; compare with both as missing.
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

    assert norm(got) == norm(want)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, small_dir):
    names = ["rfm_scores", "revenue_concentration", "cohort_retention", "describe_customers", "customer_clv"]

    def run():
        return {n: sorted(map(tuple, getattr(q, n)(spark, small_dir).collect()), key=repr) for n in names}

    before = run()
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert before == after


def test_targeting_list_is_replaced_at_its_location(spark, scratch):
    from ledgerlens.plans import jobs

    row = (1, "At Risk", None, 90, 3, 10.0, 2.0, 12.0, 2.0)
    path = f"{scratch}/targets"
    for customers in ([1, 2, 3], [4]):
        jobs.write_targeting_list(spark.createDataFrame([(c, *row[1:]) for c in customers], jobs.TARGET_SCHEMA), path)
        assert [r["customer_id"] for r in jobs.read_targeting_list(spark, path).collect()] == customers


def test_reports_store_every_table(spark, small_dir, scratch):
    from ledgerlens.plans import jobs

    report = jobs.data_quality_report(q.analytics(spark, small_dir))
    folder = jobs.deliver(report, scratch)
    for name in ("clean_checks", "removed_rows_summary", "kept_removed_totals"):
        assert sorted(spark.read.parquet(f"{folder}/{name}").collect()) == sorted(report[name].collect())


def test_new_files_change_the_totals(spark, small_dir, scratch):
    from ledgerlens.sources.readers import read_invoice_lines

    log = read_invoice_lines(spark, small_dir)
    revenue = []
    for _ in range(2):
        log.write.mode("append").parquet(f"{scratch}/invoice_lines.parquet")
        revenue.append(q.clean_kpis(spark, scratch).first()["total_revenue"])
    assert revenue[1] == pytest.approx(2 * revenue[0])
