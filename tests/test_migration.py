"""Tiles inside groups against a plain window, and segment migration by hand and by its laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import migration
from ledgerlens.operators.ranking import SortKey, with_tiles_in_groups
from ledgerlens.plans import from_tables, reference_sql
from tests.compare import assert_same_rows, duck


def test_tiles_equal_a_window_per_group(spark):
    # One group holds most rows, one has fewer rows than tiles, and most values are equal.
    rows = spark.range(3000).selectExpr("id", "if(id % 3 > 0, 1, if(id < 12, 2, id % 7 + 3)) as g", "if(id % 2 = 0, 5, id % 11) as v")
    keys = [SortKey("v", descending=True), SortKey("id")]
    got = with_tiles_in_groups(rows.repartition(7), "g", {"tile": keys, "other": [SortKey("id")]}, 5)
    want = rows.withColumn("tile", F.ntile(5).over(Window.partitionBy("g").orderBy(F.desc("v"), "id"))).withColumn(
        "other", F.ntile(5).over(Window.partitionBy("g").orderBy("id"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_months_without_orders_have_rows(spark):
    rows = [(1, "a", dt.date(2020, 1, 1), dt.datetime(2020, 1, 5), Decimal(10)), (2, "b", dt.date(2020, 4, 1), dt.datetime(2020, 4, 2), Decimal(20))]
    months = spark.createDataFrame(rows, "customer_id long, invoice string, month date, last_ts timestamp_ntz, revenue decimal(38,10)")
    got = {(r.month.month, r.customer_id): (r.days_since_last_order, r.frequency) for r in migration.customer_months(months).collect()}
    assert got == {(1, 1): (0, 1), (2, 1): (0, 1), (3, 1): (0, 1), (4, 1): (88, 1), (4, 2): (0, 1)}


def test_odd_tables_and_laws(spark, odd_dir):
    found = from_tables.segment_migration(spark, odd_dir).persist()
    assert_same_rows(found, duck(odd_dir), reference_sql.SEGMENT_MIGRATION_SQL)
    rows = found.collect()
    months = sorted({r.month for r in rows})
    now = {m: {s: sum(r.n_customers for r in rows if r.month == m and r.to_segment == s) for s in {r.to_segment for r in rows if r.month == m}} for m in months}
    for before, month in zip(months, months[1:]):
        froms = {r.from_segment for r in rows if r.month == month} - {"New"}
        assert {s: sum(r.n_customers for r in rows if r.month == month and r.from_segment == s) for s in froms} == now[before]
    summary = from_tables.rfm_segment_summary(spark, odd_dir).collect()
    assert {r.segment: r.n_customers for r in summary} == now[months[-1]]
