"""The delivery store on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.schema import FEED_TEXT_SCHEMA, RAW_SCHEMA
from ledgerlens.sources import keyed_store, writers
from ledgerlens.streaming import delivery_store


def line(batch_no: int, invoice: str, price: str, customer: str) -> dict:
    return {
        "batch_no": batch_no, "invoice": invoice, "stock_code": "10001", "description": "MUG", "quantity": "1",
        "invoice_date": "2011-01-05 10:00:00", "price": price, "customer_id": customer, "country": "France",
    }


def history(spark):
    old = {**line(0, "1", "9.0", "7"), "quantity": 1, "price": 9.0, "customer_id": 7.0, "invoice_date": dt.datetime(2011, 1, 1)}
    return spark.createDataFrame([tuple(old[n] for n in RAW_SCHEMA.names)], RAW_SCHEMA)


def as_text(spark, rows, folder):
    """Delivered rows in a file, as a stream would read them."""
    path = f"{folder}/{uuid.uuid4().hex}"
    spark.createDataFrame([tuple(r[n] for n in FEED_TEXT_SCHEMA.names) for r in rows], FEED_TEXT_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def totals(spark, root):
    return {r.customer_id: (r.n_orders, r.n_line_items, r.total_revenue) for r in delivery_store.current_customers(spark, root).collect()}


def test_a_delivery_in_several_files_counts_whole(spark, tmp_path):
    root = str(tmp_path / "store")
    delivery_store.init_store(spark, root, history(spark))

    # Both files of delivery 1 hold lines of invoice 1; the second file then comes again, replayed and as a new file.
    files = [[line(1, "1", "2.0", "7")], [line(1, "1", "3.0", "7"), line(1, "2", "4.0", "8")]]
    for epoch, rows in enumerate([files[0], files[1], files[1]]):
        delivery_store.apply_delivery(spark, root, as_text(spark, rows, tmp_path), epoch)
        delivery_store.apply_delivery(spark, root, as_text(spark, rows, tmp_path), epoch)
    assert totals(spark, root) == {7: (1, 2, 5.0), 8: (1, 1, 4.0)}


def test_late_and_withdrawn_invoices_with_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_store, "MOST_CHANGES", 2)
    root = str(tmp_path / "store")
    delivery_store.init_store(spark, root, history(spark))
    deliveries = [
        [line(3, "1", "5.0", "8")],  # moves invoice 1 to another customer
        [line(2, "1", "6.0", "7"), line(2, "4", "1.0", "7")],  # late: invoice 1 has a newer version
        [line(4, "4", "unreadable", "7")],  # takes the only invoice of customer 7 away
    ]
    seen = []
    for epoch, rows in enumerate(deliveries):
        delivery_store.apply_delivery(spark, root, as_text(spark, rows, tmp_path), epoch)
        seen.append(totals(spark, root))
    assert seen == [{8: (1, 1, 5.0)}, {8: (1, 1, 5.0), 7: (1, 1, 1.0)}, {8: (1, 1, 5.0)}]
    assert [(r.batch_no, r.invoice, r.price) for r in delivery_store.current_log(spark, root).collect()] == [(3, "1", 5.0)]


def changed_table(spark, root, base):
    """A table of which key 1 has a newer version in a change."""
    rows = spark.createDataFrame([(1, 1, "new")], "k long, version long, v string")
    return keyed_store.Files("k", base, [keyed_store.write(keyed_store.with_marks(rows, rows, "k"), root, "t")], newest=0)


def test_older_rows_are_not_compared_by_version(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = spark.createDataFrame([(1, 0, "old", True), (2, 0, "other", True)], "k long, version long, v string, live boolean")
    table = keyed_store.read(spark, root, changed_table(spark, root, keyed_store.write(rows, root, "t")))
    assert "LeftSemi" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.v for r in table.collect()) == ["new", "other"]


def test_changed_rows_are_read_without_the_base(spark, tmp_path):
    root = str(tmp_path / "store")
    changed = keyed_store.read_changed(spark, root, changed_table(spark, root, "t/no-such-folder"))
    assert [(r.k, r.v) for r in changed.collect()] == [(1, "new")]


def test_only_one_writer_can_make_a_step(spark, tmp_path):
    root = str(tmp_path / "store")
    delivery_store.init_store(spark, root, history(spark))
    state = keyed_store.load(spark, root)
    with pytest.raises(RuntimeError, match="another writer"):
        keyed_store.commit(spark, root, state)


def test_runs_at_once_leave_one_whole_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda i: writers.write_once(spark.range(100).repartition(3).selectExpr("id", f"{i} run"), path), range(4)))
    got = spark.read.parquet(path)
    assert sum(written) == 1 and got.count() == 100 and got.select("run").distinct().count() == 1
    assert [p.name for p in tmp_path.iterdir() if p.is_dir() and any(p.glob("*.parquet"))] == ["table"]


def test_a_stopped_run_is_finished_and_a_foreign_table_left_alone(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    with monkeypatch.context() as m:
        m.setattr(writers, "_move_in", lambda *_: None)  # stops before the files are in place
        writers.write_once(spark.range(5), path)
    assert not writers.write_once(spark.range(9), path)
    assert spark.read.parquet(path).count() == 5
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "part.csv").write_text("made by hand")
    assert not writers.write_once(spark.range(9), str(foreign))
    assert [p.name for p in foreign.iterdir()] == ["part.csv"]
