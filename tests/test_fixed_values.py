"""Hand-worked cases: missing ages, white space, extra text columns, stored tables and new files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parsing
from ledgerlens.operators import cohorts
from ledgerlens.sources import readers, storage, writers


def test_any_white_space_around_a_value_is_ignored(spark):
    row = spark.createDataFrame([("\t12 ", "\n2.5\r")], "q string, p string")
    got = row.select(parsing.parse_quantity(F.col("q")), parsing.parse_price(F.col("p"))).first()
    assert tuple(got) == (12, 2.5)


def test_text_fallback_keeps_extra_columns_and_reads_dates(spark, scratch):
    columns = ["sheet", *readers.RAW_NAMES]
    values = {"invoice": "1", "quantity": "2", "price": "3.5", "customer_id": "7.0", "invoice_date": "2023-01-02 03:04:05"}
    row = ["Year 1", *[values.get(c, "x") for c in readers.RAW_NAMES]]
    spark.createDataFrame([row], columns).write.option("header", True).csv(scratch + "/log.csv")
    got = readers.load_transactions(spark, scratch + "/none.parquet", scratch + "/log.csv").first()
    assert (got["sheet"], got["quantity"], str(got["invoice_date"])) == ("Year 1", 2, "2023-01-02 03:04:05")


def test_write_once_fills_an_empty_folder_and_keeps_a_finished_table(spark, scratch, tmp_path):
    (tmp_path / "empty").mkdir()
    path = str(tmp_path / "empty")
    assert writers.write_once(spark.range(3), path)
    assert not writers.write_once(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3


def test_shared_folder_is_the_configured_one(spark):
    assert storage.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_cohort_matrix_keeps_all_ages(spark):
    cells = spark.sql("select date'2020-01-01' cohort_month, id months_since_acquisition, 1.0D retention_pct from range(30)")
    assert len(cohorts.cohort_matrix(cells).columns) == 31
    with pytest.raises(ValueError, match="29"):
        cohorts.cohort_matrix(cells, max_age=24)
