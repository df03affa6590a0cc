"""Physical-plan checks: pushdown, pruning, no Python in the hot path, no one-task windows."""

from __future__ import annotations

import pytest

from ledgerlens.plans import from_tables as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_base_pushes_cleaning_into_the_scan(spark, small_dir):
    from ledgerlens.operators import cleaning, customers
    from ledgerlens.sources.readers import read_invoice_lines

    # Earlier tests may have cached this very plan; read the scan, not the cache.
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    inv = customers.invoice_months(cleaning.clean_log(read_invoice_lines(spark, small_dir)))
    executed = plan_text(inv)
    assert "PushedFilters: [IsNotNull(invoice), IsNotNull(stock_code)" in executed
    assert "StringStartsWith(invoice,C)" in executed
    assert "GreaterThan(quantity,0)" in executed and "GreaterThan(price,0.0)" in executed
    assert "description" not in executed.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name", ["customer_base", "rfm_scores", "revenue_concentration", "rank_by_stake", "targeting_list", "cohort_retention"]
)
def test_no_python_and_no_single_task_ordering(spark, small_dir, name):
    text = plan_text(getattr(q, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            # Allowed: the final step of a global aggregate, and the survival curve
            # (one row per month of customer age).
            bounded = "HashAggregate(keys=[]" in below or "survival" in below
            assert bounded, f"single-partition exchange over {below.strip()}"
