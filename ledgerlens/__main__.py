"""Command line: run the customer analytics over an invoice log and write the reports.

    python -m ledgerlens --log s3://bucket/invoice_lines.parquet --out s3://bucket/reports

Writes, under ``--out``: the dashboard exports (segment summary, cohort
retention, Pareto curve, revenue at risk by segment, KPIs) and the ranked
targeting list, each as a new version folder of header CSV files; prints
the KPI row.  ``--fallback`` names a sample log to use when ``--log`` is
missing.  The session's ``spark.checkpoint.dir`` must name a shared folder
on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs
from ledgerlens.plans.analytics import CustomerAnalytics
from ledgerlens.sources.readers import load_transactions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("--log", required=True, help="invoice log (.parquet, else header CSV)")
    parser.add_argument("--fallback", default=None, help="log to use when --log does not exist")
    parser.add_argument("--out", required=True, help="folder for the report files")
    parser.add_argument("--reliable", action="store_true", help="checkpoint customer tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ledgerlens").config("spark.ui.enabled", "false").getOrCreate()
    analytics = CustomerAnalytics(load_transactions(spark, args.log, args.fallback), reliable=args.reliable)
    exports = jobs.write_dashboard_exports(analytics, f"{args.out.rstrip('/')}/dashboard")
    jobs.write_targeting_list(analytics.targeting_list, f"{args.out.rstrip('/')}/targeting_list")
    exports.show(truncate=False)
    analytics.kpi_summary.show(truncate=False)


if __name__ == "__main__":
    main()
