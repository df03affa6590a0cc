"""Batch jobs and reports over the analytics graph.

* ``make_data_job``: store the raw log and the cleaned log, each once.
* ``raw_log_ingest``: stack labelled extracts, force text, store once.
* ``write_targeting_list``: the ranked save-campaign list as a header CSV.
* ``write_dashboard_exports``: the five aggregate CSVs behind dashboards.
* ``register_views``: the raw log and eleven derived relations as SQL views.
* ``data_quality_report``, ``customer_base_report``, ``clv_targeting_report``:
  the report bundles, each a dict of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import cleaning, clv, cohorts, profile, rfm
from ledgerlens.plans.analytics import CustomerAnalytics
from ledgerlens.schema import CLEAN_COLUMNS, TARGET_COLUMNS
from ledgerlens.sources import readers, writers


def make_data_job(spark: SparkSession, source: DataFrame, raw_path: str, clean_path: str) -> DataFrame:
    """Store ``source`` as the raw table and its cleaned log as the clean table.

    Each table is written only when its location is empty.  The clean step
    always reads the stored raw table, so a rerun, or a restart after a
    stop, leaves both tables as the first complete run wrote them.
    Returns the stored clean table.
    """
    writers.write_raw(source, raw_path)
    stored_raw = readers.read_parquet_log(spark, raw_path)
    writers.write_clean(cleaning.clean_log(stored_raw), clean_path)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def raw_log_ingest(
    spark: SparkSession, sources: list[tuple[str | None, DataFrame]], raw_path: str, null_text: str = "nan"
) -> DataFrame:
    """Stack labelled extracts, force the text columns to text and store the result once."""
    combined = cleaning.normalize_raw(cleaning.combine_sources(sources), null_text)
    writers.write_raw(combined, raw_path)
    return readers.read_parquet_log(spark, raw_path)


TARGET_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
        T.StructField("days_since_last_order", T.LongType()),
        T.StructField("n_orders", T.LongType()),
        T.StructField("historical_value", T.DoubleType()),
        T.StructField("projected_12m_value", T.DoubleType()),
        T.StructField("transparent_clv_12m", T.DoubleType()),
        T.StructField("revenue_at_stake", T.DoubleType()),
    ]
)


def write_targeting_list(targets: DataFrame, path: str) -> None:
    """Write the ranked list as header CSV to ``path``, in place of an earlier one (timestamps ``yyyy-MM-dd HH:mm:ss``)."""
    writers.replace_csv(targets.select(*TARGET_COLUMNS).orderBy(*clv.stake_order()), path)


def read_targeting_list(spark: SparkSession, path: str) -> DataFrame:
    """The written targeting list, in rank order."""
    # An earlier read of the same path may have kept its list of files.
    spark.catalog.refreshByPath(path)
    return writers.read_csv(spark, path, TARGET_SCHEMA).orderBy(*clv.stake_order())


def with_currency_suffix(df: DataFrame, columns: list[str], suffix: str = "_gbp") -> DataFrame:
    return df.withColumnsRenamed({c: c + suffix for c in columns})


def dashboard_tables(a: CustomerAnalytics) -> dict[str, DataFrame]:
    """The five export tables, money columns suffixed ``_gbp`` where dashboards expect it."""
    segment = with_currency_suffix(a.rfm_segment_summary, ["revenue", "avg_customer_revenue"])
    risk = with_currency_suffix(a.risk_by_segment, ["historical_value", "projected_12m_value", "revenue_at_stake"])
    return {
        "segment_summary": segment,
        "cohort_retention": a.cohort_retention,
        "pareto_curve": a.pareto_curve,
        "revenue_at_risk_by_segment": risk,
        "kpi_summary": a.kpi_summary,
    }


def write_dashboard_exports(a: CustomerAnalytics, root: str) -> DataFrame:
    """Write the five exports as header CSVs under a new version of ``root``.

    Small tables go to one file each; the Pareto curve, one row per
    customer, is written in parallel.  Returns (export_name, n_rows) as read
    back from the files.
    """
    spark = a.spark
    version = f"{root.rstrip('/')}/{writers.storage.run_id()}"
    counts = []
    for name, df in dashboard_tables(a).items():
        out = f"{version}/{name}"
        writers.csv_writer((df if name == "pareto_curve" else df.coalesce(1)).write.mode("errorifexists")).csv(out)
        n = spark.read.option("header", True).csv(out).count()
        counts.append((name, n))
    schema = T.StructType([T.StructField("export_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


VIEW_NAMES = (
    "transactions_raw",
    "non_product_codes",
    "transactions_flagged",
    "removed_rows_summary",
    "transactions_clean",
    "customer_base",
    "rfm_scores",
    "rfm_segments",
    "rfm_segment_summary",
    "cohort_retention",
    "revenue_concentration",
    "revenue_concentration_summary",
)


def register_views(a: CustomerAnalytics) -> list[str]:
    """Expose the raw log and eleven derived relations as temporary views."""
    relations = {
        "transactions_raw": a.raw,
        "non_product_codes": cleaning.non_product_codes(a.spark, a.cleaning_rules.non_product_codes),
        "transactions_flagged": a.flagged,
        "removed_rows_summary": a.removed_rows_summary,
        "transactions_clean": a.clean,
        "customer_base": a.customer_base,
        "rfm_scores": a.rfm_scores,
        "rfm_segments": a.rfm_segments,
        "rfm_segment_summary": a.rfm_segment_summary,
        "cohort_retention": a.cohort_retention,
        "revenue_concentration": a.revenue_concentration,
        "revenue_concentration_summary": a.revenue_concentration_summary,
    }
    for name in VIEW_NAMES:
        relations[name].createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each named view, in one SQL statement."""
    sql = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS view_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {n}" for n in names
    )
    return spark.sql(sql)


def deliver(report: dict[str, DataFrame], root: str) -> str:
    """Store every table of a report as Parquet in a new version folder under ``root``; returns the folder."""
    version = f"{root.rstrip('/')}/{writers.storage.run_id()}"
    for name, table in report.items():
        table.write.mode("errorifexists").parquet(f"{version}/{name}")
    return version


def data_quality_report(a: CustomerAnalytics) -> dict[str, DataFrame]:
    return {
        "clean_checks": a.clean_checks,
        "removed_rows_summary": a.removed_rows_summary,
        "kept_removed_totals": a.kept_removed_totals,
    }


def customer_base_report(a: CustomerAnalytics) -> dict[str, DataFrame]:
    return {
        "customer_headline": profile.customer_headline(a.customer_base),
        "describe_customers": profile.describe_customers(a.customer_base),
        "rfm_total_distribution": profile.rfm_total_distribution(a.rfm_scores),
        "lowest_rfm": rfm.lowest_rfm(a.rfm_scores, 3),
        "pareto_curve": a.pareto_curve,
        "mature_cohort_matrix": cohorts.mature_cohort_matrix(a.mature_cohorts),
        "month_one_retention": cohorts.month_one_retention(a.mature_cohorts),
    }


def clv_targeting_report(a: CustomerAnalytics, targets_path: str) -> dict[str, DataFrame]:
    """Targets, risk by segment, target summary and KPIs; writes the targeting list."""
    write_targeting_list(a.targeting_list, targets_path)
    return {
        "targeting_list": a.targeting_list,
        "risk_by_segment": a.risk_by_segment,
        "clv_summary": a.clv_summary,
        "kpi_summary": a.kpi_summary,
    }

