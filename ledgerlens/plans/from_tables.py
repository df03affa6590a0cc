"""Every analytics relation as a function of (spark, folder of Parquet tables).

Each function reads only the tables it needs (``invoice_lines``,
``invoice_feed``, ``customer_profiles``, ``cohort_cells``) from
``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    cleaning,
    clustering,
    clv,
    cohorts,
    customers,
    feed,
    migration,
    profile,
    profiles,
    rfm,
)
from ledgerlens.plans import jobs
from ledgerlens.plans.analytics import CustomerAnalytics
from ledgerlens.sources import storage
from ledgerlens.sources.readers import load_transactions, parse_text_log, read_invoice_lines, read_table


def analytics(spark: SparkSession, tables_dir: str) -> CustomerAnalytics:
    return CustomerAnalytics(read_invoice_lines(spark, tables_dir))


def read_parquet_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def normalize_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_raw(read_invoice_lines(spark, tables_dir))


def flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).flagged


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).clean


def removed_rows_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).removed_rows_summary


def kept_removed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).kept_removed_totals


def clean_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).clean_checks


def clean_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).clean_kpis


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).snapshot_from_log


def customer_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).customer_base


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).rfm_scores


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).rfm_segments


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).rfm_segment_summary


def lowest_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.lowest_rfm(analytics(spark, tables_dir).rfm_scores, 3)


def top_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.top_segment(analytics(spark, tables_dir).rfm_segment_summary)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).revenue_concentration


def revenue_concentration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).revenue_concentration_summary


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).pareto_curve


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).monthly_activity


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).customer_cohorts


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).cohort_activity


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).cohort_retention


def mature_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).mature_cohorts


def month_one_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.month_one_retention(analytics(spark, tables_dir).mature_cohorts)


def mature_cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.mature_cohort_matrix(analytics(spark, tables_dir).mature_cohorts)


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(analytics(spark, tables_dir).cohort_retention, max_age=24)


def cohort_retention_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.cohort_retention_weighted(analytics(spark, tables_dir).cohort_retention)


def survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).survival_curve


def retention_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).retention_multipliers


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).customer_segments


def customer_value_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).customer_value_features


def customer_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).customer_clv


def revenue_at_stake_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.revenue_at_stake_flags(analytics(spark, tables_dir).customer_clv)


def rank_by_stake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.rank_by_stake(analytics(spark, tables_dir).customer_clv)


def targeting_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).targeting_list


def clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).clv_summary


def risk_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).risk_by_segment


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of customers between RFM segments, month by month over the whole log."""
    return migration.segment_migration(analytics(spark, tables_dir).invoice_months)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics(spark, tables_dir).kpi_summary




def describe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_customers(analytics(spark, tables_dir).customer_base)


def rfm_total_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rfm_total_distribution(analytics(spark, tables_dir).rfm_scores)


def customer_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.customer_headline(analytics(spark, tables_dir).customer_base)


def approx_customer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quantiles(analytics(spark, tables_dir).customer_base)


def _invoice_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/invoice_lines.parquet"


def make_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = storage.job_dir(spark, "make_data_job", tables_dir)
    source = read_invoice_lines(spark, tables_dir)
    return jobs.make_data_job(spark, source, f"{base}/raw.parquet", f"{base}/clean.parquet")


def raw_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = storage.job_dir(spark, "raw_log_ingest", tables_dir)
    return jobs.raw_log_ingest(spark, [(None, read_invoice_lines(spark, tables_dir))], f"{base}/raw.parquet")


def load_transactions_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_transactions(
        spark, _invoice_path(tables_dir), fallback=f"{tables_dir.rstrip('/')}/invoice_lines_sample.csv"
    )


def sql_views_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.view_row_counts(spark, jobs.register_views(analytics(spark, tables_dir)))


def targeting_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.job_dir(spark, "targeting_list", tables_dir)
    jobs.write_targeting_list(analytics(spark, tables_dir).targeting_list, root)
    return jobs.read_targeting_list(spark, root)


def dashboard_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.job_dir(spark, "dashboard_exports", tables_dir)
    return jobs.write_dashboard_exports(analytics(spark, tables_dir), root)


def _delivered(spark: SparkSession, tables_dir: str, job: str, report: dict[str, DataFrame]) -> dict[str, DataFrame]:
    jobs.deliver(report, storage.job_dir(spark, job, tables_dir))
    return report


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the removal audit, totals and checks; returns the checks."""
    report = jobs.data_quality_report(analytics(spark, tables_dir))
    return _delivered(spark, tables_dir, "data_quality_report", report)["clean_checks"]


def customer_base_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the seven tables about the customer base; returns the headline."""
    report = jobs.customer_base_report(analytics(spark, tables_dir))
    return _delivered(spark, tables_dir, "customer_base_report", report)["customer_headline"]


def clv_targeting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the targets with their summaries, and the list as CSV; returns the targets."""
    path = storage.job_dir(spark, "targeting_list", tables_dir)
    report = jobs.clv_targeting_report(analytics(spark, tables_dir), path)
    return _delivered(spark, tables_dir, "clv_targeting_report", report)["targeting_list"]


def clv_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value projection of a year ago against what customers have spent since."""
    raw = read_invoice_lines(spark, tables_dir)
    clean = CustomerAnalytics(raw).clean
    cutoff = clean.agg(F.expr("max(invoice_date) - interval 12 months")).scalar()
    projected = CustomerAnalytics(raw.where(F.col("invoice_date") <= cutoff)).customer_clv
    return clv.backtest(projected, clean.where(F.col("invoice_date") > cutoff))


def read_csv_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_text_log(read_table(spark, tables_dir, "invoice_feed"))


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.combine_sources(
        [(None, read_invoice_lines(spark, tables_dir)), ("Feed", read_csv_log(spark, tables_dir))]
    )


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_feed")


def feed_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_typed_read(_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quarantine(_feed(spark, tables_dir))


def feed_invoice_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.merge_deliveries(read_invoice_lines(spark, tables_dir), _feed(spark, tables_dir))


def feed_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.delivery_audit(_feed(spark, tables_dir), read_invoice_lines(spark, tables_dir))


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = feed_invoice_upsert(spark, tables_dir).drop("batch_no")
    refreshed = CustomerAnalytics(merged)
    jobs.write_targeting_list(refreshed.targeting_list, storage.job_dir(spark, "monthly_refresh", tables_dir))
    return refreshed.targeting_list


def feed_customer_base_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = feed_invoice_upsert(spark, tables_dir).drop("batch_no")
    totals = customers.customer_totals(cleaning.clean_log(merged))
    return customers.with_recency(totals).drop("days_since_last_order")


def reactivated_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analytics(spark, tables_dir)
    return feed.reactivated_targets(a.targeting_list, a.snapshot, feed.feed_clean_rows(_feed(spark, tables_dir)))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_cells")


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_profiles")


def profile_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.survival_curve(_cells(spark, tables_dir))


def profile_retention_multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clv.retention_multipliers(profile_survival_curve(spark, tables_dir))


def _projected_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.project_profiles(_profiles(spark, tables_dir), profile_retention_multipliers(spark, tables_dir))


def profile_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_clv(_projected_profiles(spark, tables_dir))


def profile_clv_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.missing_columns(_profiles(spark, tables_dir))


def profile_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_targets(_projected_profiles(spark, tables_dir))


def profile_risk_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_risk_by_segment(profile_targets(spark, tables_dir))


ESTIMATE_ANCHORS = 4_000


def standardized_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.standardized_rfm(analytics(spark, tables_dir).rfm_scores)


def _segment_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = analytics(spark, tables_dir)
    return clustering.standardized_rfm(a.rfm_scores).join(a.rfm_segments.select("customer_id", "segment"), "customer_id")


def silhouette_of_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.silhouette(_segment_points(spark, tables_dir), ["segment"]).select(
        "n_customers", "n_labels", "silhouette"
    )


def silhouette_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.silhouette(_segment_points(spark, tables_dir), ["segment"], ESTIMATE_ANCHORS).select(
        "n_customers", "n_labels", "silhouette"
    )


def _segmentation(spark: SparkSession, tables_dir: str):
    a = analytics(spark, tables_dir)
    scaled = a._keep(clustering.standardized_rfm(a.rfm_scores))
    diagnostics, centroids = clustering.kmeans_diagnostics(scaled)
    chosen = diagnostics.orderBy(F.desc_nulls_last("silhouette"), "k").first()["k"]
    assigned = clustering.assign_clusters(a.rfm_segments, scaled, centroids[chosen])
    return diagnostics, assigned


def kmeans_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segmentation(spark, tables_dir)[0]


def best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.best_k(_segmentation(spark, tables_dir)[0])


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segmentation(spark, tables_dir)[1]


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_profile(_segmentation(spark, tables_dir)[1])


def segment_cluster_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.segment_cluster_crosstab(_segmentation(spark, tables_dir)[1])


def segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profile of the best k, with k and its silhouette on every row."""
    diagnostics, assigned = _segmentation(spark, tables_dir)
    chosen = clustering.best_k(diagnostics)
    return clustering.cluster_profile(assigned).select(
        chosen.select("k").scalar().alias("k"),
        chosen.select("silhouette").scalar().alias("silhouette"),
        "kmeans_cluster",
        "customers",
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        "revenue",
    )
