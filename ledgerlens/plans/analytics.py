"""The analytics graph over one raw invoice log.

``CustomerAnalytics`` wires the operators in dependency order:

    raw -> flagged -> removed_rows_summary, clean
    clean -> invoice_months (one scan) -> customer_base, monthly activity, checks
    customer_base -> rfm_scores -> rfm_segments -> summaries
    customer_base -> revenue_concentration -> summary, Pareto curve
    clean + customer_base -> cohort_retention -> survival -> multipliers
    segments + customer_base + multipliers -> customer_clv -> targets, KPIs

Each relation is built once per object.  Customer-level tables that are
read several times (the customer base, scores, value table) are persisted;
line-level tables never are, so the log is scanned by each job that needs
it and Spark prunes it to the columns that job reads.

With ``reliable=True`` those customer-level tables are instead written to
the session's shared checkpoint folder (``spark.checkpoint.dir``) and read
back, which cuts their lineage: losing an executor then costs a re-read of
the checkpoint, not a re-aggregation of the whole log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules as R
from ledgerlens.operators import cleaning, clv, cohorts, concentration, customers, rfm


class CustomerAnalytics:
    """Lazily built, cached relations of the customer analytics over ``raw``."""

    def __init__(
        self,
        raw: DataFrame,
        cleaning_rules: R.CleaningRules = R.CleaningRules(),
        value_rules: R.ValueRules = R.ValueRules(),
        storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
        reliable: bool = False,
    ):
        self.raw = raw
        self.reliable = reliable
        self.cleaning_rules = cleaning_rules
        self.value_rules = value_rules
        self.storage = storage
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.reliable:
            from ledgerlens.sources.storage import shared_dir

            shared_dir(self.raw.sparkSession)
            return df.checkpoint(eager=True)
        df = df.persist(self.storage)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop the cached customer-level tables."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @property
    def spark(self):
        return self.raw.sparkSession

    # cleaning
    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.flag_transactions(self.raw, self.cleaning_rules)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.transactions_clean(self.flagged)

    @cached_property
    def removed_rows_summary(self) -> DataFrame:
        return cleaning.removed_rows_summary(self.flagged)

    @cached_property
    def kept_removed_totals(self) -> DataFrame:
        return cleaning.kept_removed_totals(self.removed_rows_summary)

    @cached_property
    def invoice_months(self) -> DataFrame:
        """Per (customer, invoice, month) aggregates of the clean log, persisted.

        The only scan of the clean log in the graph: customer totals, monthly
        activity, checks and KPIs all derive from it.
        """
        return self._keep(customers.invoice_months(self.clean))

    @cached_property
    def clean_checks(self) -> DataFrame:
        return cleaning.clean_checks_from_invoice_months(self.invoice_months)

    @cached_property
    def clean_kpis(self) -> DataFrame:
        return cleaning.clean_kpis_from_invoice_months(self.invoice_months)

    @cached_property
    def snapshot(self) -> DataFrame:
        """One row: the latest last order of the customer base (= latest clean invoice)."""
        return self.customer_base.agg(F.max("last_order_date").alias("snapshot"))

    @cached_property
    def snapshot_from_log(self) -> DataFrame:
        """The latest clean invoice time, from the per-invoice aggregate (no extra scan)."""
        return self.invoice_months.agg(F.max("last_ts").alias("snapshot"))

    # customers and RFM
    @cached_property
    def customer_totals(self) -> DataFrame:
        """Per-customer aggregates of the clean log, persisted: the snapshot and the base both read them."""
        return self._keep(customers.totals_from_invoice_months(self.invoice_months))

    @cached_property
    def customer_base(self) -> DataFrame:
        return self._keep(customers.with_recency(self.customer_totals))

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return self._keep(rfm.rfm_scores(self.customer_base))

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.rfm_segments(self.rfm_scores)

    @cached_property
    def rfm_segment_summary(self) -> DataFrame:
        return rfm.rfm_segment_summary(self.rfm_segments)

    # concentration
    @cached_property
    def revenue_concentration(self) -> DataFrame:
        return self._keep(concentration.revenue_concentration(self.customer_base))

    @cached_property
    def revenue_concentration_summary(self) -> DataFrame:
        return concentration.revenue_concentration_summary(self.revenue_concentration)

    @cached_property
    def pareto_curve(self) -> DataFrame:
        return concentration.pareto_curve(self.revenue_concentration)

    # cohorts
    @cached_property
    def monthly_activity(self) -> DataFrame:
        return cohorts.monthly_activity_from_invoice_months(self.invoice_months)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return cohorts.customer_cohorts(self.customer_base)

    @cached_property
    def cohort_activity(self) -> DataFrame:
        return cohorts.cohort_activity(self.customer_cohorts, self.monthly_activity)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return self._keep(cohorts.cohort_retention_of_activity(self.cohort_activity))

    @cached_property
    def mature_cohorts(self) -> DataFrame:
        return cohorts.mature_cohorts(self.cohort_retention)

    # value projection
    @cached_property
    def survival_curve(self) -> DataFrame:
        return clv.survival_curve(self.cohort_retention)

    @cached_property
    def retention_multipliers(self) -> DataFrame:
        return clv.retention_multipliers(self.survival_curve, self.value_rules.horizon_months)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return clv.customer_segments(self.rfm_segments, self.customer_base)

    @cached_property
    def customer_value_features(self) -> DataFrame:
        return clv.customer_value_features(self.customer_segments, self.snapshot)

    @cached_property
    def customer_clv(self) -> DataFrame:
        return self._keep(
            clv.project_value(self.customer_segments, self.retention_multipliers, self.snapshot, self.value_rules)
        )

    @cached_property
    def targeting_list(self) -> DataFrame:
        return clv.targeting_list(self.customer_clv)

    @cached_property
    def clv_summary(self) -> DataFrame:
        return clv.clv_summary(self.customer_clv)

    @cached_property
    def risk_by_segment(self) -> DataFrame:
        return clv.risk_by_segment(self.customer_clv)

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return clv.kpi_summary(self.clv_summary, self.clean_kpis, self.revenue_concentration_summary)
