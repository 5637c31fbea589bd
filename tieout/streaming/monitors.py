"""Streaming versions of the detectors, which raise, update and clear alerts.

All alerts are derived from sum, min and max aggregations. Results are therefore independent of
arrival order and batch boundaries, and hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when, xxhash64

from tieout.distributed.frames import hash_prefixed_keys, union_by_name
from tieout.distributed.key_filter import KeyBloomFilter
from tieout.distributed.scratch import temporary_table
from tieout.distributed.sizing import sized_tasks
from tieout.functions.dates import days_before
from tieout.functions.money import money
from tieout.operators import attribution, billing, commissions, stages
from tieout.operators.bills import BILL_KEY, last_billed
from tieout.sources.staging import Tables
from tieout.sources.store import Append, Upsert
from tieout.streaming.base import ALERT_ACTIVE_COLUMN, Monitor


class DuplicateInvoiceMonitor(Monitor):
    """Raise one alert per duplicated bill, whether it was redelivered or rebilled.

    Nearly every invoice has a unique bill key, so streaming state would cost several random reads
    and writes per row. Deliveries are instead appended to a history table, in the same commit as
    the alerts. Each batch scans that table for its own bill keys and recomputes their counts.
    """

    name = "duplicate_alerts"
    feeds = ("invoices",)
    key = BILL_KEY
    fields = (
        "original_invoice_id string, contract_id string, period_month date, amount decimal(18,2),"
        " copy_count bigint, rebilled_count bigint, euro_impact decimal(18,2)"
    )

    def track(self, feeds: Tables) -> DataFrame:
        return feeds["invoices"].select(*BILL_KEY, "invoice_id")

    def judge(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            "original_invoice_id",
            *BILL_KEY,
            "copy_count",
            "rebilled_count",
            money(col("amount") * col("copy_count")).alias("euro_impact"),
            lit(True).alias(ALERT_ACTIVE_COLUMN),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self._store
        history_table = f"{self.name}_deliveries"
        last_batch_id = store.notes(history_table).get("batch", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"The progress saved in {self.folder} does not fit its deliveries"
            )

        history_dfs = [store.read(history_table)] if history_table in store else []
        with (
            temporary_table(batch_df, self.name, self.spark) as incoming_df,
            sized_tasks(incoming_df, *history_dfs),
            ExitStack() as stack,
        ):
            alerts_df = self.judge(
                _count_duplicate_bills(incoming_df, history_dfs, stack)
            )
            changes = {
                self.name: Upsert(alerts_df, self.key, keep=ALERT_ACTIVE_COLUMN),
                history_table: Append(incoming_df),
            }
            store.commit(changes, batch=batch_id, **self._basis)


def _count_duplicate_bills(
    incoming_df: DataFrame, history_dfs: list[DataFrame], stack: ExitStack
) -> DataFrame:
    """Return counts for bills in ``incoming_df`` that are duplicated across the batch and history.

    Key hashes are counted first, so full rows are shuffled only for the few candidate duplicates.
    """
    candidate_dfs = [
        KeyBloomFilter(incoming_df, BILL_KEY, stack).candidates(df)
        for df in history_dfs
    ]
    invoices_df = union_by_name(
        [incoming_df.withColumn("is_new", lit(True)), *candidate_dfs]
    )
    invoices_df = invoices_df.withColumn("bill", xxhash64(*BILL_KEY))
    duplicate_filter = KeyBloomFilter(
        invoices_df.groupBy("bill").count().filter("count > 1"), ["bill"], stack
    )
    return (
        duplicate_filter.candidates(invoices_df)
        .groupBy(*BILL_KEY, "invoice_id")
        .agg(count("*").alias("deliveries"), bool_or("is_new").alias("is_new"))
        .groupBy(*hash_prefixed_keys(*BILL_KEY))
        .agg(
            F.min("invoice_id").alias("original_invoice_id"),
            (F.sum("deliveries") - 1).alias("copy_count"),
            (count("invoice_id") - 1).alias("rebilled_count"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new AND copy_count > 0")
    )


class SilentChurnMonitor(Monitor):
    """Track the last billed month of each active contract and flag silent churn."""

    name = "churn_flags"
    feeds = ("invoices",)
    lookups = ("contracts",)
    key = ("contract_id",)
    fields = (
        "contract_id string, account_id string, last_invoice_month date, days_silent int,"
        " is_silent boolean, euro_impact decimal(18,2)"
    )

    def track(self, feeds: Tables) -> DataFrame:
        return last_billed(
            feeds["invoices"].dropna(subset=["contract_id", "period_month"])
        )

    def judge(self, updates_df: DataFrame) -> DataFrame:
        as_of = self.config.as_of
        is_silent = billing.is_silent(self.config)
        active_contracts_df = self.tables["contracts"].filter(billing.is_live(as_of))
        return updates_df.join(active_contracts_df, "contract_id").select(
            "contract_id",
            "account_id",
            "last_invoice_month",
            days_before(as_of, "last_invoice_month").alias("days_silent"),
            is_silent.alias("is_silent"),
            money(when(is_silent, col("acv")).otherwise(0)).alias("euro_impact"),
            lit(True).alias(ALERT_ACTIVE_COLUMN),
        )


class OverpaymentMonitor(Monitor):
    """Raise one alert per overpaid commission; update or clear it as approved adjustments arrive."""

    name = "overpayment_alerts"
    feeds = ("commissions", "commission_adjustments")
    lookups = ("opportunities", "reps", "commission_plans")
    key = ("commission_id",)
    fields = (
        "commission_id string, opportunity_id string, rep_id string, commission_paid decimal(18,2),"
        " approved_adjustment decimal(18,2), euro_impact decimal(18,2)"
    )

    def track(self, feeds: Tables) -> DataFrame:
        # Redelivered payouts are identical, so max() returns each column's only distinct value.
        payout_columns = ("opportunity_id", "rep_id", "commission_amount")
        return (
            union_by_name([feeds["commissions"], feeds["commission_adjustments"]])
            .groupBy("commission_id")
            .agg(
                *(F.max(column).alias(column) for column in payout_columns),
                F.sum("adjustment_amount").alias("approved_adjustment"),
            )
        )

    def judge(self, updates_df: DataFrame) -> DataFrame:
        rates_df = commissions.rep_rates(
            self.tables["reps"], self.tables["commission_plans"]
        )
        return commissions.compute_payout_variance(
            updates_df, self.tables["opportunities"], rates_df
        ).select(
            "commission_id",
            "opportunity_id",
            "rep_id",
            "commission_paid",
            "approved_adjustment",
            col("unexplained_variance").alias("euro_impact"),
            commissions.is_overpaid(self.config.tolerance).alias(ALERT_ACTIVE_COLUMN),
        )


class StalledDealMonitor(Monitor):
    """Raise one alert per open deal stalled in its latest stage; clear it when the stage changes."""

    name = "stall_alerts"
    feeds = ("opportunity_stage_history",)
    lookups = ("opportunities",)
    key = ("opportunity_id",)
    fields = (
        "opportunity_id string, rep_id string, stage string, entered_at date, days_in_stage int,"
        " euro_impact decimal(18,2)"
    )

    def track(self, feeds: Tables) -> DataFrame:
        return (
            feeds["opportunity_stage_history"]
            .dropna(subset="entered_at")
            .groupBy("opportunity_id")
            .agg(
                F.max(struct(*stages.STAY_ORDER, "exited_at", "stage")).alias("latest")
            )
            .select("opportunity_id", "latest.*")
        )

    def judge(self, updates_df: DataFrame) -> DataFrame:
        days_in_stage = days_before(self.config.as_of, "entered_at")
        in_working_stage = col("exited_at").isNull() & stages.is_working_stage()
        open_deals_df = stages.open_deals(self.tables["opportunities"])
        return updates_df.join(open_deals_df, "opportunity_id").select(
            "opportunity_id",
            "rep_id",
            "stage",
            "entered_at",
            days_in_stage.alias("days_in_stage"),
            col("amount").alias("euro_impact"),
            (in_working_stage & (days_in_stage > self.config.stall_days)).alias(
                ALERT_ACTIVE_COLUMN
            ),
        )


class AttributionGapMonitor(Monitor):
    """Raise one alert per won deal with no matching lead; clear it if the lead arrives late."""

    name = "attribution_alerts"
    feeds = ("opportunities", "leads")
    key = ("opportunity_id",)
    fields = (
        "opportunity_id string, account_id string, rep_id string, lead_id string,"
        " euro_impact decimal(18,2), reason_code string"
    )

    def track(self, feeds: Tables) -> DataFrame:
        # State holds two flags per lead ID. Deals bypass the aggregation and are stored in the alert
        # table until matched, so state per lead is constant however many deals reference it.
        won_deals_df = feeds["opportunities"].filter("is_won")
        lead_id_dfs = [
            feeds["leads"].select("lead_id"),
            won_deals_df.select("lead_id", "is_won"),
        ]
        matched_leads_df = (
            union_by_name(lead_id_dfs)
            .dropna(subset="lead_id")
            .groupBy("lead_id")
            .agg((bool_or(col("is_won").isNull()) & bool_or("is_won")).alias("matched"))
            .filter("matched")
        )
        return union_by_name([won_deals_df, matched_leads_df])

    def judge(self, updates_df: DataFrame) -> DataFrame:
        matched_leads_df = updates_df.filter("matched").select("lead_id")
        raised_df = attribution.attribution_gaps(updates_df, matched_leads_df)
        cleared_df = self.result().join(matched_leads_df, "lead_id", "semi")
        return union_by_name(
            [
                raised_df.withColumn(ALERT_ACTIVE_COLUMN, lit(True)),
                cleared_df.withColumn(ALERT_ACTIVE_COLUMN, lit(False)),
            ]
        )


MONITORS = (
    DuplicateInvoiceMonitor,
    SilentChurnMonitor,
    OverpaymentMonitor,
    StalledDealMonitor,
    AttributionGapMonitor,
)
