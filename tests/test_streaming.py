"""Tests for raising, updating and retracting alerts. The job restarts for each input batch."""

import itertools
from datetime import date
from functools import partial

import pytest

from tests.support.books import (
    TEN_PERCENT_REP,
    contract,
    invoice,
    open_deal,
    payout,
    stage_history_row,
    commission_adjustment,
    won_deal,
    write_rows,
)
from tests.support.compare import collect_sorted
from tieout import AuditConfig
from tieout.plans.sql import statement
from tieout.sources.folders import read_staged
from tieout.streaming import monitors
from tieout.streaming.ingest import InvoiceIngest


class StreamHarness:
    """Writes input batches to an inbox directory and processes each with a new job instance."""

    def __init__(self, spark, base_dir, kind, lookup_dir=None):
        tables = read_staged(spark, lookup_dir, kind.lookups)
        self.inbox = base_dir / "inbox"
        self.job = partial(kind, spark, self.inbox, base_dir / "job", tables)
        self.numbers = itertools.count()

    def drop(self, **tables):
        for table, rows in tables.items():
            temp_path = self.inbox / table / "_draft"
            write_rows(temp_path, table, rows)
            temp_path.rename(temp_path.with_name(f"{next(self.numbers)}.parquet"))

    def deliver(self, **tables):
        self.drop(**tables)
        self.job().catch_up()
        return self.job().result()


def test_ingest_deduplicates_invoices_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, InvoiceIngest)
    old_invoice = invoice("I1", "2019-01-01")
    harness.deliver(invoices=[old_invoice, old_invoice, invoice("I2")])
    ingested_df = harness.deliver(invoices=[old_invoice, invoice("I3", "2019-01-01")])
    assert collect_sorted(ingested_df, "invoice_id") == ["I1", "I2", "I3"]


def test_duplicate_alert_updates_when_original_arrives_last(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.DuplicateInvoiceMonitor)
    columns = "original_invoice_id", "copy_count", "rebilled_count", "euro_impact"
    duplicate = invoice("I2", None, contract_id=None)
    original = invoice("I1", None, contract_id=None)
    assert collect_sorted(harness.deliver(invoices=[duplicate])) == []
    assert collect_sorted(harness.deliver(invoices=[duplicate]), *columns) == [
        ("I2", 1, 0, 1000)
    ]
    assert collect_sorted(harness.deliver(invoices=[original]), *columns) == [
        ("I1", 2, 1, 2000)
    ]


def test_churn_flag_clears_and_ignores_late_older_invoice(spark, book, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.SilentChurnMonitor, book(contracts=[contract()])
    )
    steps = {
        "2026-03-01": (91, True, 12_000),
        "2026-05-01": (30, False, 0),
        "2025-11-01": (30, False, 0),
    }
    for period, expected in steps.items():
        flags_df = harness.deliver(invoices=[invoice(period, period)])
        assert collect_sorted(flags_df, "days_silent", "is_silent", "euro_impact") == [
            expected
        ]


def test_later_audit_date_flags_contract_without_new_invoices(spark, book, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.SilentChurnMonitor, book(contracts=[contract()])
    )
    assert collect_sorted(harness.deliver(invoices=[invoice("I1")]), "is_silent") == [
        False
    ]
    august_job = harness.job(AuditConfig(as_of=date(2026, 8, 31)))
    august_job.catch_up()
    assert collect_sorted(august_job.result(), "days_silent", "is_silent") == [
        (122, True)
    ]
    harness.drop(invoices=[invoice("I2", "2026-08-01")])
    august_job.catch_up()
    assert collect_sorted(august_job.result(), "days_silent", "is_silent") == [
        (30, False)
    ]


def test_restart_retracts_stale_alerts_after_lookup_change(spark, book, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.SilentChurnMonitor, book(contracts=[contract()])
    )
    assert collect_sorted(
        harness.deliver(invoices=[invoice("I1", "2026-01-01")]), "euro_impact"
    ) == [12_000]
    churned_dir = book(contracts=[contract(status="Churned")])
    assert (
        StreamHarness(spark, tmp_path, monitors.SilentChurnMonitor, churned_dir)
        .deliver()
        .isEmpty()
    )


def test_commission_adjustments_apply_regardless_of_arrival_order(
    spark, book, tmp_path
):
    lookup_dir = book(**TEN_PERCENT_REP, opportunities=[won_deal()])
    harness = StreamHarness(spark, tmp_path, monitors.OverpaymentMonitor, lookup_dir)
    steps = [
        ({"commission_adjustments": [commission_adjustment(100)]}, []),
        ({"commissions": [payout(1500)]}, [400]),
        (
            {
                "commissions": [payout(1500)],
                "commission_adjustments": [commission_adjustment(100)],
            },
            [300],
        ),
        ({"commission_adjustments": [commission_adjustment(300)]}, []),
        ({"commission_adjustments": [commission_adjustment(-50)]}, [50]),
    ]
    for batch, expected in steps:
        assert collect_sorted(harness.deliver(**batch), "euro_impact") == expected


def test_stalled_deal_alert_stays_retracted_after_stage_exit(spark, book, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.StalledDealMonitor, book(opportunities=[open_deal()])
    )
    open_row = stage_history_row("H1", "2026-02-19")
    exited_row = stage_history_row("H1", "2026-02-19", "2026-05-01")
    for row, expected in [(open_row, [101]), (exited_row, []), (open_row, [])]:
        assert (
            collect_sorted(
                harness.deliver(opportunity_stage_history=[row]), "days_in_stage"
            )
            == expected
        )


def test_attribution_gap_clears_when_lead_arrives(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.AttributionGapMonitor)
    assert harness.job().result().isEmpty()
    steps = [
        ({"leads": [{"lead_id": "early"}], "opportunities": [won_deal("D1")]}, ["D1"]),
        (
            {"opportunities": [won_deal("D2", lead_id="early"), won_deal("D3")]},
            ["D1", "D3"],
        ),
        (
            {
                "leads": [{"lead_id": "L1"}],
                "opportunities": [won_deal("D4", lead_id="")],
            },
            ["D4"],
        ),
        ({"leads": [{"lead_id": ""}, {}], "opportunities": [won_deal("D5")]}, ["D4"]),
    ]
    for batch, expected in steps:
        assert collect_sorted(harness.deliver(**batch), "opportunity_id") == expected


def test_running_monitor_processes_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.DuplicateInvoiceMonitor)
    job = harness.job()
    query = job.start()
    try:
        for expected in ([], [1], [2]):
            harness.drop(invoices=[invoice("I1")])
            query.processAllAvailable()
            assert collect_sorted(job.result(), "copy_count") == expected
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
