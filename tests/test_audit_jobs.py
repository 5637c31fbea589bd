"""Tests for audit builds, restarts, check results and exports."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.books import (
    TEN_PERCENT_REP,
    monthly_invoices,
    contract,
    invoice,
    payout,
    stage_history_row,
    won_deal,
    write_rows,
)
from tests.support.compare import to_multiset, collect_sorted
from tieout import (
    TableStore,
    read_tables,
    stage_tables,
)
from tieout.jobs.quarantine import quarantine_invoices
from tieout.plans import audits, reports
from tieout.plans.sql import statement


@pytest.fixture
def sound_tables(spark, book):
    """Return tables with no data quality issues and one labelled leak: a missing May invoice."""
    data_dir = book(
        **TEN_PERCENT_REP,
        accounts=[{"account_id": "A1", "segment": "SMB"}],
        leads=[{"lead_id": "L1", "status": "Converted"}],
        opportunities=[won_deal()],
        opportunity_stage_history=[
            stage_history_row("H1", "2025-10-01", stage="Closed Won")
        ],
        contracts=[contract()],
        invoices=monthly_invoices("2025-10", "2026-04"),
        commissions=[payout(1000)],
        leak_labels=[
            {"leak_id": "K1", "leak_type": "under_billing", "entity_id": "C1"}
        ],
    )
    return read_tables(spark, data_dir)


@pytest.fixture
def messy_tables(spark, messy_dir):
    return stage_tables(read_tables(spark, messy_dir))


def test_csv_treats_empty_contract_id_as_null(spark, book):
    data_dir = book(
        invoices=[invoice("I1", contract_id=""), invoice("I2", contract_id=None)]
    )
    assert sum(collect_sorted(reports.leak_summary(spark, data_dir), "leak_count")) == 0
    assert sum(collect_sorted(audits.audit_build(spark, data_dir), "leak_count")) == 1
    assert (
        sum(collect_sorted(audits.count_reconciliation(spark, data_dir), "detected"))
        == 1
    )


def test_changed_input_files_trigger_full_rebuild(spark, book, tmp_path):
    def get_duplicate_counts(data_dir: str) -> list[int]:
        metrics_df = audits.audit_build_restart(spark, data_dir, tmp_path)
        return collect_sorted(
            metrics_df.filter("mart = 'duplicate_invoices'"), "row_count"
        )

    assert get_duplicate_counts(book(invoices=[invoice("I1")] * 2)) == [1]
    other_dir = book(invoices=[invoice("I1")] * 3)
    assert get_duplicate_counts(other_dir) == [2]
    write_rows(Path(other_dir, "invoices.parquet"), "invoices", [invoice("I1")] * 4)
    assert get_duplicate_counts(other_dir) == [3]


def test_every_invoice_row_is_accepted_or_quarantined_once(
    spark, messy_tables, tmp_path
):
    invoices = messy_tables["invoices"]
    store = TableStore(spark, tmp_path)
    for _ in range(2):
        result = quarantine_invoices(invoices, messy_tables["contracts"], store)
    assert to_multiset(result.accepted) + to_multiset(
        result.quarantined.drop("reason")
    ) == to_multiset(invoices)
