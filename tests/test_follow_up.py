"""Test clawbacks, revenue recognition, invoice repair and evidence on hand-calculated cases."""

from datetime import date
from decimal import Decimal

from tests.support.books import (
    monthly_invoices,
    contract,
    billing_adjustment,
    invoice,
    payout,
    won_deal,
)
from tests.support.compare import to_multiset, collect_sorted
from tieout import TableStore, all_findings, read_tables, stage_tables
from tieout.catalog import LEAK_TYPE_NAMES
from tieout.jobs.evidence import store_evidence
from tieout.jobs.repair import REPAIRED
from tieout.plans.billing import revenue_recognition
from tieout.plans.commissions import commission_clawbacks
from tieout.plans.invoices import orphan_invoice_repair
from tieout.sources.schemas import DETECTION_TABLES


def test_clawback_is_proportional_to_unexplained_shortfall_in_completed_first_year(
    spark, book
):
    data_dir = book(
        opportunities=[
            won_deal(amount=12_000),
            won_deal("D2", close_date="2025-07-01"),
        ],
        contracts=[
            contract(start_date="2025-06-30"),
            contract("C2", start_date="2026-06-30"),
        ],
        invoices=[
            *monthly_invoices("2025-05", "2026-01"),
            invoice("copy", "2026-01-01"),
        ],
        billing_adjustments=[
            billing_adjustment(500),
            billing_adjustment(500),
            billing_adjustment(3000, "C2"),
        ],
        commissions=[
            payout("1200.02"),
            payout("1200.02"),
            payout(900, "P2", opportunity_id="D2"),
        ],
    )
    columns = "commission_id", "first_year_billed", "approved_reduction", "clawback"
    expected = ("P1", 8000, 1000, Decimal("300.01"))
    assert collect_sorted(commission_clawbacks(spark, data_dir), *columns) == [expected]


def test_revenue_is_recognized_daily_and_balances_carry_forward(spark, book):
    short_contract = contract(
        start_date="2026-01-31", end_date="2026-03-02", term_months=1, acv=1200
    )
    data_dir = book(
        contracts=[short_contract],
        invoices=[
            invoice("I1", "2025-12-01", amount=60),
            invoice("I2", "2026-04-01", amount=40),
        ],
    )
    columns = "month_end", "revenue", "deferred_revenue", "unbilled_revenue"
    assert collect_sorted(revenue_recognition(spark, data_dir), *columns) == [
        (date(2026, 1, 31), Decimal("3.33"), Decimal("56.67"), 0),
        (date(2026, 2, 28), Decimal("93.34"), 0, Decimal("36.67")),
        (date(2026, 3, 31), Decimal("3.33"), 0, 40),
        (date(2026, 4, 30), 0, 0, 0),
    ]


def test_orphan_invoices_are_relinked_only_on_unique_contract_match(
    spark, book, tmp_path
):
    account_by_contract = {"C1": "A1", "C2": "A2", "C3": "A3", "C4": "A3"}
    history = [
        row
        for contract_id in account_by_contract
        for row in monthly_invoices("2025-10", "2026-04", contract_id)
    ]
    mistyped = invoice("mistyped", contract_id=" c1 ")
    orphans = [
        invoice("unlinked", contract_id=None, account_id="A2", amount=999),
        invoice("either", contract_id="", account_id="A3"),
        invoice("too far", contract_id="C9", account_id="A2", amount="1001.01"),
    ]
    contracts = [
        contract(contract_id, account_id=account_id)
        for contract_id, account_id in account_by_contract.items()
    ]
    data_dir = book(
        contracts=contracts, invoices=[*history[1:], mistyped, mistyped, *orphans]
    )
    repairs_df = orphan_invoice_repair(spark, data_dir, tmp_path)
    assert collect_sorted(
        repairs_df, "invoice_id", "outcome", "proposed_contract_id", "finding_cleared"
    ) == [
        ("either", "ambiguous", None, False),
        ("mistyped", "by_id", "C1", False),
        ("too far", "unmatched", None, False),
        ("unlinked", "by_schedule", "C2", True),
    ]
    original_df = read_tables(spark, data_dir, ["invoices"])["invoices"]
    changed_df = TableStore(spark, tmp_path).read(REPAIRED).exceptAll(original_df)
    assert collect_sorted(changed_df, "contract_id") == ["C1", "C1", "C2"]


def test_findings_are_reproducible_from_case_evidence(spark, small_dir, tmp_path):
    raw_tables = read_tables(spark, small_dir, DETECTION_TABLES)
    findings = to_multiset(all_findings(stage_tables(raw_tables)))
    evidence = store_evidence(raw_tables, TableStore(spark, tmp_path))
    assert all(
        df.columns[2:] == raw_tables[table].columns for table, df in evidence.items()
    )
    for leak_type in LEAK_TYPE_NAMES:
        finding = max(row for row in findings if row[0] == leak_type)
        case_filter = f"leak_type = '{leak_type}' AND entity_id = '{finding[2]}'"
        case_tables = {table: df.filter(case_filter) for table, df in evidence.items()}
        reproduced_df = all_findings(
            stage_tables({**case_tables, "leads": raw_tables["leads"].limit(0)})
        )
        assert to_multiset(reproduced_df)[finding] == findings[finding]
