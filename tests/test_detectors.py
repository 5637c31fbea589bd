"""Test the leak detectors against hand-calculated results. The audit date is 31 May 2026."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.books import (
    TEN_PERCENT_REP,
    monthly_invoices,
    contract,
    billing_adjustment,
    invoice,
    open_deal,
    payout,
    stage_history_row,
    commission_adjustment,
    won_deal,
)
from tests.support.compare import collect_sorted
from tieout import AuditConfig, all_findings, read_tables, stage_tables
from tieout.plans import audits, billing, commissions, customers, deals, reports

INVOICES_THROUGH_APRIL = monthly_invoices("2025-10", "2026-04")


def findings(spark, data_dir, **config_overrides):
    findings_df = all_findings(
        stage_tables(read_tables(spark, data_dir)), AuditConfig(**config_overrides)
    )
    rows = collect_sorted(findings_df, "leak_type", "entity_id", "euro_impact")
    return [
        (leak_type, entity_id, str(impact)) for leak_type, entity_id, impact in rows
    ]


BILLING_CASES = {
    "billed in full": ([*INVOICES_THROUGH_APRIL, invoice("I1")], [], []),
    "one month missing": (
        INVOICES_THROUGH_APRIL,
        [],
        [("under_billing", "C1", "1000.00")],
    ),
    "silent since March": (
        monthly_invoices("2025-10", "2026-03"),
        [],
        [("silent_churn", "C1", "12000.00")],
    ),
    "never billed": ([], [], []),
    "reduction fully credited": (
        [*INVOICES_THROUGH_APRIL, invoice("I1", amount=800)],
        [150, 50],
        [],
    ),
    "reduction partly credited": (
        [*INVOICES_THROUGH_APRIL, invoice("I1", amount=800)],
        [150],
        [("under_billing", "C1", "50.00")],
    ),
    "short by the tolerance": (
        [*INVOICES_THROUGH_APRIL, invoice("I1", amount=999)],
        [],
        [],
    ),
    "short by a cent more": (
        [*INVOICES_THROUGH_APRIL, invoice("I1", amount="998.99")],
        [],
        [("under_billing", "C1", "1.01")],
    ),
    "billed three times, with ids in text order": (
        [*INVOICES_THROUGH_APRIL, invoice("I9"), invoice("I10"), invoice("I11")],
        [],
        [
            ("duplicate_revenue", "I11", "1000.00"),
            ("duplicate_revenue", "I9", "1000.00"),
        ],
    ),
    "a copy does not fill a missing month": (
        [*INVOICES_THROUGH_APRIL, invoice("I1", "2026-04-01")],
        [],
        [("duplicate_revenue", "I1", "1000.00"), ("under_billing", "C1", "1000.00")],
    ),
    "a cent apart is no copy": (
        [*INVOICES_THROUGH_APRIL, invoice("I1"), invoice("I2", amount="1000.01")],
        [],
        [],
    ),
}


@pytest.mark.parametrize("case", BILLING_CASES)
def test_billing_findings(spark, book, case):
    invoices, credits, expected = BILLING_CASES[case]
    data_dir = book(
        contracts=[contract()],
        invoices=invoices,
        billing_adjustments=[billing_adjustment(amount) for amount in credits],
    )
    assert findings(spark, data_dir) == expected


def test_never_billed_contracts_are_reported_when_enabled(spark, book):
    data_dir = book(contracts=[contract()])
    assert findings(spark, data_dir, include_never_billed=True) == [
        ("under_billing", "C1", "8000.00")
    ]


def test_billing_leak_classification_depends_on_config(spark, book):
    data_dir = book(
        contracts=[contract()], invoices=monthly_invoices("2025-10", "2026-03")
    )
    assert findings(spark, data_dir, churn_days=91) == [
        ("under_billing", "C1", "2000.00")
    ]
    assert findings(spark, data_dir, as_of=date(2026, 3, 31)) == []


def test_billing_schedule_includes_boundary_months_and_excludes_future_contracts(
    spark, book
):
    ended_contract = contract(
        "C1", start_date="2025-01-15", end_date="2026-01-15", status="Churned"
    )
    data_dir = book(contracts=[ended_contract, contract("C2", start_date="2026-08-01")])
    position_df = billing.billing_position(spark, data_dir)
    assert collect_sorted(position_df, "contract_id", "months_expected") == [
        ("C1", 13),
        ("C2", -2),
    ]
    assert (
        collect_sorted(billing.billing_schedule(spark, data_dir), "contract_id")
        == ["C1"] * 13
    )


def test_only_unapproved_commission_above_tolerance_is_flagged(spark, book):
    data_dir = book(
        **TEN_PERCENT_REP,
        opportunities=[won_deal()],
        commissions=[
            payout("1001.00", "at tolerance"),
            payout("1001.01", "a cent above"),
            payout(1500, "approved"),
            payout(1500, "partly approved"),
            payout(700, "underpaid"),
            payout(9000, "unknown rep", rep_id="R2"),
        ],
        commission_adjustments=[
            commission_adjustment(300, "approved"),
            commission_adjustment(200, "approved"),
            commission_adjustment(300, "partly approved", approved_date="2026-06-15"),
        ],
    )
    overpayments_df = commissions.commission_overpayments(spark, data_dir)
    assert collect_sorted(overpayments_df, "commission_id", "euro_impact") == [
        ("a cent above", Decimal("1.01")),
        ("partly approved", 200),
    ]
    variance_df = commissions.commission_variance(spark, data_dir)
    assert collect_sorted(variance_df, "raw_variance") == [
        -300,
        1,
        Decimal("1.01"),
        500,
        500,
    ]


def test_missing_and_dangling_leads_have_distinct_reason_codes(spark, book):
    data_dir = book(
        leads=[{"lead_id": "L1", "source": None}, {"lead_id": None}, {"lead_id": ""}],
        opportunities=[
            won_deal("attributed"),
            won_deal("blank", lead_id=""),
            won_deal("lost", lead_id=None, is_won=0),
            won_deal("mistyped", lead_id="l1"),
            won_deal("null", lead_id=None),
        ],
    )
    assert collect_sorted(
        deals.attribution_gaps(spark, data_dir), "opportunity_id", "reason_code"
    ) == [
        ("blank", "closed_won_missing_lead_source"),
        ("mistyped", "closed_won_dangling_lead_reference"),
        ("null", "closed_won_missing_lead_source"),
    ]


def test_deal_is_stalled_when_days_in_stage_exceed_threshold(spark, book):
    data_dir = book(
        opportunities=[
            open_deal("D1"),
            open_deal("D2"),
            open_deal("D3"),
            won_deal("D4"),
        ],
        opportunity_stage_history=[
            stage_history_row("H1", "2026-02-20", opportunity_id="D1"),
            stage_history_row("H2", "2026-02-19", opportunity_id="D2"),
            stage_history_row(
                "H3", "2025-01-01", opportunity_id="D3", stage="Closed Won"
            ),
            stage_history_row("H4", "2025-01-01", opportunity_id="D4"),
        ],
    )
    stalled_df = deals.stalled_deals(spark, data_dir)
    assert collect_sorted(stalled_df, "opportunity_id", "days_in_stage") == [
        ("D2", 101)
    ]
    lower_threshold_df = deals.stalled_deals(
        spark, data_dir, AuditConfig(stall_days=99)
    )
    assert collect_sorted(lower_threshold_df, "opportunity_id") == ["D1", "D2"]


def test_retention_counts_mature_cohorts_only(spark, book):
    may_cohort = {"start_date": "2025-05-31", "acv": 100}
    data_dir = book(
        contracts=[
            contract("active", **may_cohort),
            contract("churned", status="Churned", **may_cohort),
            contract("renewed", status="Renewed", **may_cohort),
            contract("renewal", renewal_of="renewed", acv=120),
            contract("renewal lost", status="Renewed", **may_cohort),
            contract("immature", start_date="2025-06-01", status="Churned"),
            contract("free", start_date="2025-01-01", acv=0),
        ]
    )
    assert collect_sorted(customers.cohort_retention(spark, data_dir)) == [
        ("2025-01", 1, 0, 0, None),
        ("2025-05", 4, 400, 220, 0.55),
    ]
    decayed_df = customers.decayed_cohorts(spark, data_dir)
    assert collect_sorted(decayed_df, "cohort_month", "euro_impact") == [
        ("2025-05", 180)
    ]


def test_calibration_matches_findings_to_labels_by_entity(spark, book):
    labels = [
        {"leak_id": x, "leak_type": "attribution_gap", "entity_id": x} for x in "abc"
    ]
    unscored_label = {"leak_id": "z", "leak_type": "nrr_decay", "entity_id": "2024-01"}
    data_dir = book(
        opportunities=[won_deal(x) for x in "bcde"],
        leak_labels=[*labels, unscored_label],
    )
    assert collect_sorted(audits.audit_calibration(spark, data_dir)) == [
        ("attribution_gap", 3, 4, 2, 2, 1, 0.5, 0.6667)
    ]


def test_leak_summary_lists_all_leak_types_in_order(spark, book):
    summary_rows = reports.leak_summary(
        spark, book(opportunities=[won_deal()])
    ).collect()
    assert [
        (row.leak_type, row.leak_count, row.euro_impact) for row in summary_rows
    ] == [
        ("duplicate_revenue", 0, None),
        ("silent_churn", 0, None),
        ("commission_overpayment", 0, None),
        ("under_billing", 0, None),
        ("attribution_gap", 1, 10_000),
        ("stalled_deal", 0, None),
    ]
