"""Test that finding narratives are readable and report the same figures as the audit."""

import pytest

from tests.support.books import monthly_invoices, contract, won_deal
from tests.support.compare import collect_sorted
from tieout.plans.reports import finding_narratives
from tieout.plans.sql import statement


def test_narrative_lists_recoverable_cash_before_larger_at_risk_amounts(spark, book):
    # The company name is fictional.
    data_dir = book(
        accounts=[{"account_id": "A1", "account_name": " Example\nWorks "}],
        contracts=[contract()],
        invoices=monthly_invoices("2025-10", "2026-04"),
        opportunities=[
            won_deal("D1", lead_id=None),
            won_deal("D2", lead_id=None),
            won_deal("D3", account_id="A2", amount=None),
        ],
    )
    known_account, unknown_account = collect_sorted(
        finding_narratives(spark, data_dir), "account_id", "narrative"
    )
    assert known_account[1] == (
        "Example Works (A1) has 3 findings. EUR 1,000.00 may be recoverable."
        " EUR 20,000.00 of revenue is at risk."
        " 1 contract billed below the contracted value (EUR 1,000.00),"
        " most likely skipped months or a discount that was never registered."
        " 2 won deals with no source lead (EUR 20,000.00),"
        " most likely a deal entered directly instead of converted from a lead."
        " First, raise the missing invoices or register the credit."
    )
    assert (
        unknown_account[1].startswith("Account A2 has 1 finding.")
        and "amount unknown" in unknown_account[1]
    )
