"""Audit constants: leak types, impact classes, reason codes, stages and statuses."""

from __future__ import annotations

from dataclasses import dataclass

# Impact classes indicate how certain the financial impact is. The scorecard never sums across them.
RECOVERABLE_CASH = "potentially_recoverable_cash"
OVERSTATED_REVENUE = "overstated_revenue"
REVENUE_AT_RISK = "revenue_at_risk"


@dataclass(frozen=True)
class LeakType:
    """A revenue leak category, with the mart that stores its findings and their key column."""

    name: str
    impact_class: str
    mart: str
    entity_key: str


OVERPAYMENT = LeakType(
    "commission_overpayment",
    RECOVERABLE_CASH,
    "commission_overpayments",
    "commission_id",
)
UNDER_BILLING = LeakType(
    "under_billing", RECOVERABLE_CASH, "underbilled_contracts", "contract_id"
)
SILENT_CHURN = LeakType(
    "silent_churn", OVERSTATED_REVENUE, "silent_churn", "contract_id"
)
DUPLICATE = LeakType(
    "duplicate_revenue", OVERSTATED_REVENUE, "duplicate_invoices", "invoice_id"
)
ATTRIBUTION_GAP = LeakType(
    "attribution_gap", REVENUE_AT_RISK, "attribution_gaps", "opportunity_id"
)
STALLED_DEAL = LeakType(
    "stalled_deal", REVENUE_AT_RISK, "stalled_deals", "opportunity_id"
)

LEAK_TYPES = (
    OVERPAYMENT,
    UNDER_BILLING,
    SILENT_CHURN,
    DUPLICATE,
    ATTRIBUTION_GAP,
    STALLED_DEAL,
)
LEAK_TYPE_NAMES = tuple(leak.name for leak in LEAK_TYPES)

SUMMARY_MART = "leak_summary"
CALIBRATION_MART = "audit_calibration"

# Reported per cohort and excluded from the scorecard and calibration.
COHORT_DECAY = LeakType("nrr_decay", REVENUE_AT_RISK, "decayed_cohorts", "cohort_month")

# Reason codes, as they appear on findings.
PAID_ABOVE_PLAN = "paid_above_plan_rate_unapproved"
BILLED_BELOW_CONTRACT = "contract_invoice_amount_mismatch"
BILLING_STOPPED = "active_contract_no_invoice_90d"
DUPLICATE_BILLING = "duplicate_invoice_same_period_amount"
LEAD_MISSING = "closed_won_missing_lead_source"
LEAD_DANGLING = "closed_won_dangling_lead_reference"
STAGE_AGE_EXCEEDED = "stage_age_above_threshold"

# Accepted values for categorical columns in the canonical tables.
CLOSED_WON = "Closed Won"
CLOSED_LOST = "Closed Lost"
WORKING_STAGES = ("Prospecting", "Qualification", "Proposal", "Negotiation")
CLOSING_STAGES = (CLOSED_WON, CLOSED_LOST)
ACTIVE = "Active"
CHURNED = "Churned"
RENEWED = "Renewed"
CONTRACT_STATUSES = (ACTIVE, CHURNED, RENEWED)
SEGMENTS = ("SMB", "Mid-Market", "Enterprise")
LEAD_STATUSES = ("Converted", "Open", "Disqualified")
COMMISSION_ADJUSTMENT_TYPES = ("accelerator", "spiff", "manager_override")
BILLING_ADJUSTMENT_TYPES = ("credit_note", "approved_discount")
