"""Reconcile commission payouts with the amounts owed to reps for their deals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tieout.catalog import PAID_ABOVE_PLAN
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import explode_matches
from tieout.distributed.joins import lookup_join
from tieout.functions.dates import shift_date
from tieout.functions.money import money, money_or_zero

_PAYOUT_EVIDENCE_COLUMNS = (
    "commission_id",
    "opportunity_id",
    "rep_id",
    "commission_paid",
    "commission_expected",
    "approved_adjustment",
)


def rep_rates(reps: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the commission rate for each rep with a matching plan."""
    return reps.join(plans, "commission_plan_id").select("rep_id", "commission_rate")


def with_approvals(commissions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Add ``approved_adjustment``, the sum of each payout's approved adjustments."""
    adjustment_totals = adjustments.groupBy("commission_id").agg(
        F.sum("adjustment_amount").alias("approved_adjustment")
    )
    return lookup_join(commissions, adjustment_totals, "commission_id")


def compute_payout_variance(
    payouts: DataFrame, opportunities: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute ``commission_variance`` plus ``account_id`` from the output of ``with_approvals``."""
    deals = opportunities.select("opportunity_id", "account_id", "amount")
    paid = col("commission_amount")
    expected = col("amount") * col("commission_rate")
    adjustment = money_or_zero("approved_adjustment")
    return (
        payouts.join(rates, "rep_id")
        .join(deals, "opportunity_id")
        .select(
            "commission_id",
            "opportunity_id",
            "rep_id",
            paid.alias("commission_paid"),
            col("amount").alias("opportunity_amount"),
            "commission_rate",
            money(expected).alias("commission_expected"),
            adjustment.alias("approved_adjustment"),
            money(paid - expected).alias("raw_variance"),
            money(paid - expected - adjustment).alias("unexplained_variance"),
            "account_id",
        )
    )


def commission_variance(
    commissions: DataFrame,
    opportunities: DataFrame,
    reps: DataFrame,
    plans: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """Compute each payout's variance from the paid rep's plan, before and after adjustments.

    Payouts with no matching deal, rep or plan cannot be evaluated and are excluded.
    """
    payouts = with_approvals(commissions, adjustments)
    return compute_payout_variance(payouts, opportunities, rep_rates(reps, plans)).drop(
        "account_id"
    )


def is_overpaid(tolerance: Column | Decimal) -> Column:
    """Check whether a payout's variance, net of adjustments, exceeds the rounding tolerance."""
    return col("unexplained_variance") > tolerance


def commission_overpayments(
    variance: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return overpaid commissions, using the unexplained variance as the impact."""
    return variance.filter(is_overpaid(config.tolerance)).select(
        *_PAYOUT_EVIDENCE_COLUMNS,
        col("unexplained_variance").alias("euro_impact"),
        lit(PAID_ABOVE_PLAN).alias("reason_code"),
    )


def commission_underpayments(
    variance: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return distinct payouts below plan plus adjustments. These are liabilities, not leakage."""
    still_owed = -col("unexplained_variance")
    return (
        variance.filter(still_owed > config.tolerance)
        .select(*_PAYOUT_EVIDENCE_COLUMNS, still_owed.alias("still_owed"))
        .distinct()
    )


def commission_schedule(
    opportunities: DataFrame,
    reps: DataFrame,
    plans: DataFrame,
    contracts: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the commission due, due date and original contract for each won deal."""
    original_contracts = (
        contracts.filter(col("renewal_of").isNull())
        .groupBy("opportunity_id")
        .agg(F.min("contract_id").alias("contract_id"))
    )
    return (
        opportunities.filter("is_won")
        .join(rep_rates(reps, plans), "rep_id")
        .join(original_contracts, "opportunity_id", "left")
        .select(
            "opportunity_id",
            "rep_id",
            "contract_id",
            money(col("amount") * col("commission_rate")).alias("commission_due"),
            _due_date(config).alias("due_date"),
        )
    )


def payouts_per_deal(commissions: DataFrame) -> DataFrame:
    """Deduplicate payouts and return their count, sum and min/max ``rep_id`` per deal."""
    return (
        commissions.select(
            "commission_id", "opportunity_id", "rep_id", "commission_amount"
        )
        .distinct()
        .groupBy("opportunity_id")
        .agg(
            count("*").alias("payout_count"),
            F.sum("commission_amount").alias("commission_paid"),
            F.min("rep_id").alias("lowest_rep"),
            F.max("rep_id").alias("highest_rep"),
        )
    )


def payout_reconciliation(
    opportunities: DataFrame,
    commissions: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Flag deals whose commission is overdue, or paid repeatedly, to another rep or with no win."""
    payout_count = zeroifnull("payout_count")
    is_won, rep_id = col("is_won"), col("rep_id")
    fault_conditions = {
        "unpaid": is_won & (payout_count == 0) & (_due_date(config) <= config.as_of),
        "paid_not_won": ~is_won & (payout_count > 0),
        "paid_repeatedly": payout_count > 1,
        "other_rep": (col("lowest_rep") != rep_id) | (col("highest_rep") != rep_id),
    }
    deals = opportunities.join(payouts_per_deal(commissions), "opportunity_id", "left")
    return explode_matches(deals, fault_conditions, "fault").select(
        "opportunity_id",
        "fault",
        "rep_id",
        col("amount").alias("deal_amount"),
        payout_count.alias("payout_count"),
        money_or_zero("commission_paid").alias("commission_paid"),
    )


def deals_below_floor(
    opportunities: DataFrame, reps: DataFrame, plans: DataFrame, commissions: DataFrame
) -> DataFrame:
    """Return won deals below the floor price of their rep's plan, with the commission paid."""
    floor_prices = reps.join(plans, "commission_plan_id").select(
        "rep_id", "commission_plan_id", "floor_price"
    )
    shortfall = money(col("floor_price") - col("amount"))
    return (
        opportunities.filter("is_won")
        .join(floor_prices, "rep_id")
        .filter(shortfall > 0)
        .join(payouts_per_deal(commissions), "opportunity_id", "left")
        .select(
            "opportunity_id",
            *floor_prices.columns,
            "amount",
            shortfall.alias("below_floor_by"),
            money_or_zero("commission_paid").alias("commission_paid"),
        )
    )


def _due_date(config: AuditConfig) -> Column:
    return shift_date("close_date", config.payout_delay_days, "day")
