"""Reconcile contracts with invoices to detect underbilling and silent churn.

One twelfth of a contract's annual value is due for every calendar month that overlaps its term,
including the start and end months. A completed twelve-month term thus expects thirteen invoices.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit

from tieout.catalog import ACTIVE, BILLED_BELOW_CONTRACT, BILLING_STOPPED
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import first_match
from tieout.functions.dates import days_before, month_number, month_range, month_start
from tieout.functions.money import money, money_or_zero, prorate
from tieout.operators.bills import billed_totals

_POSITION_COLUMNS = (
    "contract_id",
    "account_id",
    "status",
    "start_date",
    "end_date",
    "acv",
    "monthly_amount",
    "months_expected",
    "amount_expected",
    "amount_billed",
    "approved_reduction",
    "last_invoice_month",
)


def due_month_bounds(as_of: date) -> tuple[Column, Column]:
    """Return a contract's first and last due month numbers. A null end date means open-ended."""
    return month_number("start_date"), month_number(least("end_date", lit(as_of)))


def billing_schedule(
    contracts: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the amount due per contract and month, up to the audit date."""
    return contracts.withColumn(
        "month", explode(month_range(*due_month_bounds(config.as_of)))
    ).select(
        "contract_id",
        "account_id",
        month_start("month").alias("period_month"),
        prorate(col("acv")).alias("amount_due"),
    )


def with_position(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig,
    *,
    keep_unknown: bool = False,
) -> DataFrame:
    """Compute ``billing_position``, keeping all contract and ``billed_totals`` columns.

    ``keep_unknown`` adds a row for each invoiced contract ID that is missing from ``contracts``.
    """
    credits = adjustments.groupBy("contract_id").agg(
        F.sum("adjustment_amount").alias("approved_reduction")
    )
    first_due, last_due = due_month_bounds(config.as_of)
    months_expected = last_due - first_due + 1
    return (
        contracts.join(
            billed_totals(invoices), "contract_id", "full" if keep_unknown else "left"
        )
        .join(credits, "contract_id", "left")
        .withColumns(
            {
                "monthly_amount": prorate(col("acv")),
                "months_expected": months_expected,
                "amount_expected": prorate(col("acv"), months_expected),
                "amount_billed": money_or_zero("amount_billed"),
                "approved_reduction": money_or_zero("approved_reduction"),
            }
        )
    )


def billing_position(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one row per contract with its expected, billed and credited amounts."""
    return with_position(contracts, invoices, adjustments, config).select(
        *_POSITION_COLUMNS
    )


def billing_gap() -> Column:
    """Return the expected amount minus the billed amount and approved credits."""
    return money(
        col("amount_expected") - col("amount_billed") - col("approved_reduction")
    )


def is_live(as_of: date) -> Column:
    """Check whether a contract has active status and ends after ``as_of``."""
    return (col("status") == ACTIVE) & (col("end_date") > as_of)


def is_silent(config: AuditConfig, churn_days: Column | int | None = None) -> Column:
    """Check whether billing has stopped on a live contract; null if this cannot be determined.

    Both billing detectors share this predicate, so their findings are mutually exclusive.
    """
    threshold = config.churn_days if churn_days is None else churn_days
    return is_live(config.as_of) & (
        days_before(config.as_of, "last_invoice_month") > threshold
    )


def is_underbilled(
    config: AuditConfig,
    gap: Column | None = None,
    tolerance: Column | Decimal | None = None,
    churn_days: Column | int | None = None,
) -> Column:
    """Check whether a contract is underbilled for a reason other than silent churn.

    The optional arguments override the billing gap and the configured thresholds.
    """
    is_churned = is_silent(config, churn_days)
    if config.include_never_billed:
        is_churned = is_churned & col("last_invoice_month").isNotNull()
    shortfall = billing_gap() if gap is None else gap
    return (
        shortfall > (config.tolerance if tolerance is None else tolerance)
    ) & ~is_churned


def has_finding(config: AuditConfig) -> Column:
    """Check whether either billing detector flags a contract."""
    return coalesce(is_underbilled(config) | is_silent(config), lit(False))


def underbilled_contracts(
    position: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return contracts billed below their prorated value. The impact is the gap net of credits."""
    return position.filter(is_underbilled(config)).select(
        "contract_id",
        "account_id",
        "amount_expected",
        "amount_billed",
        "approved_reduction",
        billing_gap().alias("euro_impact"),
        "last_invoice_month",
        lit(BILLED_BELOW_CONTRACT).alias("reason_code"),
    )


def silent_churn(
    position: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return live contracts whose billing has stopped, using their annual value as the impact.

    Also accepts contracts joined to ``last_billed`` instead of a full billing position.
    """
    return position.filter(is_silent(config)).select(
        "contract_id",
        "account_id",
        "status",
        col("acv").alias("euro_impact"),
        "last_invoice_month",
        lit(BILLING_STOPPED).alias("reason_code"),
    )


def billing_blind_spots(
    position: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return contracts with a null or out-of-tolerance billing gap that neither detector flags."""
    gap = col("gap")
    category = first_match(
        {
            "unpriced": gap.isNull(),
            "over_billed": gap < 0,
            "never_billed": col("last_invoice_month").isNull(),
        }
    ).otherwise("undecided")
    return (
        position.withColumn("gap", billing_gap())
        .filter(~has_finding(config) & (gap.isNull() | (F.abs(gap) > config.tolerance)))
        .select(
            "contract_id",
            "account_id",
            category.alias("blind_spot"),
            "amount_expected",
            "amount_billed",
            "approved_reduction",
            "gap",
        )
    )
