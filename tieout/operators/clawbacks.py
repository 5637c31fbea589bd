"""Compute clawbacks for commission paid on first-year value that was never billed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import lookup_join
from tieout.functions.dates import month_number, trailing_months
from tieout.functions.money import cents, exact_share, sum_or_zero
from tieout.operators.bills import BILL_KEY, distinct_bills


def commission_clawbacks(
    commissions: DataFrame,
    opportunities: DataFrame,
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each payout's clawback pro rata to the shortfall in its deal's completed first year.

    The first year is twelve calendar months from the deal's earliest contract start, falling back
    to its close date. Approved credits on contracts starting in that year reduce the shortfall.
    Payouts are deduplicated, and multiple payouts on one deal are evaluated independently.
    """
    sold = col("amount_sold")
    paid = col("commission_paid")
    payouts = commissions.selectExpr(
        "commission_id",
        "opportunity_id",
        "rep_id",
        "commission_amount AS commission_paid",
    )
    year_totals = _compute_first_year_totals(
        opportunities, contracts, invoices, adjustments, config
    )
    shortfall = least(sold - col("first_year_billed") - col("approved_reduction"), sold)
    clawback = exact_share(paid, cents(greatest(shortfall, lit(0))), cents(sold))
    return (
        lookup_join(
            payouts.filter(paid > 0).distinct(), year_totals, "opportunity_id", "inner"
        )
        .withColumn("clawback", clawback)
        .filter(col("clawback") > config.tolerance)
    )


def _compute_first_year_totals(
    opportunities: DataFrame,
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig,
) -> DataFrame:
    """Return the sold, billed and credited amounts for each deal whose first year has ended."""
    (last_complete_month,) = trailing_months(config.as_of, 1)
    first_month = col("first_month")
    start_dates = contracts.groupBy("opportunity_id").agg(
        F.min("start_date").alias("began")
    )
    deals = (
        opportunities.filter(col("amount") > 0)
        .join(start_dates, "opportunity_id", "left")
        .withColumn("first_month", month_number(coalesce("began", "close_date")))
        .filter(first_month + 11 <= last_complete_month)
        .select("opportunity_id", "first_month", col("amount").alias("amount_sold"))
    )
    bills = distinct_bills(invoices.dropna(subset=BILL_KEY))
    # Credits have no billing month here, so they fall back to the contract's start month.
    monthly_totals = (
        union_by_name([bills, adjustments.select("contract_id", "adjustment_amount")])
        .groupBy("contract_id", month_number("period_month").alias("month"))
        .agg(
            F.sum("amount").alias("billed"),
            F.sum("adjustment_amount").alias("credited"),
        )
    )
    deal_contracts = lookup_join(
        contracts, deals.drop("amount_sold"), "opportunity_id", "inner"
    )
    in_year = coalesce("month", month_number("start_date")).between(
        first_month, first_month + 11
    )
    return (
        union_by_name(
            [deals, monthly_totals.join(deal_contracts, "contract_id").filter(in_year)]
        )
        .groupBy("opportunity_id")
        .agg(
            F.max("amount_sold").alias("amount_sold"),
            sum_or_zero("billed").alias("first_year_billed"),
            sum_or_zero("credited").alias("approved_reduction"),
        )
    )
