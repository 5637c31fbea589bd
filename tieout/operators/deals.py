"""Reconcile won deals across the sales, contract, billing and commission systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when, zeroifnull

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import first_match
from tieout.functions.money import money_or_zero
from tieout.operators.billing import with_position
from tieout.operators.commissions import payouts_per_deal

_BILLING_AMOUNTS = ("amount_expected", "amount_billed", "approved_reduction")


def deal_to_cash(
    opportunities: DataFrame,
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    commissions: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one row per won deal, with a ``handover`` status comparing sold and contracted value.

    Contracts and payouts are each pre-aggregated per deal to avoid join fan-out.
    """
    is_original = col("renewal_of").isNull()
    contract_totals = (
        with_position(contracts, invoices, adjustments, config)
        .groupBy("opportunity_id")
        .agg(
            count("*").alias("contract_count"),
            count_if(is_original).alias("originals"),
            bool_or(is_original & col("acv").isNull()).alias("has_unpriced_original"),
            F.sum(when(is_original, col("acv"))).alias("original_acv"),
            *(F.sum(name).alias(name) for name in _BILLING_AMOUNTS),
        )
    )
    amount_sold = col("amount")
    handover_status = first_match(
        {
            "no_contract": zeroifnull("originals") == 0,
            "unpriced": amount_sold.isNull() | col("has_unpriced_original"),
            "value_differs": F.abs(col("original_acv") - amount_sold)
            > config.tolerance,
        }
    ).otherwise("matched")
    amount_cols = ("original_acv", *_BILLING_AMOUNTS, "commission_paid")
    return (
        opportunities.filter("is_won")
        .join(contract_totals, "opportunity_id", "left")
        .join(payouts_per_deal(commissions), "opportunity_id", "left")
        .select(
            "opportunity_id",
            amount_sold.alias("amount_sold"),
            zeroifnull("contract_count").alias("contract_count"),
            *(money_or_zero(name).alias(name) for name in amount_cols),
            handover_status.alias("handover"),
        )
    )
