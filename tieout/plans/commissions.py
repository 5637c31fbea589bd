"""Queries that reconcile deals with commission payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.operators import clawbacks, commissions
from tieout.sources.folders import read_staged_list
from tieout.sources.schemas import BILLING_TABLES, COMMISSION_TABLES


def commission_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payout's variance from plan, before and after approved adjustments."""
    return commissions.commission_variance(
        *read_staged_list(spark, data_dir, *COMMISSION_TABLES)
    )


def commission_overpayments(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find payouts above the plan rate where the excess is not covered by an approval."""
    return commissions.commission_overpayments(
        commission_variance(spark, data_dir), config
    )


def commission_underpayments(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find payouts below the plan amount plus approvals, to be settled before any clawback."""
    return commissions.commission_underpayments(
        commission_variance(spark, data_dir), config
    )


def commission_schedule(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the expected payout for each won deal, with its due date and contract."""
    tables = read_staged_list(
        spark, data_dir, "opportunities", "reps", "commission_plans", "contracts"
    )
    return commissions.commission_schedule(*tables, config)


def payout_reconciliation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find deals with a missing, duplicate or wrong-rep payout, or a payout without a win."""
    tables = read_staged_list(spark, data_dir, "opportunities", "commissions")
    return commissions.payout_reconciliation(*tables, config)


def deals_below_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals sold below the floor price of the rep's plan, with the commission paid."""
    tables = read_staged_list(
        spark, data_dir, "opportunities", "reps", "commission_plans", "commissions"
    )
    return commissions.deals_below_floor(*tables)


def commission_clawbacks(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute commission paid on first-year value not covered by invoices or approved credits."""
    tables = read_staged_list(
        spark, data_dir, "commissions", "opportunities", *BILLING_TABLES
    )
    return clawbacks.commission_clawbacks(*tables, config)
