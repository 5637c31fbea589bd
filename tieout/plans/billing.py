"""Queries that reconcile contracts with their invoices and approved credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import SILENT_CHURN
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.operators import billing, billing_months, estimates, recognition
from tieout.operators.findings import Detectors
from tieout.sources.folders import read_staged, read_staged_list, read_staged_table
from tieout.sources.schemas import BILLING_TABLES


def billing_schedule(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Expand each contract into the monthly invoices due up to the audit date."""
    return billing.billing_schedule(
        read_staged_table(spark, data_dir, "contracts"), config
    )


def billing_position(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the expected, billed and credited amounts for each contract."""
    return billing.billing_position(
        *read_staged_list(spark, data_dir, *BILLING_TABLES), config
    )


def underbilled_contracts(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find contracts billed below their prorated value, after deduplication and net of credits."""
    return billing.underbilled_contracts(
        billing_position(spark, data_dir, config), config
    )


def silent_churn(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find contracts that are still marked active but have not been billed for months."""
    tables = read_staged(spark, data_dir, ["contracts", "invoices"])
    return Detectors(tables, config).detect(SILENT_CHURN)


def billing_blind_spots(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find overbilled, never-billed and unpriced contracts, which both billing detectors miss."""
    return billing.billing_blind_spots(
        billing_position(spark, data_dir, config), config
    )


def monthly_billing_reconciliation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return billing variances by contract and month to identify invoices to issue or correct."""
    tables = read_staged_list(spark, data_dir, "contracts", "invoices")
    return billing_months.monthly_billing_reconciliation(*tables, config)


def billing_gap_runs(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find consecutive unbilled months and classify each gap as paused or stopped billing."""
    tables = read_staged_list(spark, data_dir, "contracts", "invoices")
    return billing_months.billing_gap_runs(*tables, config)


def billing_leak_trend(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the billing audit results as of each of the last 24 month ends."""
    return billing_months.billing_leak_trend(
        *read_staged_list(spark, data_dir, *BILLING_TABLES), config
    )


def sampled_billing_estimate(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate billing leakage from a 10% sample of contracts, ahead of a full audit."""
    return estimates.sampled_billing_estimate(
        *read_staged_list(spark, data_dir, *BILLING_TABLES), config
    )


def revenue_recognition(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly revenue per contract, with a running deferred or unbilled balance."""
    tables = read_staged_list(spark, data_dir, "contracts", "invoices")
    return recognition.revenue_recognition(*tables, config)
