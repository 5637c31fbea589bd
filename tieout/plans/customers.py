"""Queries for customer renewals, retention and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.operators import accounts, renewals, retention
from tieout.sources.folders import read_staged_list, read_staged_table


def cohort_retention(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute net revenue retention for each start-month cohort that has reached renewal."""
    return retention.cohort_retention(
        read_staged_table(spark, data_dir, "contracts"), config
    )


def decayed_cohorts(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return mature cohorts below the retention threshold, with their revenue at risk."""
    return retention.decayed_cohorts(cohort_retention(spark, data_dir, config), config)


def lifetime_cohort_retention(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute net revenue retention at each anniversary across full renewal chains."""
    return retention.lifetime_cohort_retention(
        read_staged_table(spark, data_dir, "contracts"), config
    )


def arr_bridge(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down 24 months of ARR movement into new business, expansion, contraction and churn."""
    return retention.arr_bridge(read_staged_table(spark, data_dir, "contracts"), config)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contract to the root contract of its renewal chain."""
    return renewals.renewal_chains(read_staged_table(spark, data_dir, "contracts"))


def renewal_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find renewal links with an inconsistent status, date or account, which distort retention."""
    return renewals.renewal_faults(read_staged_table(spark, data_dir, "contracts"))


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account records into customers by matching names or cross-account renewals."""
    return accounts.account_groups(
        *read_staged_list(spark, data_dir, "accounts", "contracts")
    )


def similar_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match account names to find pairs of likely duplicates that differ by a typo."""
    return accounts.similar_account_names(
        read_staged_table(spark, data_dir, "accounts")
    )
