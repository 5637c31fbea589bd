"""Data quality queries for the audit's inputs and outputs, including the approval registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.scratch import resolve_output_folder
from tieout.jobs.audit import build_and_check
from tieout.operators import approvals, quality
from tieout.operators.findings import Detectors
from tieout.sources.folders import read_staged, read_tables, read_staged_list
from tieout.sources.schemas import (
    ALL_TABLES,
    BILLING_TABLES,
    COMMISSION_TABLES,
    ADJUSTMENT_TABLES,
    SOURCE_TABLES,
)
from tieout.sources.store import TableStore


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the marts, run all 52 quality checks, log the result and return failure counts."""
    detectors = Detectors(read_staged(spark, data_dir, ALL_TABLES), config)
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "marts"))
    return build_and_check(detectors, store).checks.rows


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in all source tables."""
    return quality.key_violations(read_tables(spark, data_dir, SOURCE_TABLES))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose segment, status or stage is not an accepted value."""
    table_names = {table for table, _ in quality.ACCEPTED_VALUES}
    return quality.value_violations(read_tables(spark, data_dir, table_names))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key has no matching parent row."""
    table_names = {
        *(table for table, _ in quality.RELATIONSHIPS),
        *quality.RELATIONSHIPS.values(),
    }
    return quality.relationship_violations(read_tables(spark, data_dir, table_names))


def source_freshness(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report source freshness as of the audit date, so a late feed is not mistaken for churn."""
    return quality.source_freshness(
        read_tables(spark, data_dir, quality.EVENT_DATES), config
    )


def approval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and euro total of approved exceptions in each register."""
    return approvals.approval_totals(
        *read_staged_list(spark, data_dir, *ADJUSTMENT_TABLES)
    )


def approval_effect(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report which alerts are cleared, retained or raised when approvals are applied."""
    tables = read_staged(spark, data_dir, [*COMMISSION_TABLES, *BILLING_TABLES])
    detectors = Detectors(tables, config)
    return approvals.approval_effect(
        detectors.priced_payouts, detectors.billing_position, config
    )


def approval_faults(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find duplicate, unsigned, undated and orphaned approvals, which could mask a real leak."""
    tables = read_staged_list(
        spark, data_dir, *ADJUSTMENT_TABLES, "commissions", "contracts"
    )
    return approvals.approval_faults(*tables, config)
