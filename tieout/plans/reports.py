"""Queries that aggregate, rank and explain the audit's findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import ATTRIBUTION_GAP, OVERPAYMENT, STALLED_DEAL
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.operators import accounts, narratives, reports, thresholds
from tieout.operators.findings import Detectors, all_findings
from tieout.sources.folders import read_staged, read_staged_list
from tieout.sources.schemas import (
    COMMISSION_TABLES,
    DETECTION_TABLES,
    STAGE_HISTORY_TABLE,
    LABELS_TABLE,
    SOURCE_TABLES,
)


def leak_summary(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the scorecard of finding counts and euro totals per leak type."""
    tables = read_staged(spark, data_dir, DETECTION_TABLES)
    return reports.leak_summary(Detectors(tables, config).tallies())


def impact_rollup(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up findings and labelled leaks by type and impact class, with a grand total for each."""
    tables = read_staged(spark, data_dir, [*DETECTION_TABLES, LABELS_TABLE])
    tallies = Detectors(tables, config).tallies()
    return reports.impact_rollup(findings=tallies, labels=tables[LABELS_TABLE])


def account_leak_exposure(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate findings by account, with separate totals for the three impact classes."""
    tables = read_staged(spark, data_dir, SOURCE_TABLES)
    return reports.account_leak_exposure(
        all_findings(tables, config), tables["accounts"]
    )


def customer_leak_exposure(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate leak exposure by customer across linked account records."""
    tables = read_staged(spark, data_dir, SOURCE_TABLES)
    groups = accounts.account_groups(tables["accounts"], tables["contracts"])
    return reports.customer_leak_exposure(all_findings(tables, config), groups)


def leak_cube(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a cube of leak totals by segment, industry and country for dashboards."""
    tables = read_staged(spark, data_dir, SOURCE_TABLES)
    return reports.leak_cube(all_findings(tables, config), tables["accounts"])


def finding_narratives(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Generate a plain-language summary of each account's leaks, with causes and amounts."""
    tables = read_staged(spark, data_dir, SOURCE_TABLES)
    return narratives.finding_narratives(
        all_findings(tables, config), tables["accounts"]
    )


def recovery_worklist(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the fewest cases, largest first, that cover 80% of each impact class's euro total."""
    tables = read_staged(spark, data_dir, DETECTION_TABLES)
    return reports.recovery_worklist(all_findings(tables, config))


def rep_scorecard(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return wins, overpayments, attribution gaps and stalled deals per rep, with regional rank."""
    tables = read_staged(
        spark, data_dir, [*COMMISSION_TABLES, "leads", STAGE_HISTORY_TABLE]
    )
    findings = map(
        Detectors(tables, config).detect, (OVERPAYMENT, ATTRIBUTION_GAP, STALLED_DEAL)
    )
    return reports.rep_scorecard(tables["reps"], tables["opportunities"], *findings)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the scorecard's sensitivity to each threshold, to help tune them for a client."""
    return thresholds.threshold_sensitivity(
        read_staged(spark, data_dir, DETECTION_TABLES), config
    )


def early_warnings(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find contracts and deals set to silently churn or stall within 45 days without activity."""
    tables = read_staged_list(
        spark, data_dir, "contracts", "invoices", STAGE_HISTORY_TABLE, "opportunities"
    )
    return thresholds.early_warnings(*tables, config)
