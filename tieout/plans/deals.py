"""Queries for deal attribution, stage progression and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.operators import attribution, deals, stages, win_probability
from tieout.sources.folders import read_staged_list, read_staged_table
from tieout.sources.schemas import BILLING_TABLES, STAGE_HISTORY_TABLE


def attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find won deals with no matching lead."""
    return attribution.attribution_gaps(
        *read_staged_list(spark, data_dir, "opportunities", "leads")
    )


def attribution_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the account's most recent prior unattributed lead for each attribution gap."""
    return attribution.attribution_repair(
        *read_staged_list(spark, data_dir, "opportunities", "leads")
    )


def lead_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and won revenue by marketing channel, including unattributed deals."""
    return attribution.lead_source_attribution(
        *read_staged_list(spark, data_dir, "leads", "opportunities")
    )


def current_stage(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each deal's current stage and the number of days spent in it."""
    return stages.current_stage(
        read_staged_table(spark, data_dir, STAGE_HISTORY_TABLE), config
    )


def stalled_deals(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find open deals whose time in the current stage exceeds the stall threshold."""
    history, opportunities = read_staged_list(
        spark, data_dir, STAGE_HISTORY_TABLE, "opportunities"
    )
    return stages.stalled_deals(
        stages.current_stage(history, config), opportunities, config
    )


def stage_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies in the stage history that would distort stalled-deal findings."""
    return stages.stage_history_faults(
        read_staged_table(spark, data_dir, STAGE_HISTORY_TABLE)
    )


def open_deal_snapshots(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return snapshots of open and stalled deals by stage for the last 24 month ends."""
    return stages.open_deal_snapshots(
        *read_staged_list(spark, data_dir, STAGE_HISTORY_TABLE, "opportunities"), config
    )


def approx_stage_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical dwell time per stage to help tune the stall threshold."""
    return stages.approx_stage_dwell(
        read_staged_table(spark, data_dir, STAGE_HISTORY_TABLE)
    )


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win probability by rep and stage, accounting for skips and backward transitions."""
    return win_probability.stage_win_probability(
        *read_staged_list(spark, data_dir, STAGE_HISTORY_TABLE, "opportunities")
    )


def deal_to_cash(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the sold, contracted, billed and paid commission amounts for each won deal."""
    tables = read_staged_list(
        spark, data_dir, "opportunities", *BILLING_TABLES, "commissions"
    )
    return deals.deal_to_cash(*tables, config)
