"""Queries that train a model on historical data and score newer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import STALLED_DEAL
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.functions.dates import start_of_trailing_months
from tieout.models import (
    billing_forecast,
    churn,
    deal_wins,
    invoice_anomalies,
    review_queue,
)
from tieout.operators.findings import Detectors, all_findings
from tieout.sources.folders import read_staged, read_staged_list, read_staged_table
from tieout.sources.schemas import (
    ALL_TABLES,
    BILLING_TABLES,
    STAGE_HISTORY_TABLE,
    LABELS_TABLE,
)


def churn_risk_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on past renewals and predict churn for contracts ending in the last year or later."""
    split_date = start_of_trailing_months(config.as_of, 12)
    return churn.score_churn_risk(
        *read_staged_list(spark, data_dir, "contracts", "accounts"), split_date
    )


def deal_win_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on past outcomes and predict win probability for open and trailing-12-month deals."""
    tables = read_staged_list(
        spark, data_dir, "opportunities", "accounts", "leads", "reps"
    )
    return deal_wins.predict_deal_wins(
        *tables, start_of_trailing_months(config.as_of, 12)
    )


def weighted_open_revenue(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate open and stalled revenue by stage, weighted by each deal's win probability."""
    tables = read_staged(spark, data_dir, ["opportunities", STAGE_HISTORY_TABLE])
    stalled = Detectors(tables, config).detect(STALLED_DEAL)
    win_probabilities = deal_win_model(spark, data_dir, config)
    return deal_wins.weighted_open_revenue(
        tables["opportunities"], win_probabilities, stalled
    )


def contract_leak_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on older labels and predict billing leaks for contracts started this or last year."""
    tables = read_staged(spark, data_dir, [*BILLING_TABLES, LABELS_TABLE])
    split_date = config.as_of.replace(year=config.as_of.year - 1, month=1, day=1)
    position = Detectors(tables, config).billing_position
    return review_queue.predict_contract_leaks(
        position, tables[LABELS_TABLE], split_date, config
    )


def finding_triage_model(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the probability that manual review confirms each case, to prioritize the queue."""
    tables = read_staged(spark, data_dir, ALL_TABLES)
    findings = all_findings(tables, config)
    return review_queue.triage_findings(
        findings, tables["accounts"], tables[LABELS_TABLE]
    )


def account_billing_forecast(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each account's last three months of billing with a forecast from earlier data.

    This surfaces shortfalls before the silent churn rule is triggered.
    """
    invoices = read_staged_table(spark, data_dir, "invoices")
    forecast_start = start_of_trailing_months(config.as_of, 3)
    return billing_forecast.account_billing_forecast(
        invoices, forecast_start, horizon=3
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by anomaly score, with the main reason for each score."""
    tables = read_staged_list(spark, data_dir, "invoices", "contracts", "accounts")
    return invoice_anomalies.invoice_anomaly_scores(*tables)
