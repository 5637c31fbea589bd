"""Queries that replay the stored tables through a streaming job and return its final result.

Rows arrive as files in several batches, and the job is stopped and resumed between batches. Each
query uses a temporary directory. To consume a live feed, start the job from ``tieout.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.files import join_path
from tieout.distributed.scratch import create_temporary_folder
from tieout.sources.folders import read_staged
from tieout.streaming import monitors
from tieout.streaming.base import FileStreamJob
from tieout.streaming.ingest import InvoiceIngest, summarize_invoices_by_month
from tieout.streaming.replay import replay


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the invoice stream, then report billing and lateness per month."""
    return summarize_invoices_by_month(_replay(InvoiceIngest, spark, data_dir))


def stream_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for duplicate invoices, including duplicates that arrive months later."""
    return _replay(monitors.DuplicateInvoiceMonitor, spark, data_dir)


def stream_silent_churn(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Track each active contract's last billed month and churn flag as invoices arrive."""
    return _replay(monitors.SilentChurnMonitor, spark, data_dir, config)


def stream_commission_overpayments(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return commission overpayment alerts, updated or retracted when an approval arrives."""
    return _replay(monitors.OverpaymentMonitor, spark, data_dir, config)


def stream_stalled_deals(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one alert per deal stalled in its latest stage, retracted when it exits the stage."""
    return _replay(monitors.StalledDealMonitor, spark, data_dir, config)


def stream_attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for won deals with no matching lead, retracted if the lead arrives late."""
    return _replay(monitors.AttributionGapMonitor, spark, data_dir)


def _replay(
    kind: type[FileStreamJob],
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    tables = read_staged(spark, data_dir, [*kind.feeds, *kind.lookups])
    work_dir = create_temporary_folder(spark, kind.name).path
    return replay(
        kind(spark, join_path(work_dir, "inbox"), work_dir, tables, config), tables
    )
