"""Queries that load stored tables incrementally from successive batches."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.scratch import resolve_output_folder
from tieout.jobs import incremental, register
from tieout.operators.findings import all_findings
from tieout.sources.folders import read_staged, read_staged_table
from tieout.sources.schemas import DETECTION_TABLES, STAGE_HISTORY_TABLE
from tieout.sources.store import TableStore


def billing_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load billed totals per contract in three batches.

    The batches cover prior years, this year's closed months and all remaining invoices. This is a
    store's initial load. Pass later invoices to ``apply_invoice_batch`` with new batch IDs.
    """
    invoices = read_staged_table(spark, data_dir, "invoices")
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "billing-totals"))
    invoice_date = col("invoice_date")
    month_start = config.as_of.replace(day=1)
    year_start = month_start.replace(month=1)
    batch_filters = {
        "past years": invoice_date < year_start,
        "closed months": (invoice_date >= year_start) & (invoice_date < month_start),
        "current": (invoice_date >= month_start) | invoice_date.isNull(),
    }
    for batch_id, condition in batch_filters.items():
        incremental.apply_invoice_batch(store, batch_id, invoices.filter(condition))
    return store.read(incremental.BILLING_TOTALS)


def stage_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert open stage intervals, then closed ones, and return the latest version of each."""
    history = read_staged_table(spark, data_dir, STAGE_HISTORY_TABLE)
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "stays"))
    incremental.upsert_stage_intervals(store, history.filter(col("exited_at").isNull()))
    return incremental.upsert_stage_intervals(
        store, history.filter(col("exited_at").isNotNull())
    )


def findings_register_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge the current findings into the register, marking each case as new, open or resolved.

    If the register does not exist, it is first seeded with findings as of the previous month end.
    """
    tables = read_staged(spark, data_dir, DETECTION_TABLES)
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "register"))
    if register.REGISTER not in store:
        prev_config = replace(
            config, as_of=config.as_of.replace(day=1) - timedelta(days=1)
        )
        findings = all_findings(
            register.filter_tables_as_of(tables, prev_config.as_of), prev_config
        )
        register.merge_findings(store, findings, prev_config.as_of)
    return register.merge_findings(store, all_findings(tables, config), config.as_of)
