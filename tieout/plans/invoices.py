"""Queries for invoice deduplication, validation, sampling and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.scratch import resolve_output_folder
from tieout.jobs import quarantine, repair
from tieout.operators import estimates, invoices
from tieout.sources.folders import read_staged_list, read_staged_table
from tieout.sources.schemas import BILLING_TABLES
from tieout.sources.store import TableStore


def rank_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices with the same contract, period and amount to identify duplicates."""
    return invoices.rank_invoices(read_staged_table(spark, data_dir, "invoices"))


def dedup_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated invoice table, keeping only the original of each invoice."""
    deduplicated = invoices.dedup_invoices(
        read_staged_table(spark, data_dir, "invoices")
    )
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "invoices"))
    return store.replace("original_invoices", deduplicated)


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices (same contract, period and amount), which overstate revenue."""
    return invoices.duplicate_invoices(read_staged_table(spark, data_dir, "invoices"))


def near_duplicate_invoices(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find duplicates that exact matching misses: off by a few cents or with a mid-month period."""
    return invoices.near_duplicate_invoices(
        read_staged_table(spark, data_dir, "invoices"), config
    )


def invoices_outside_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices for a month outside the contract term or with a mismatched account."""
    return invoices.invoices_outside_contract(
        *read_staged_list(spark, data_dir, "invoices", "contracts")
    )


def quarantine_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid invoices separately and return the invalid rows with a reason."""
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "invoices"))
    tables = read_staged_list(spark, data_dir, "invoices", "contracts")
    return quarantine.quarantine_invoices(*tables, store).quarantined


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample invoices for manual review, weighted by amount, at 1,000 evenly spaced points."""
    return estimates.monetary_unit_sample(
        read_staged_table(spark, data_dir, "invoices")
    )


def approx_billed_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of billed accounts and estimate distinct counts by month and year."""
    sketches = estimates.billed_account_sketches(
        read_staged_table(spark, data_dir, "invoices")
    )
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "sketches"))
    return estimates.approx_billed_accounts(
        store.replace("billed_account_sketches", sketches)
    )


def orphan_invoice_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Relink orphaned invoices to contracts and report which billing findings this resolves."""
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "repairs"))
    return repair.repair_orphans(
        *read_staged_list(spark, data_dir, *BILLING_TABLES), store, config
    )
