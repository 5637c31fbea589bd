"""Queries that load, map and stage the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.distributed.scratch import resolve_output_folder, create_temporary_folder
from tieout.jobs.audit import load_csv_tables
from tieout.sources.folders import (
    read_staged,
    read_tables,
    read_staged_table,
    write_tables,
)
from tieout.sources.mapping import ExportMapping
from tieout.sources.profiling import profile_tables
from tieout.sources.schemas import SOURCE_TABLES
from tieout.sources.staging import STAGED_VIEW_PREFIX, register_views
from tieout.sources.store import TableStore


def load_source_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all tables as CSV, load them into the raw store and profile each loaded column."""
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "raw"))
    with create_temporary_folder(spark, "csv") as csv_dir:
        write_tables(spark, read_tables(spark, data_dir), csv_dir, "csv")
        raw_tables = load_csv_tables(csv_dir, store)
    return profile_tables(raw_tables).drop("column_position")


def stage_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sources, register each as a ``stg_<table>`` view and profile every column."""
    tables = read_staged(spark, data_dir, SOURCE_TABLES)
    register_views(tables, STAGED_VIEW_PREFIX)
    return profile_tables(tables).drop("control_total")


def map_client_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mapping: ExportMapping | None = None,
) -> DataFrame:
    """Map a client export to a canonical table and write it. Maps orders to deals by default."""
    mapping = mapping or ExportMapping.bundled("order_export")
    export = read_tables(spark, data_dir, [mapping.source])[mapping.source]
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "mapped"))
    return store.replace(mapping.table, mapping.apply(export))


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts in the canonical schema."""
    return read_staged_table(spark, data_dir, "accounts")


def stage_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales reps in the canonical schema."""
    return read_staged_table(spark, data_dir, "reps")


def stage_commission_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission plans in the canonical schema."""
    return read_staged_table(spark, data_dir, "commission_plans")


def stage_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketing leads in the canonical schema."""
    return read_staged_table(spark, data_dir, "leads")


def stage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals in the canonical schema, with empty lead IDs as null and flags as booleans."""
    return read_staged_table(spark, data_dir, "opportunities")


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal stage intervals in the canonical schema."""
    return read_staged_table(spark, data_dir, "opportunity_stage_history")


def stage_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts in the canonical schema, with empty predecessor IDs as null."""
    return read_staged_table(spark, data_dir, "contracts")


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices in the canonical schema, without deduplicating redelivered rows."""
    return read_staged_table(spark, data_dir, "invoices")


def stage_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts in the canonical schema, with empty contract IDs as null."""
    return read_staged_table(spark, data_dir, "commissions")


def stage_commission_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved commission uplifts in the canonical schema."""
    return read_staged_table(spark, data_dir, "commission_adjustments")


def stage_billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved credits and discounts in the canonical schema."""
    return read_staged_table(spark, data_dir, "billing_adjustments")
