"""Extract the source rows behind each finding, for review without access to the client's systems.

A case's evidence is sufficient to reproduce its findings. Rows keep all their columns as exported,
and duplicate source rows are preserved in every case they support.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout import catalog
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import hash_prefixed_keys, union_by_name
from tieout.distributed.hot_groups import split_join
from tieout.distributed.joins import lookup_join, null_safe_join
from tieout.distributed.key_filter import KeyBloomFilter
from tieout.distributed.scratch import materialize, temporary_table
from tieout.distributed.sizing import sized_tasks
from tieout.functions.money import money
from tieout.operators.bills import BILL_KEY
from tieout.operators.findings import CASE_KEY, all_findings
from tieout.sources.schemas import STAGE_HISTORY_TABLE, SCHEMAS
from tieout.sources.staging import Tables, stage_tables
from tieout.sources.store import TableStore

_TABLE_PREFIX = "evidence_"
_AMOUNT_COLUMNS = ("amount", "acv", "commission_amount", "adjustment_amount")
# Few rows in these tables are evidence, so they are prefiltered with a Bloom filter before joining.
_LARGE_TABLES = ("invoices", STAGE_HISTORY_TABLE)


def store_evidence(
    raw: Tables, store: TableStore, config: AuditConfig = DEFAULT_CONFIG
) -> Tables:
    """Replace the ``evidence_<table>`` tables in one commit, and return them by source table."""
    with sized_tasks(*raw.values()):
        cases = all_findings(stage_tables(raw), config).select(*CASE_KEY).distinct()
        with temporary_table(cases, "cases") as cases:
            evidence = _build_evidence_tables(raw, cases)
            stored = store.replace_all(
                {_TABLE_PREFIX + name: evidence[name] for name in evidence}
            )
    return {name: stored[_TABLE_PREFIX + name] for name in evidence}


def list_evidence(evidence: Tables) -> DataFrame:
    """Return one row per case and source row, with its source table, ID and amount."""
    dfs = []
    for table, df in evidence.items():
        columns = SCHEMAS[table].names
        amount = next(
            (col(name) for name in _AMOUNT_COLUMNS if name in columns), lit(None)
        )
        dfs.append(df.select(*CASE_KEY, lit(table), columns[0], money(amount)))
    output_cols = (*CASE_KEY, "source_table", "source_id", "source_amount")
    return union_by_name(df.toDF(*output_cols) for df in dfs)


def _build_evidence_tables(raw: Tables, cases: DataFrame) -> dict[str, DataFrame]:
    def filter_cases(*leak_types: catalog.LeakType) -> DataFrame:
        filtered = cases.filter(
            col("leak_type").isin([leak.name for leak in leak_types])
        )
        return filtered.withColumn(leak_types[0].entity_key, col("entity_id"))

    def get_source_rows(
        table: str, case_keys: DataFrame, key: str, join_fn: Callable = lookup_join
    ) -> DataFrame:
        source_df = raw[table]
        if table in _LARGE_TABLES:
            source_df = KeyBloomFilter(case_keys, [key]).candidates(source_df)
        joined = join_fn(source_df, case_keys.select(*CASE_KEY, key), key, "inner")
        return joined.select(*CASE_KEY, *raw[table].columns)

    overpayment_cases = filter_cases(catalog.OVERPAYMENT)
    commissions = get_source_rows("commissions", overpayment_cases, "commission_id")
    payouts = commissions.select(*CASE_KEY, "opportunity_id", "rep_id").distinct()
    reps = get_source_rows("reps", payouts, "rep_id")
    contract_cases = filter_cases(catalog.UNDER_BILLING, catalog.SILENT_CHURN)
    deal_cases = union_by_name(
        [payouts, filter_cases(catalog.ATTRIBUTION_GAP, catalog.STALLED_DEAL)]
    )

    duplicates = get_source_rows(
        "invoices", filter_cases(catalog.DUPLICATE), "invoice_id", split_join
    )
    duplicates = materialize(duplicates, "copies")
    contract_invoices = get_source_rows(
        "invoices", contract_cases, "contract_id", split_join
    )
    originals = _find_original_invoices(duplicates, raw["invoices"])
    return {
        "commission_plans": get_source_rows(
            "commission_plans", reps, "commission_plan_id"
        ),
        "reps": reps,
        "opportunities": get_source_rows("opportunities", deal_cases, "opportunity_id"),
        STAGE_HISTORY_TABLE: get_source_rows(
            STAGE_HISTORY_TABLE, filter_cases(catalog.STALLED_DEAL), "opportunity_id"
        ),
        "contracts": get_source_rows("contracts", contract_cases, "contract_id"),
        "invoices": union_by_name([contract_invoices, duplicates, originals]),
        "commissions": commissions,
        "commission_adjustments": get_source_rows(
            "commission_adjustments", overpayment_cases, "commission_id"
        ),
        "billing_adjustments": get_source_rows(
            "billing_adjustments", contract_cases, "contract_id"
        ),
    }


def _find_original_invoices(duplicates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each duplicate case to its original invoice's rows, if that invoice has another ID."""
    rebilled = (
        KeyBloomFilter(duplicates, BILL_KEY)
        .candidates(invoices)
        .groupBy(*hash_prefixed_keys(*BILL_KEY))
        .agg(
            F.min("invoice_id").alias("invoice_id"),
            F.max("invoice_id").alias("last_id"),
        )
        .filter("invoice_id != last_id")
    )
    bills = duplicates.select(*CASE_KEY, *BILL_KEY).distinct()
    case_keys = null_safe_join(bills, rebilled, BILL_KEY).filter(
        "invoice_id != entity_id"
    )
    case_keys = materialize(case_keys.select(*CASE_KEY, "invoice_id"), "originals")
    originals = KeyBloomFilter(case_keys, ["invoice_id"]).candidates(invoices)
    originals = split_join(
        originals, case_keys.select("invoice_id").distinct(), "invoice_id", "left_semi"
    )
    # One original may match many cases, and the skewed join can only be split if both sides are
    # materialized.
    return lookup_join(
        case_keys, materialize(originals, "original-rows"), "invoice_id", "inner"
    )
