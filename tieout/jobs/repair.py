"""Reassign orphan invoices to contracts to distinguish booking errors from real revenue leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.hot_groups import split_join
from tieout.distributed.joins import lookup_join
from tieout.distributed.scratch import temporary_table
from tieout.operators.billing import billing_position, has_finding
from tieout.operators.orphans import orphan_invoices, propose_contracts
from tieout.sources.store import Replace, TableStore

REPAIRED = "repaired_invoices"
REPAIRS = "invoice_repairs"
_PROPOSED_CONTRACT_COLUMN = "proposed_contract_id"


def repair_orphans(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    store: TableStore,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write a repaired copy of the invoices and the repairs in one commit, and return the repairs.

    ``finding_cleared`` is true when the proposed contract has a billing finding on the original
    invoices and none on the repaired ones.
    """

    def find_flagged_contracts(invoices_df: DataFrame) -> DataFrame:
        position = billing_position(contracts, invoices_df, adjustments, config)
        return position.filter(has_finding(config)).select(
            col("contract_id").alias(_PROPOSED_CONTRACT_COLUMN)
        )

    with (
        temporary_table(orphan_invoices(invoices, contracts), "orphans") as orphans,
        temporary_table(
            propose_contracts(orphans, contracts, invoices, config), "links"
        ) as proposals,
    ):
        updates = proposals.select("invoice_id", _PROPOSED_CONTRACT_COLUMN).dropna()
        updated_invoices = split_join(invoices, updates, "invoice_id").withColumn(
            "contract_id", coalesce(_PROPOSED_CONTRACT_COLUMN, "contract_id")
        )
        repaired = store.draft(REPAIRED, updated_invoices.select(*invoices.columns))
        cleared = find_flagged_contracts(invoices).join(
            find_flagged_contracts(repaired.rows), _PROPOSED_CONTRACT_COLUMN, "anti"
        )
        repairs = lookup_join(
            proposals,
            cleared.withColumn("finding_cleared", lit(True)),
            _PROPOSED_CONTRACT_COLUMN,
        )
        store.commit({REPAIRED: repaired, REPAIRS: Replace(repairs.fillna(False))})
    return store.read(REPAIRS)
