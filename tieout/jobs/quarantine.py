"""Validate invoices before the audit and quarantine invalid rows with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tieout.distributed.frames import map_concurrently
from tieout.jobs.verdict import AuditFailed
from tieout.operators.invoices import validate_invoices
from tieout.sources.store import TableStore

ACCEPTED = "accepted_invoices"
QUARANTINED = "quarantined_invoices"


@dataclass(frozen=True)
class ScreenedInvoices:
    """The accepted and quarantined tables, which together contain every input row exactly once."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_invoices(
    invoices: DataFrame, contracts: DataFrame, store: TableStore
) -> ScreenedInvoices:
    """Write valid and invalid rows in one pass, reconcile row counts, and commit both tables."""
    validated = validate_invoices(invoices, contracts)
    target_table = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    columns = {ACCEPTED: invoices.columns, QUARANTINED: validated.columns}
    staged_writes = store.draft_split(validated, target_table, columns)

    dfs = {name: staged.rows for name, staged in staged_writes.items()} | {
        "input": invoices
    }
    row_counts = map_concurrently(store.spark, lambda name: dfs[name].count(), dfs)
    if row_counts[ACCEPTED] + row_counts[QUARANTINED] != row_counts["input"]:
        raise AuditFailed(
            f"The written invoices do not add up to the input: {row_counts}"
        )
    store.commit(staged_writes)
    return ScreenedInvoices(dfs[ACCEPTED], dfs[QUARANTINED])
