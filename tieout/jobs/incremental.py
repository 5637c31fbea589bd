"""Incrementally update stored tables, writing only what each batch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import null_safe_join
from tieout.distributed.scratch import temporary_table
from tieout.functions.money import sum_or_zero
from tieout.operators.bills import BILL_KEY
from tieout.operators.stages import dedup_stage_history
from tieout.sources.digests import content_digest
from tieout.sources.store import Append, TableStore, Upsert

BILLING_TOTALS = "billing_totals"
STAGE_INTERVALS = "stays"
_BILL_INDEX = "known_bills"


def apply_invoice_batch(
    store: TableStore, batch_id: str, invoices: DataFrame
) -> DataFrame:
    """Add a batch to the billed totals per contract, and return the stored totals.

    An index of previously seen bills detects duplicates across batches. The index, totals and list
    of applied batches are committed atomically, so a batch is applied exactly once even if it is
    replayed or interrupted. Reusing a batch ID with different invoices raises ``ValueError``.
    """
    metadata = store.notes(BILLING_TOTALS)
    applied_batches = metadata.get("batches", [])
    digests = metadata.get("digests", {})
    digest = content_digest(invoices.select(*BILL_KEY))
    if digests.get(batch_id, digest) != digest:
        raise ValueError(
            f"Batch {batch_id!r} is already in {store.folder}, with other invoices"
        )
    if batch_id in applied_batches:
        return store.read(BILLING_TOTALS)

    bills = invoices.dropna(subset="contract_id").groupBy(*BILL_KEY).count()
    seen_bills = bills.select(*BILL_KEY).limit(0)
    if applied_batches:
        # Semi-join first so that Spark can broadcast a small batch instead of shuffling the index.
        seen_bills = null_safe_join(store.read(_BILL_INDEX), bills, BILL_KEY, "semi")
    bills = null_safe_join(
        bills, seen_bills.withColumn("seen", lit(True)), BILL_KEY, "left"
    )

    with temporary_table(bills, "bills") as bills:
        is_new = col("seen").isNull()
        totals = bills.select(
            "contract_id",
            is_new.cast("long").alias("invoice_count"),
            (col("count") - is_new.cast("long")).alias("duplicate_rows"),
            when(is_new, col("amount")).alias("amount_billed"),
            col("period_month").alias("last_invoice_month"),
        )
        if applied_batches:
            affected_ids = bills.select("contract_id").distinct()
            existing_totals = store.read(BILLING_TOTALS).join(
                affected_ids, "contract_id", "semi"
            )
            totals = union_by_name([totals, existing_totals])
        totals = totals.groupBy("contract_id").agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("duplicate_rows").alias("duplicate_rows"),
            sum_or_zero("amount_billed").alias("amount_billed"),
            F.max("last_invoice_month").alias("last_invoice_month"),
        )
        store.commit(
            {
                _BILL_INDEX: Append(bills.filter(is_new).select(*BILL_KEY)),
                BILLING_TOTALS: Upsert(totals, ["contract_id"]),
            },
            batches=[*applied_batches, batch_id],
            digests={**digests, batch_id: digest},
        )
    return store.read(BILLING_TOTALS)


def upsert_stage_intervals(store: TableStore, history: DataFrame) -> DataFrame:
    """Upsert a stage history export into the stored stage intervals, and return them.

    Deduplication takes the maximum over an interval's versions, so exports may overlap, repeat or
    arrive out of order.
    """
    if STAGE_INTERVALS in store:
        incoming_ids = history.select("history_id").distinct()
        history = union_by_name(
            [
                history,
                store.read(STAGE_INTERVALS).join(incoming_ids, "history_id", "semi"),
            ]
        )
    store.commit(
        {STAGE_INTERVALS: Upsert(dedup_stage_history(history), ["history_id"])}
    )
    return store.read(STAGE_INTERVALS)
