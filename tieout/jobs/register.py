"""A persistent findings register that tracks each case across audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tieout.distributed.frames import first_match, literal_rows
from tieout.operators.findings import CASE_KEY, aggregate_cases
from tieout.operators.quality import EVENT_DATES
from tieout.sources.staging import Tables
from tieout.sources.store import TableStore

REGISTER = "findings_register"

_FIELDS = (
    "leak_type string, entity_id string, case_state string, first_seen date, last_seen date,"
    " previous_impact decimal(18,2), current_impact decimal(18,2)"
)
# Posted transactions are immutable, so filtering by date gives an exact point-in-time view.
_TRANSACTION_TABLES = (
    "invoices",
    "commissions",
    "commission_adjustments",
    "billing_adjustments",
)


def filter_tables_as_of(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the tables, excluding invoices, commissions and adjustments dated after ``as_of``."""
    filtered = dict(tables)
    for table in _TRANSACTION_TABLES:
        event_date = col(EVENT_DATES[table])
        filtered[table] = tables[table].filter(
            event_date.isNull() | (event_date <= as_of)
        )
    return filtered


def merge_findings(
    store: TableStore, findings: DataFrame, audit_date: date
) -> DataFrame:
    """Merge an audit's findings into the stored register, and return the register.

    A case is 'new' if the previous audit did not flag it, 'open' if both audits did, and 'resolved'
    once it is no longer flagged. Merging the latest audit again is a no-op; merging an older one
    raises ``ValueError``.
    """
    last_audit_date = store.notes(REGISTER).get("audit_date")
    if last_audit_date == audit_date.isoformat():
        return store.read(REGISTER)
    if last_audit_date and last_audit_date > audit_date.isoformat():
        raise ValueError(
            f"The register already holds the later audit of {last_audit_date}"
        )

    existing = (
        store.read(REGISTER)
        if last_audit_date
        else literal_rows(store.spark, [], _FIELDS)
    )
    flagged = aggregate_cases(findings).withColumn("seen", lit(audit_date))
    state = first_match(
        {"resolved": col("seen").isNull(), "open": col("case_state") != "resolved"}
    ).otherwise("new")
    merged = existing.join(flagged, list(CASE_KEY), "full").select(
        *CASE_KEY,
        state.alias("case_state"),
        coalesce("first_seen", "seen").alias("first_seen"),
        coalesce("seen", "last_seen").alias("last_seen"),
        col("current_impact").alias("previous_impact"),
        col("euro_impact").alias("current_impact"),
    )
    return store.replace(REGISTER, merged, audit_date=audit_date.isoformat())
