"""Match orphan invoices, whose contract id is missing or mistyped, to contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    trim,
    when,
)

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import first_match
from tieout.distributed.joins import lookup_join, null_safe_join, salted_join
from tieout.functions.dates import month_number
from tieout.functions.text import lower_ascii
from tieout.operators.billing_months import monthly_billing_reconciliation

_CHARGE_KEY = ("account_id", "month", "cents")


def orphan_invoices(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return distinct invoices whose ``contract_id`` has no exact match in ``contracts``."""
    contract_ids = contracts.select("contract_id", lit(True).alias("known"))
    joined = salted_join(invoices, contract_ids, "contract_id", "invoice_id", "left")
    return joined.filter(col("known").isNull()).select(*invoices.columns).distinct()


def propose_contracts(
    orphans: DataFrame,
    contracts: DataFrame,
    invoices: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Propose a contract for each orphan invoice that has exactly one candidate.

    Candidates are matched on the trimmed, lowercased contract id. If there are none, fall back to
    contracts on the same account that are missing an invoice for that month, with an amount due
    within the tolerance of the orphan's amount.
    """
    normalised_id = lower_ascii(trim("contract_id"))
    id_lookup = contracts.groupBy(normalised_id.alias("loose_id")).agg(
        struct(count("*").alias("count"), F.min("contract_id").alias("id")).alias(
            "by_id"
        )
    )
    orphans = orphans.withColumns(
        {"loose_id": normalised_id, **_charge_key_columns("amount")}
    )
    schedule_matches = _match_unbilled_contracts(orphans, contracts, invoices, config)
    joined = null_safe_join(
        lookup_join(orphans, id_lookup, "loose_id"),
        schedule_matches,
        _CHARGE_KEY,
        "left",
    )

    candidates = coalesce("by_id", "by_schedule")
    outcome = first_match(
        {
            "unmatched": candidates.isNull(),
            "ambiguous": candidates["count"] > 1,
            "by_id": col("by_id").isNotNull(),
        }
    ).otherwise("by_schedule")
    return joined.select(
        "invoice_id",
        "contract_id",
        "amount",
        outcome.alias("outcome"),
        when(candidates["count"] == 1, candidates["id"]).alias("proposed_contract_id"),
    )


def _match_unbilled_contracts(
    orphans: DataFrame, contracts: DataFrame, invoices: DataFrame, config: AuditConfig
) -> DataFrame:
    """Find unbilled contracts within the tolerance for each orphan's account, month and amount.

    Both sides are reduced to distinct amounts and joined on tolerance-sized amount bands. This
    bounds the join fan-out per amount, even for a skewed account with a third of all contracts.
    """
    tol_cents = int(config.tolerance * 100)
    width = tol_cents + 1
    unbilled = (
        monthly_billing_reconciliation(contracts, invoices, config)
        .filter(col("outcome") == "missing")
        .join(contracts.select("contract_id", "account_id"), "contract_id")
        .withColumns(_charge_key_columns("amount_due"))
        .groupBy("account_id", "month", col("cents").alias("due"))
        .agg(count("*").alias("count"), F.min("contract_id").alias("id"))
        .withColumn("band", expr(f"due div {width}"))
    )
    bands = expr(
        f"sequence((cents - {tol_cents}) div {width}, (cents + {tol_cents}) div {width})"
    )
    return (
        orphans.select(*_CHARGE_KEY)
        .distinct()
        .withColumn("band", explode(bands))
        .join(unbilled, ["account_id", "month", "band"])
        .filter(F.abs(col("due") - col("cents")) <= tol_cents)
        .groupBy(*_CHARGE_KEY)
        .agg(
            struct(F.sum("count").alias("count"), F.min("id").alias("id")).alias(
                "by_schedule"
            )
        )
    )


def _charge_key_columns(amount_col: str) -> dict[str, Column]:
    return {
        "month": month_number("period_month"),
        "cents": (col(amount_col) * 100).cast("long"),
    }
