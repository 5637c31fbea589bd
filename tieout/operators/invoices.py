"""Invoice-level checks: duplicates, near duplicates, and validation against contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    dayofmonth,
    explode,
    expr,
    lag,
    last_day,
    lead,
    least,
    lit,
    struct,
    transform,
    trunc,
)

from tieout.catalog import DUPLICATE_BILLING
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import explode_matches, first_match, hash_prefixed_keys
from tieout.distributed.joins import salted_join
from tieout.distributed.ordered import drop_first_per_group, with_row_number
from tieout.functions.dates import month_number
from tieout.functions.money import money
from tieout.functions.text import empty_to_null
from tieout.operators.bills import BILL_KEY

# Amount band width as a multiple of the tolerance. Only invoices near a boundary are replicated.
_BAND_WIDTH = 50


def rank_invoices(
    invoices: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add ``rn``, the row number per ``BILL_KEY`` ordered by invoice id. The original is row 1."""
    return with_row_number(invoices, BILL_KEY, ["invoice_id"], "rn", sized_like)


def dedup_invoices(invoices: DataFrame) -> DataFrame:
    """Deduplicate invoices on ``BILL_KEY``, keeping the row with the lowest invoice id.

    Partial aggregation removes duplicates within each partition before the shuffle.
    """
    original = F.min(struct("invoice_id", "account_id", "invoice_date")).alias(
        "original"
    )
    return (
        invoices.groupBy(*hash_prefixed_keys(*BILL_KEY))
        .agg(original)
        .select("original.*", *BILL_KEY)
        .select(*invoices.columns)
    )


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return all but the first invoice per ``BILL_KEY``, with the amount as ``euro_impact``."""
    return drop_first_per_group(invoices, BILL_KEY, "invoice_id").select(
        "invoice_id",
        "contract_id",
        "account_id",
        "period_month",
        col("amount").alias("euro_impact"),
        lit(DUPLICATE_BILLING).alias("reason_code"),
    )


def near_duplicate_invoices(
    invoices: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find invoices within the tolerance of a lower-id invoice for the same contract and month.

    Each is matched to the invoice closest in amount, with ties broken by lowest id. Rows for each
    contract and month are partitioned into overlapping amount bands. After deduplication, a band
    holds at most one row per cent value and day regardless of contract size, and the range frame
    covers only amounts within the tolerance.
    """
    tol_cents = int(config.tolerance * 100)
    width = max(1, tol_cents) * _BAND_WIDTH
    cents = col("cents")
    bands = expr(
        f"sequence((cents - {tol_cents}) div {width}, (cents + {tol_cents}) div {width})"
    )
    banded = (
        invoices.dropna(subset=BILL_KEY)
        .groupBy(*hash_prefixed_keys(*BILL_KEY))
        .agg(F.min("invoice_id").alias("invoice_id"))
        .withColumns(
            {
                "month": month_number("period_month"),
                "cents": (col("amount") * 100).cast("long"),
            }
        )
        .withColumn("band", explode(bands))
    )

    window = Window.partitionBy(
        *hash_prefixed_keys("contract_id", "month", "band")
    ).orderBy("cents")
    min_diff = least(cents - lag(cents).over(window), lead(cents).over(window) - cents)
    candidates = collect_list(struct("invoice_id", "amount", "cents")).over(
        window.rangeBetween(-tol_cents, tol_cents)
    )
    best_match = array_min(
        transform(
            F.filter(
                "in_reach", lambda candidate: candidate.invoice_id < col("invoice_id")
            ),
            lambda candidate: struct(
                F.abs(candidate.cents - cents), candidate.alias("invoice")
            ),
        )
    ).invoice
    return (
        banded.withColumn("closest", min_diff)
        .filter(col("closest") <= tol_cents)
        .withColumn("in_reach", candidates)
        .filter(f"band = cents div {width}")
        .withColumn("partner", best_match)
        .filter(col("partner").isNotNull())
        .select(
            "invoice_id",
            col("partner.invoice_id").alias("matched_invoice_id"),
            *BILL_KEY,
            money(col("amount") - col("partner.amount")).alias("difference"),
        )
    )


def invoices_outside_contract(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per invoice and failed check against its contract's term or account."""
    terms = contracts.select(
        "contract_id",
        col("account_id").alias("contract_account"),
        trunc("start_date", "month").alias("first_day"),
        last_day("end_date").alias("last_day"),
        col("status").alias("contract_status"),
    )
    checks = {
        "before_start": col("period_month") < col("first_day"),
        "after_end": col("period_month") > col("last_day"),
        "other_account": col("account_id") != col("contract_account"),
    }
    # Deduplicate redelivered rows last, so distinct() shuffles only the few rows that fail a check.
    return (
        explode_matches(
            salted_join(invoices, terms, "contract_id", "invoice_id"), checks, "fault"
        )
        .select("invoice_id", "fault", *BILL_KEY, "contract_status")
        .distinct()
    )


def validate_invoices(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation rule that a row fails, or null if the row is valid."""
    contract_ids = contracts.select("contract_id", lit(True).alias("known"))
    reason = first_match(
        {
            "missing_contract": empty_to_null("contract_id").isNull(),
            "unknown_contract": col("known").isNull(),
            "missing_period": col("period_month").isNull(),
            "mid_month_period": dayofmonth("period_month") != 1,
            "missing_amount": col("amount").isNull(),
            "missing_date": col("invoice_date").isNull(),
        }
    )
    joined = salted_join(invoices, contract_ids, "contract_id", "invoice_id", "left")
    return joined.select(*invoices.columns, reason.alias("reason"))
