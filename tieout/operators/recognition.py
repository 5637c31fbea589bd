"""Revenue recognition for the monthly close, reconciled against invoiced amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.functions.dates import month_end, month_number, month_range, trailing_months
from tieout.functions.money import exact_share, money, money_or_zero
from tieout.operators.invoices import dedup_invoices

_WIDE_MONEY_TYPE = "decimal(30,2)"


def revenue_recognition(
    contracts: DataFrame, invoices: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute revenue and the deferred or unbilled balance per contract and closed month.

    Revenue is recognised on a straight-line basis from the start date (inclusive) to the end date
    (exclusive). Monthly revenue is derived from the rounded cumulative amount, so rounding errors
    do not accumulate over the term. Rows continue past the end date while invoices are still issued.

    Invoices are pre-aggregated by month, so each contract's array has at most one entry per month.
    """
    monthly_billings = (
        dedup_invoices(invoices.dropna(subset=["contract_id", "amount"]))
        .filter(col("invoice_date") <= config.as_of)
        .groupBy("contract_id", month_number("invoice_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy("contract_id")
        .agg(collect_list(struct("month", "amount")).alias("issued"))
    )
    (last_closed,) = trailing_months(config.as_of, 1)
    last_active = greatest(month_number("end_date"), array_max("issued.month"))
    months = month_range(
        month_number("start_date"), least(last_active, lit(last_closed))
    )

    month = col("month")
    earned = col("earned_to_date")
    billed = col("billed_to_date")
    cumulative_billed = aggregate(
        F.filter("issued", lambda entry: entry.month <= month),
        lit(0).cast(_WIDE_MONEY_TYPE),
        lambda acc, entry: (acc + entry.amount).cast(_WIDE_MONEY_TYPE),
    )
    return (
        contracts.filter(
            "acv IS NOT NULL AND term_months > 0 AND end_date > start_date"
        )
        .join(monthly_billings, "contract_id", "left")
        .withColumn("month", explode(months))
        .withColumn("earned_to_date", _cumulative_revenue(month))
        .withColumn("billed_to_date", money_or_zero(cumulative_billed))
        .select(
            "contract_id",
            month_end(month).alias("month_end"),
            money(earned - _cumulative_revenue(month - 1)).alias("revenue"),
            earned,
            billed,
            money(greatest(billed - earned, lit(0))).alias("deferred_revenue"),
            money(greatest(earned - billed, lit(0))).alias("unbilled_revenue"),
        )
    )


def _cumulative_revenue(month: Column) -> Column:
    term_days = datediff("end_date", "start_date").cast("long")
    days_elapsed = greatest(datediff(month_end(month), "start_date") + 1, lit(0))
    days_earned = least(days_elapsed, term_days)
    return exact_share(col("acv"), days_earned * col("term_months"), term_days * 12)
