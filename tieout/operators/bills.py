"""Deduplicate invoices into distinct bills without shuffling one row per invoice.

Subscriptions bill the same amount every month. Each such series is aggregated into one row with a
bitmap of billed months, where duplicates set the same bit. This is exact and several times cheaper
than ``distinct``. Series are keyed by amount as well as contract, which distributes a skewed
contract across partitions, and partial aggregation combines duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    explode,
    getbit,
    lit,
    nullifzero,
    pmod,
    sequence,
    shiftright,
    zeroifnull,
)

from tieout.functions.dates import month_number
from tieout.functions.money import total

# Deduplication key: invoices that match on these columns represent the same bill.
BILL_KEY = ("contract_id", "period_month", "amount")

# Each series covers a block of 2^6 = 64 months, so its bitmap fits in a long.
_BLOCK_BITS = 6


def billed_totals(invoices: DataFrame) -> DataFrame:
    """Return the deduplicated amount, last billed month and duplicate totals per contract ID."""
    bill_count = bit_count("months")
    duplicate_count = nullifzero(col("rows") - bill_count)
    return (
        _group_bill_series(invoices)
        .groupBy("contract_id")
        .agg(
            F.sum(col("amount") * bill_count).alias("amount_billed"),
            F.max("last_period").alias("last_invoice_month"),
            F.sum(duplicate_count).alias("copies"),
            total(col("amount") * duplicate_count).alias("copied_amount"),
        )
    )


def last_billed(invoices: DataFrame) -> DataFrame:
    """Return the last billed month per contract, which requires no deduplication."""
    return invoices.groupBy("contract_id").agg(
        F.max("period_month").alias("last_invoice_month")
    )


def distinct_bills(invoices: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the distinct combinations of the ``BILL_KEY`` and ``extra_keys`` columns."""
    last_month = month_number("last_period")
    month_span = zeroifnull(last_month - month_number("first_period"))
    return (
        _group_bill_series(invoices, *extra_keys)
        .withColumn("last_bit", _month_bit_index(last_month))
        .withColumn("back", explode(sequence(lit(0), month_span)))
        .filter(getbit("months", col("last_bit") - col("back")) == 1)
        .withColumn("period_month", add_months("last_period", -col("back")))
        .select(*extra_keys, *BILL_KEY)
    )


def _group_bill_series(invoices: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per series, grouping each day of month and null periods separately."""
    month = month_number("period_month")
    day = dayofmonth("period_month")
    block = shiftright(month, _BLOCK_BITS)
    month_mask = call_function(
        "shiftleft", lit(1).cast("long"), _month_bit_index(month)
    )
    return invoices.groupBy(*extra_keys, "contract_id", "amount", day, block).agg(
        bit_or(month_mask).alias("months"),
        count("*").alias("rows"),
        F.min("period_month").alias("first_period"),
        F.max("period_month").alias("last_period"),
    )


def _month_bit_index(month: Column) -> Column:
    return pmod(zeroifnull(month), lit(2**_BLOCK_BITS))
