"""Sampling and sketches for approximate aggregates and manual review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.catalog import SILENT_CHURN, UNDER_BILLING, LeakType
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.ordered import running_totals
from tieout.functions.draws import DEFAULT_SEED, Draw
from tieout.functions.money import money, sum_or_zero
from tieout.operators.billing import (
    billing_gap,
    billing_position,
    is_silent,
    is_underbilled,
)

# A sketch keeps 2^14 hashes, at most 128 KB: exact up to that many accounts, then within about 1%.
_SKETCH_LG_NOM_ENTRIES = 14


def sampled_billing_estimate(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    fraction: Decimal = Decimal("0.1"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate underbilling and silent churn, with standard errors, from a random contract sample.

    Sampling is keyed only on contract ID, so each table is filtered at scan time and unsampled
    rows are never shuffled. Totals are scaled up with the Horvitz-Thompson estimator.
    """
    is_sampled = Draw(seed, "billing sample", "contract_id").chance(float(fraction))
    samples = (table.filter(is_sampled) for table in (contracts, invoices, adjustments))
    weight = round(1 / fraction, 6)

    def estimate_leak(
        leak_type: LeakType, is_flagged: Column, impact: Column
    ) -> Column:
        flagged_impact = when(is_flagged, impact)
        sum_of_squares = zeroifnull(F.sum(flagged_impact * flagged_impact)).cast(
            "double"
        )
        return struct(
            lit(leak_type.name).alias("leak_type"),
            count("*").alias("sampled_contracts"),
            F.round(count_if(is_flagged) * weight)
            .cast("long")
            .alias("estimated_count"),
            money(sum_or_zero(flagged_impact) * weight).alias("estimated_impact"),
            sqrt(sum_of_squares * float(weight * (weight - 1))).alias("standard_error"),
        )

    estimates = array(
        estimate_leak(UNDER_BILLING, is_underbilled(config), billing_gap()),
        estimate_leak(SILENT_CHURN, is_silent(config), col("acv")),
    )
    return (
        billing_position(*samples, config)
        .agg(estimates.alias("rows"))
        .select(inline("rows"))
    )


def monetary_unit_sample(invoices: DataFrame, points: int = 1000) -> DataFrame:
    """Sample invoices at ``points`` evenly spaced offsets in their running total, ordered by ID."""
    amount = col("amount")
    invoices_with_totals = running_totals(
        invoices.filter(amount > 0)
        .select("invoice_id", "contract_id", "amount")
        .distinct(),
        keys=[],
        order=["invoice_id"],
        running={"running_amount": amount},
        overall={"total_amount": amount},
    )
    running_total = money(col("running_amount"))
    grand_total = money(col("total_amount"))

    def count_points_up_to(offset: Column) -> Column:
        # Point i is at (i - 1/2) * grand_total / points. Integer division keeps the count exact.
        return call_function(
            "div", offset * (2 * points) + grand_total, grand_total * 2
        )

    hit_count = count_points_up_to(running_total) - count_points_up_to(
        running_total - amount
    )
    return invoices_with_totals.select(
        "invoice_id",
        "contract_id",
        amount,
        running_total.alias("running_amount"),
        hit_count.cast("int").alias("hit_count"),
    ).filter(col("hit_count") > 0)


def billed_account_sketches(invoices: DataFrame) -> DataFrame:
    """Return the invoice row count and a theta sketch of billed accounts for each month.

    A theta sketch depends only on the set of input values, not on order or partitioning. IDs are
    hashed first because the sketch ignores empty strings.
    """
    return (
        invoices.dropna(subset=["account_id", "period_month"])
        .groupBy(trunc("period_month", "month").alias("billing_month"))
        .agg(
            count("*").alias("invoice_rows"),
            theta_sketch_agg(xxhash64("account_id"), _SKETCH_LG_NOM_ENTRIES).alias(
                "accounts"
            ),
        )
    )


def estimate_distinct_accounts() -> Column:
    """Return an aggregate estimating distinct accounts across ``billed_account_sketches`` rows."""
    return theta_sketch_estimate(theta_union_agg("accounts", _SKETCH_LG_NOM_ENTRIES))


def approx_billed_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct billed accounts from the sketches."""
    is_source_month = col("months_on") == 0
    monthly_estimate = theta_sketch_estimate("accounts")
    return (
        sketches.withColumn("months_on", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("billing_month", "months_on").alias("billing_month"))
        .agg(
            F.max(when(is_source_month, col("invoice_rows"))).alias("invoice_rows"),
            F.max(when(is_source_month, monthly_estimate)).alias("accounts_in_month"),
            estimate_distinct_accounts().alias("accounts_in_year"),
        )
        .filter(col("invoice_rows").isNotNull())
    )
