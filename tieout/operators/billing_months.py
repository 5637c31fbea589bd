"""Monthly billing reconciliation, gap detection and revenue leakage trends.

Invoices are pre-aggregated to one row per contract and month before being collected per contract,
so array and window partition sizes scale with the number of months, not the number of invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    size,
    sort_array,
    trunc,
    when,
)

from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import first_match, union_by_name
from tieout.distributed.scratch import materialize
from tieout.distributed.sizing import sized_tasks
from tieout.functions.dates import (
    month_end,
    month_number,
    month_range,
    month_start,
    trailing_months,
)
from tieout.functions.money import money, money_or_zero, prorate, sum_or_zero
from tieout.operators.billing import billing_schedule, due_month_bounds
from tieout.operators.bills import BILL_KEY, distinct_bills


def monthly_billing_reconciliation(
    contracts: DataFrame, invoices: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the contract months where due and billed amounts differ. Credits are not netted."""
    valid_contracts = contracts.dropna(subset=["start_date", "acv"])
    with sized_tasks(
        billing_schedule(valid_contracts, config), invoices
    ) as num_partitions:
        # Each contract explodes into one row per month, so keep the input partitions small.
        repartitioned = valid_contracts.repartition(num_partitions, "contract_id")
        return materialize(
            _monthly_differences(repartitioned, invoices, config), "billing-differences"
        )


def _monthly_differences(
    contracts: DataFrame, invoices: DataFrame, config: AuditConfig
) -> DataFrame:
    schedule = billing_schedule(contracts, config).drop("account_id")
    bills = distinct_bills(invoices.dropna(subset=BILL_KEY)).withColumn(
        "period_month", trunc("period_month", "month")
    )
    difference = money(money_or_zero("due") - money_or_zero("billed"))
    outcome = first_match(
        {
            "not_due": col("due").isNull(),
            "missing": col("billed").isNull(),
            "short": difference > 0,
        }
    ).otherwise("over")
    return (
        union_by_name([schedule, bills])
        .groupBy("contract_id", "period_month")
        .agg(F.sum("amount_due").alias("due"), F.sum("amount").alias("billed"))
        .filter(F.abs(difference) > config.tolerance)
        .join(contracts.select("contract_id"), "contract_id")
        .select(
            "contract_id",
            "period_month",
            money_or_zero("due").alias("amount_due"),
            money_or_zero("billed").alias("amount_billed"),
            difference.alias("difference"),
            outcome.alias("outcome"),
        )
    )


def billing_gap_runs(
    contracts: DataFrame, invoices: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find runs of consecutive unbilled due months and classify them by position in the term."""
    billed_months = invoices.groupBy("contract_id").agg(
        collect_set(month_number("period_month")).alias("billed")
    )
    first_due, last_due = due_month_bounds(config.as_of)
    first = col("first_due")
    last = col("last_due")

    # Add a sentinel month on each side of the term so that every gap has two boundaries.
    in_term = F.filter(
        coalesce("billed", array()), lambda month: month.between(first, last)
    )
    boundaries = sort_array(concat(in_term, array(first - 1, last + 1)))
    num_pairs = size("posts") - 1
    boundary_pairs = arrays_zip(
        F.slice("posts", 1, num_pairs), F.slice("posts", 2, num_pairs)
    )

    lower_bound = col("before")
    upper_bound = col("after")
    gap_months = upper_bound - lower_bound - 1
    gap_kind = first_match(
        {
            "never_billed": (lower_bound < first) & (upper_bound > last),
            "stopped": upper_bound > last,
            "late_start": lower_bound < first,
        }
    ).otherwise("paused")
    return (
        contracts.withColumns({"first_due": first_due, "last_due": last_due})
        .filter(first <= last)
        .join(billed_months, "contract_id", "left")
        .withColumn("posts", boundaries)
        .select("*", inline(boundary_pairs).alias("before", "after"))
        .filter(gap_months > 0)
        .select(
            "contract_id",
            month_start(lower_bound + 1).alias("first_month"),
            month_start(upper_bound - 1).alias("last_month"),
            gap_months.alias("gap_months"),
            prorate(col("acv"), gap_months).alias("amount_missed"),
            gap_kind.alias("gap_kind"),
        )
    )


def billing_leak_trend(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    months: int = 24,
) -> DataFrame:
    """Compute a point-in-time billing audit for each recent month end.

    Each bill and credit is assigned to the month it was first issued or approved, so all snapshots
    share one scan of the invoices. Contract status is ignored because it has no history.
    """
    with sized_tasks(contracts, invoices, adjustments):
        trend = _replay_audits(contracts, invoices, adjustments, config, months)
        return materialize(trend, "leak-trend")


def _replay_audits(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    config: AuditConfig,
    months: int,
) -> DataFrame:
    audit_months = trailing_months(config.as_of, months)
    valid_contracts = contracts.dropna(subset=["start_date", "end_date"])
    first_month = month_number("start_date")
    live_months = month_range(
        greatest("known", first_month),
        least("next_known", month_number("end_date"), lit(audit_months.stop)) - 1,
    )
    days_since_billed = datediff(month_end("month"), "last_period")
    amount_expected = prorate(col("acv"), col("month") - first_month + 1)
    snapshots = (
        _build_position_history(valid_contracts, invoices, adjustments, audit_months)
        .join(valid_contracts, "contract_id")
        .withColumn("month", explode(live_months))
        .select(
            "month",
            "acv",
            coalesce(days_since_billed > config.churn_days, lit(False)).alias("stale"),
            (amount_expected - col("settled")).alias("gap"),
        )
    )

    is_stale = col("stale")
    is_underbilled = ~is_stale & (col("gap") > config.tolerance)
    month_spine = contracts.sparkSession.range(
        audit_months.start, audit_months.stop, 1, 1
    )
    return (
        union_by_name(
            [snapshots, month_spine.select(col("id").cast("int").alias("month"))]
        )
        .groupBy(month_end("month").alias("audit_date"))
        .agg(
            count(is_stale).alias("live_count"),
            sum_or_zero("acv").alias("live_acv"),
            count_if(is_stale).alias("stale_count"),
            sum_or_zero(when(is_stale, col("acv"))).alias("stale_acv"),
            count_if(is_underbilled).alias("underbilled_count"),
            sum_or_zero(when(is_underbilled, col("gap"))).alias("underbilled_amount"),
        )
    )


def _build_position_history(
    contracts: DataFrame,
    invoices: DataFrame,
    adjustments: DataFrame,
    audit_months: range,
) -> DataFrame:
    """Return each contract's cumulative positions, valid for months ``[known, next_known)``."""

    def effective_month(date_col: str) -> Column:
        return greatest(month_number(date_col), lit(audit_months[0])).alias("known")

    bills = (
        invoices.filter(col("invoice_date").isNotNull())
        .groupBy(*BILL_KEY)
        .agg(F.min("invoice_date").alias("issued"))
        .select(*BILL_KEY, effective_month("issued"))
    )
    credits = adjustments.filter(col("approved_date").isNotNull()).select(
        "contract_id",
        col("adjustment_amount").alias("amount"),
        effective_month("approved_date"),
    )
    contract_starts = contracts.select("contract_id", effective_month("start_date"))

    contract_window = Window.partitionBy("contract_id").orderBy("known")
    cumulative_window = contract_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_by_name([bills, credits, contract_starts])
        .filter(col("known") < audit_months.stop)
        .groupBy("contract_id", "known")
        .agg(
            sum_or_zero("amount").alias("settled"),
            F.max("period_month").alias("last_period"),
        )
        .withColumns(
            {
                "settled": F.sum("settled").over(cumulative_window),
                "last_period": F.max("last_period").over(cumulative_window),
                "next_known": lead("known").over(contract_window),
            }
        )
    )
