"""Sales stage history analysis and stalled deal detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    year,
)

from tieout.catalog import CLOSING_STAGES, STAGE_AGE_EXCEEDED
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import first_match, hash_prefixed_keys
from tieout.distributed.ordered import with_next_value
from tieout.functions.dates import (
    calendar_diff,
    days_before,
    month_end,
    month_number,
    month_range,
    trailing_months,
)
from tieout.functions.money import sum_or_zero

STAY_ORDER = ("entered_at", "history_id")

# The latest version of a history record is the one that sorts last by these columns.
_VERSION_ORDER = ("exited_at", "entered_at", "stage", "opportunity_id")
_DWELL_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_DWELL_PERCENTILE_ACCURACY = 2_000


def is_working_stage() -> Column:
    """Return true if ``stage`` is not a closing stage, or null if ``stage`` is null."""
    return ~col("stage").isin(*CLOSING_STAGES)


def open_deals(opportunities: DataFrame) -> DataFrame:
    """Return open deals, dropping ``stage`` because the stage history is the source of truth."""
    return opportunities.filter(~col("is_closed")).drop("stage")


def current_stage(
    history: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return history records with a null ``exited_at`` and their age in days on the audit date."""
    return history.filter(col("exited_at").isNull()).select(
        "opportunity_id",
        "stage",
        "entered_at",
        days_before(config.as_of, "entered_at").alias("days_in_stage"),
    )


def in_progress_deals(current_stages: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Filter ``current_stage`` rows to working stages and join them to open deals."""
    return current_stages.filter(is_working_stage()).join(
        open_deals(opportunities), "opportunity_id"
    )


def stalled_deals(
    current_stages: DataFrame,
    opportunities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return open deals in one stage for over ``stall_days``, with the amount as ``euro_impact``."""
    return (
        in_progress_deals(current_stages, opportunities)
        .filter(col("entered_at") < config.as_of - timedelta(days=config.stall_days))
        .select(
            "opportunity_id",
            "account_id",
            "rep_id",
            "stage",
            "days_in_stage",
            col("amount").alias("euro_impact"),
            lit(STAGE_AGE_EXCEEDED).alias("reason_code"),
        )
    )


def dedup_stage_history(history: DataFrame) -> DataFrame:
    """Deduplicate stage history on ``history_id``, keeping the latest version.

    A record is exported while open and again after exit; the exited version takes precedence.
    """
    return (
        history.groupBy(*hash_prefixed_keys("history_id"))
        .agg(F.max(struct(*_VERSION_ORDER)).alias("final"))
        .select("history_id", "final.*")
        .select(*history.columns)
    )


def stage_history_faults(history: DataFrame) -> DataFrame:
    """Return stage intervals that are invalid or not contiguous with the deal's next interval."""
    intervals = with_next_value(
        dedup_stage_history(history),
        ["opportunity_id"],
        STAY_ORDER,
        "entered_at",
        sized_like=history,
    )
    entered_at = col("entered_at")
    exited_at = col("exited_at")
    # Intervals with a null entered_at sort first, so they never follow one with a non-null value.
    next_entered_at = when(entered_at.isNotNull(), col("next_entered_at"))
    fault = first_match(
        {
            "no_entry": entered_at.isNull(),
            "exit_before_entry": exited_at < entered_at,
            "left_open": exited_at.isNull() & next_entered_at.isNotNull(),
            "overlap": exited_at > next_entered_at,
            "gap": exited_at < next_entered_at,
            "no_current_stay": exited_at.isNotNull() & next_entered_at.isNull(),
        }
    )
    return intervals.select(
        "history_id",
        "opportunity_id",
        fault.alias("fault"),
        entered_at,
        exited_at,
        next_entered_at.alias("next_entered_at"),
    ).filter(col("fault").isNotNull())


def open_deal_snapshots(
    history: DataFrame,
    opportunities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    months: int = 24,
) -> DataFrame:
    """Build month-end snapshots of open and stalled deals by stage for the trailing ``months``.

    Only a deal's last stage interval in each month can appear in a snapshot. Keeping just those
    limits each deal's window partition to ``months`` rows, however often its stage changed.
    """
    period = trailing_months(config.as_of, months)
    entry_month = month_number("entered_at")
    latest_per_month = (
        dedup_stage_history(history)
        .filter(entry_month <= period[-1])
        .groupBy("opportunity_id", greatest(entry_month, lit(period[0])).alias("first"))
        .agg(F.max(struct(*STAY_ORDER, "stage", "exited_at")).alias("stay"))
        .select("opportunity_id", "first", "stay.*")
    )
    next_entry_month = lead("first").over(
        Window.partitionBy("opportunity_id").orderBy("first")
    )
    end_month_exclusive = least(
        next_entry_month, month_number("exited_at"), lit(period.stop)
    )
    is_stalled = datediff("month_end", "entered_at") > config.stall_days
    return (
        latest_per_month.withColumn("last", end_month_exclusive - 1)
        .filter(is_working_stage())
        .join(opportunities.select("opportunity_id", "amount"), "opportunity_id")
        .withColumn("month", explode(month_range(col("first"), col("last"))))
        .withColumn("month_end", month_end("month"))
        .groupBy("month_end", "stage")
        .agg(
            count("*").alias("open_deals"),
            sum_or_zero("amount").alias("open_amount"),
            count_if(is_stalled).alias("stalled_deals"),
            sum_or_zero(when(is_stalled, col("amount"))).alias("stalled_amount"),
        )
    )


def approx_stage_dwell(history: DataFrame) -> DataFrame:
    """Estimate dwell time percentiles in days for completed intervals, by stage and entry year."""
    dwell_days = calendar_diff("day", "entered_at", "exited_at")
    quantiles = percentile_approx(
        dwell_days, list(_DWELL_QUANTILES.values()), _DWELL_PERCENTILE_ACCURACY
    )
    return (
        history.filter(col("stage").isNotNull() & (dwell_days >= 0))
        .distinct()
        .groupBy("stage", year("entered_at").alias("entry_year"))
        .agg(count("*").alias("stay_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(_DWELL_QUANTILES)}
        )
        .drop("quantiles")
    )
