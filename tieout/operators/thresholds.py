"""Early warnings for upcoming threshold breaches, and threshold sensitivity analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tieout import catalog
from tieout.catalog import LeakType
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import literal_array, union_by_name
from tieout.functions.money import total
from tieout.operators import billing, bills, commissions, stages
from tieout.operators.findings import Detectors
from tieout.operators.reports import leak_types
from tieout.sources.staging import Tables

DEFAULT_SETTINGS = {
    "stall_days": (30, 60, 100, 150, 300),
    "churn_days": (30, 60, 90, 120, 180),
    "tolerance": (0, 1, 10, 100, 1000),
}
_SCENARIO_KEY = ("parameter", "setting")


def early_warnings(
    contracts: DataFrame,
    invoices: DataFrame,
    history: DataFrame,
    opportunities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    horizon_days: int = 45,
) -> DataFrame:
    """Return contracts and deals that will be flagged within ``horizon_days`` if nothing changes."""

    def build_warning_columns(leak: LeakType, impact_col: str) -> list[Column | str]:
        return [
            lit(leak.name).alias("leak_type"),
            col(leak.entity_key).alias("entity_id"),
            "account_id",
            "breach_date",
            datediff("breach_date", lit(config.as_of)).alias("days_left"),
            col(impact_col).alias("euro_impact"),
        ]

    churn_warnings = (
        contracts.filter(billing.is_live(config.as_of))
        .join(bills.last_billed(invoices), "contract_id")
        .withColumn(
            "breach_date", date_add("last_invoice_month", config.churn_days + 1)
        )
        .filter(col("breach_date") < col("end_date"))
        .select(build_warning_columns(catalog.SILENT_CHURN, "acv"))
    )
    stall_warnings = (
        stages.current_stage(history, config)
        .filter(stages.is_working_stage())
        .groupBy("opportunity_id")
        .agg(date_add(F.min("entered_at"), config.stall_days + 1).alias("breach_date"))
        .join(stages.open_deals(opportunities), "opportunity_id")
        .select(build_warning_columns(catalog.STALLED_DEAL, "amount"))
    )
    return union_by_name([churn_warnings, stall_warnings]).filter(
        col("days_left").between(1, horizon_days)
    )


def threshold_sensitivity(
    tables: Tables,
    config: AuditConfig = DEFAULT_CONFIG,
    settings: Mapping[str, Sequence[int]] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the scorecard for each threshold setting, varying one threshold at a time.

    The reconciliations do not depend on the thresholds and run once. Their rows are exploded by
    scenario after the last join and partially aggregated in the same task, so extra settings do not
    add a shuffle.
    """
    scenarios = _build_scenarios(config, settings)
    detectors = Detectors(tables, config)

    def explode_scenarios(df: DataFrame, *contributions: Column) -> DataFrame:
        return df.select("*", inline(scenarios)).select(
            *_SCENARIO_KEY, inline(array(*contributions))
        )

    tolerance = col("tolerance")
    churn_days = col("churn_days")
    is_underbilled = billing.is_underbilled(config, col("gap"), tolerance, churn_days)
    contribution_dfs = [
        explode_scenarios(
            detectors.all_positions.withColumn("gap", billing.billing_gap()),
            _scorecard_contribution(catalog.UNDER_BILLING, is_underbilled, "gap"),
            _scorecard_contribution(
                catalog.SILENT_CHURN, billing.is_silent(config, churn_days), "acv"
            ),
            _scorecard_contribution(
                catalog.DUPLICATE, col("copies") > 0, "copied_amount", col("copies")
            ),
        ),
        explode_scenarios(
            detectors.priced_payouts,
            _scorecard_contribution(
                catalog.OVERPAYMENT,
                commissions.is_overpaid(tolerance),
                "unexplained_variance",
            ),
        ),
        explode_scenarios(
            stages.in_progress_deals(detectors.current_stage, tables["opportunities"]),
            _scorecard_contribution(
                catalog.STALLED_DEAL, col("days_in_stage") > col("stall_days"), "amount"
            ),
        ),
        explode_scenarios(
            detectors.detect(catalog.ATTRIBUTION_GAP),
            _scorecard_contribution(catalog.ATTRIBUTION_GAP, lit(True), "euro_impact"),
        ),
    ]
    placeholders = leak_types(contribution_dfs[0].sparkSession).select(
        "leak_type", inline(scenarios)
    )
    return (
        union_by_name([*contribution_dfs, placeholders])
        .dropna(subset="leak_type")
        .groupBy(*_SCENARIO_KEY, "leak_type")
        .agg(
            zeroifnull(F.sum("leak_count")).alias("leak_count"),
            total("euro_impact").alias("euro_impact"),
        )
    )


def _build_scenarios(
    config: AuditConfig, settings: Mapping[str, Sequence[int]]
) -> Column:
    """Build an array with one struct per setting: the varied parameter and all threshold values."""
    unknown = sorted(set(settings) - set(DEFAULT_SETTINGS))
    if unknown:
        raise ValueError(f"Not a threshold: {', '.join(unknown)}")
    baseline = {name: getattr(config, name) for name in DEFAULT_SETTINGS}
    return literal_array(
        (
            {"parameter": name, "setting": value, **baseline, name: value}
            for name, values in settings.items()
            for value in values
        ),
        "parameter string, setting int, stall_days int, churn_days int, tolerance decimal(24,8)",
    )


def _scorecard_contribution(
    leak: LeakType, is_flagged: Column, impact_col: str, count: Column | int = 1
) -> Column:
    """Return a row's scorecard contribution as a struct, or null if the row is not flagged."""
    contribution = struct(
        lit(leak.name).alias("leak_type"),
        lit(count).cast("long").alias("leak_count"),
        col(impact_col).alias("euro_impact"),
    )
    return when(is_flagged, contribution)
