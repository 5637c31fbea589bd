"""Aggregate reports on findings: scorecards, rollups, exposure and worklists."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    grouping_id,
    lit,
    when,
    zeroifnull,
)

from tieout.catalog import (
    LEAK_TYPES,
    OVERSTATED_REVENUE,
    RECOVERABLE_CASH,
    REVENUE_AT_RISK,
)
from tieout.distributed.frames import literal_rows, union_by_name
from tieout.distributed.joins import null_safe_join
from tieout.distributed.ordered import running_totals
from tieout.functions.money import money, money_or_zero, total, sum_or_zero
from tieout.operators.findings import CASE_KEY, with_leak_count, aggregate_cases

EXPOSURE_COLUMNS = {
    RECOVERABLE_CASH: "recoverable_cash",
    OVERSTATED_REVENUE: "overstated_revenue",
    REVENUE_AT_RISK: "revenue_at_risk",
}
_CUBE_DIMENSIONS = ("segment", "industry", "country")


def leak_types(spark: SparkSession) -> DataFrame:
    """Return the six scored leak types with their impact classes."""
    rows = (
        {"leak_type": leak.name, "impact_class": leak.impact_class}
        for leak in LEAK_TYPES
    )
    return literal_rows(spark, rows, "leak_type string, impact_class string")


def leak_summary(findings: DataFrame) -> DataFrame:
    """Build the scorecard from individual or pre-aggregated findings.

    A leak type with no findings has a null ``euro_impact``.
    """
    return (
        union_by_name([with_leak_count(findings), leak_types(findings.sparkSession)])
        .groupBy("leak_type", "impact_class")
        .agg(
            zeroifnull(F.sum("leak_count")).alias("leak_count"),
            total("euro_impact").alias("euro_impact"),
        )
        .coalesce(1)
        .sortWithinPartitions("impact_class", "leak_type")
    )


def impact_rollup(**leaks_by_origin: DataFrame) -> DataFrame:
    """Roll up each named input's leak count and euro impact by type, by impact class and overall."""
    columns = ["leak_type", "impact_class", "leak_count", "euro_impact"]
    leaks = union_by_name(
        with_leak_count(df).select(lit(origin).alias("origin"), *columns)
        for origin, df in leaks_by_origin.items()
    )
    # Add a placeholder row per origin so that empty inputs still get a total.
    origin_rows = ({"origin": origin} for origin in leaks_by_origin)
    placeholders = literal_rows(leaks.sparkSession, origin_rows, "origin string")
    breakdown = (
        when(grouping("leak_type") == 0, "leak_type")
        .when(grouping("impact_class") == 0, "impact_class")
        .otherwise("total")
    )
    return (
        union_by_name(
            [leaks.fillna("unknown", ["leak_type", "impact_class"]), placeholders]
        )
        .groupingSets(
            [["origin", "leak_type"], ["origin", "impact_class"], ["origin"]],
            "origin",
            "leak_type",
            "impact_class",
        )
        .agg(
            breakdown.alias("breakdown"),
            zeroifnull(F.sum("leak_count")).alias("leak_count"),
            sum_or_zero("euro_impact").alias("euro_impact"),
        )
        .filter("leak_count > 0 OR breakdown = 'total'")
        .select(
            "origin",
            "breakdown",
            coalesce("leak_type", "impact_class", lit("all")).alias("group_name"),
            "leak_count",
            "euro_impact",
        )
    )


def exposure_by_class() -> list[Column]:
    """Return aggregate expressions that sum ``euro_impact`` into one column per impact class."""
    return [
        sum_or_zero(when(col("impact_class") == name, col("euro_impact"))).alias(column)
        for name, column in EXPOSURE_COLUMNS.items()
    ]


def account_leak_exposure(findings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate findings by account, with one total per impact class."""
    exposure = (
        findings.filter(col("account_id").isNotNull())
        .groupBy("account_id", "leak_type", "impact_class")
        .agg(count("*").alias("findings"), F.sum("euro_impact").alias("euro_impact"))
        .groupBy("account_id")
        .agg(
            F.sum("findings").alias("finding_count"),
            count("*").alias("leak_type_count"),
            *exposure_by_class(),
        )
    )
    return accounts.select("account_id", "account_name", "segment").join(
        exposure, "account_id", "right"
    )


def customer_leak_exposure(findings: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate exposure per group in ``account_groups``. An unknown account is its own group."""
    per_account = (
        findings.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(count("*").alias("findings"), *exposure_by_class())
    )
    return (
        per_account.join(groups, "account_id", "left")
        .groupBy(coalesce("group_id", "account_id").alias("group_id"))
        .agg(
            count("*").alias("leaking_accounts"),
            F.sum("findings").alias("finding_count"),
            *(total(column).alias(column) for column in EXPOSURE_COLUMNS.values()),
        )
    )


def leak_cube(findings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute leak totals per impact class for every combination of segment, industry and country.

    An account belongs to exactly one cell per grouping set. Pre-aggregating by account therefore
    replaces the distinct account count with a plain count, and only the aggregates are cubed.
    """
    per_account = findings.groupBy("impact_class", "account_id").agg(
        count("*").alias("findings"), F.sum("euro_impact").alias("euro_impact")
    )
    grouping_sets = [
        ["impact_class", *subset]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    return (
        per_account.join(accounts, "account_id", "left")
        .fillna("unknown", _CUBE_DIMENSIONS)
        .groupingSets(grouping_sets, "impact_class", *_CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("findings").alias("leak_count"),
            count("account_id").alias("account_count"),
            sum_or_zero("euro_impact").alias("euro_impact"),
        )
        .fillna("all", _CUBE_DIMENSIONS)
        .select(
            "impact_class",
            "rolled_up",
            *_CUBE_DIMENSIONS,
            "leak_count",
            "account_count",
            "euro_impact",
        )
    )


def recovery_worklist(
    findings: DataFrame, coverage: Decimal = Decimal("0.8")
) -> DataFrame:
    """Return the fewest cases, largest first, that reach ``coverage`` of each impact class total."""
    impact = col("euro_impact")
    ranked = running_totals(
        aggregate_cases(findings).filter(impact > 0),
        ["impact_class"],
        [impact.desc(), *CASE_KEY],
        running={"case_rank": lit(1), "running_impact": impact},
        overall={"class_impact": impact},
    )
    running_total = money(col("running_impact"))
    class_total = money(col("class_impact"))
    return ranked.filter(running_total - impact < class_total * coverage).select(
        "impact_class",
        "case_rank",
        *CASE_KEY,
        impact,
        running_total.alias("running_impact"),
        class_total.alias("class_impact"),
    )


def rep_scorecard(
    reps: DataFrame,
    opportunities: DataFrame,
    overpayments: DataFrame,
    attribution_gaps: DataFrame,
    stalled_deals: DataFrame,
) -> DataFrame:
    """Aggregate wins and findings per rep, ranked within each region by overpaid commission."""
    won_deals = opportunities.filter("is_won").withColumnRenamed(
        "amount", "euro_impact"
    )
    measures = [
        ("won_deals", "won_amount", won_deals),
        ("overpaid_count", "overpaid_amount", overpayments),
        ("gap_count", "gap_amount", attribution_gaps),
        ("stalled_count", "stalled_amount", stalled_deals),
    ]
    combined = union_by_name(
        df.select(
            "rep_id", lit(1).alias(count_col), col("euro_impact").alias(amount_col)
        )
        for count_col, amount_col, df in measures
    )
    measure_cols = combined.columns[1:]
    per_rep = combined.groupBy("rep_id").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    defaults = {}
    for count_col, amount_col, _ in measures:
        defaults |= {
            count_col: zeroifnull(count_col),
            amount_col: money_or_zero(amount_col),
        }
    scorecards = (
        reps.select("rep_id", "region")
        .join(per_rep, "rep_id", "left")
        .withColumns(defaults)
    )

    # Region has low cardinality and most reps tie at zero, so rank() would run in only a few tasks.
    numbered = running_totals(
        scorecards, ["region"], [desc("overpaid_amount"), "rep_id"], {"place": lit(1)}
    )
    rank_keys = ["region", "overpaid_amount"]
    ranks = numbered.groupBy(*rank_keys).agg(F.min("place").alias("overpaid_rank"))
    return null_safe_join(numbered.drop("place"), ranks, rank_keys)
