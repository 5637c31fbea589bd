"""Marketing attribution: match opportunities to leads and report unattributed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    last,
    lit,
    nvl2,
    struct,
    trim,
    when,
    zeroifnull,
)

from tieout.catalog import LEAD_DANGLING, LEAD_MISSING
from tieout.distributed.frames import union_by_name
from tieout.distributed.joins import lookup_join
from tieout.functions.money import sum_or_zero
from tieout.functions.text import empty_to_null, lower_ascii


def attribution_gaps(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Return won deals with a null or dangling ``lead_id``, using the deal amount as the impact."""
    lead_ids = leads.select("lead_id").distinct()
    return lookup_join(
        opportunities.filter("is_won"), lead_ids, "lead_id", "left_anti"
    ).select(
        "opportunity_id",
        "account_id",
        "rep_id",
        "lead_id",
        col("amount").alias("euro_impact"),
        nvl2("lead_id", lit(LEAD_DANGLING), lit(LEAD_MISSING)).alias("reason_code"),
    )


def attribution_repair(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Propose the account's latest prior unreferenced lead for each attribution gap.

    This is an as-of join. Deals and leads are unioned and aggregated to one row per account and
    day, so window partition size is bounded by the number of days, even for skewed accounts.
    """
    lead_ids = leads.select("lead_id").distinct()
    gaps = lookup_join(opportunities.filter("is_won"), lead_ids, "lead_id", "left_anti")
    unmatched_leads = lookup_join(
        leads.filter(col("lead_id") != ""),
        opportunities.select("lead_id").distinct(),
        "lead_id",
        "left_anti",
    )

    join_keys = ["account_id", "created_date"]
    daily_lead = when(col("lead_id").isNotNull(), struct("lead_id", "created_date"))
    account_window = Window.partitionBy("account_id").orderBy("created_date")
    timeline = (
        union_by_name(
            [unmatched_leads.select(*join_keys, "lead_id"), gaps.select(*join_keys)]
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.min("lead_id").alias("lead_id"))
        .select(
            *join_keys,
            last(daily_lead, ignorenulls=True).over(account_window).alias("latest"),
        )
    )
    return gaps.join(timeline, join_keys, "left").select(
        "opportunity_id",
        "account_id",
        col("amount").alias("euro_impact"),
        col("latest.lead_id").alias("proposed_lead_id"),
        datediff("created_date", "latest.created_date").alias("days_before"),
    )


def lead_channels(leads: DataFrame) -> DataFrame:
    """Return each lead's channel: its alphabetically first normalised source, or 'unknown'."""
    source = empty_to_null(lower_ascii(trim("source")))
    return (
        leads.filter(col("lead_id") != "")
        .groupBy("lead_id")
        .agg(coalesce(F.min(source), lit("unknown")).alias("channel"))
    )


def lead_source_attribution(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Aggregate leads, deals and won revenue by channel. Deals with no lead are 'unattributed'."""
    deal_totals = opportunities.groupBy("lead_id").agg(
        count("*").alias("deal_count"),
        count_if("is_won").alias("won_deals"),
        F.sum(when(col("is_won"), col("amount"))).alias("won_amount"),
    )
    return (
        lead_channels(leads)
        .join(deal_totals, "lead_id", "full")
        .withColumnRenamed("channel", "lead_channel")
        .groupBy(coalesce("lead_channel", lit("unattributed")).alias("channel"))
        .agg(
            count("lead_channel").alias("lead_count"),
            zeroifnull(F.sum("deal_count")).alias("deal_count"),
            zeroifnull(F.sum("won_deals")).alias("won_deals"),
            sum_or_zero("won_amount").alias("won_amount"),
        )
    )
