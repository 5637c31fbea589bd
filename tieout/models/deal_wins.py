"""Predict deal win probabilities for weighting open and stalled revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    nullifzero,
    when,
    zeroifnull,
)

from tieout.distributed.joins import lookup_join
from tieout.distributed.scratch import materialize
from tieout.functions.money import money, sum_or_zero
from tieout.functions.text import name_key
from tieout.models.classifier import Features, fit_and_score, log10_ratio
from tieout.operators.attribution import lead_channels

# Pseudocount added to both wins and losses to smooth each rep's win rate.
_WIN_RATE_PRIOR_WEIGHT = 10


def predict_deal_wins(
    opportunities: DataFrame,
    accounts: DataFrame,
    leads: DataFrame,
    reps: DataFrame,
    split_date: date,
) -> DataFrame:
    """Train on deals closed before ``split_date`` and score the remaining deals.

    A scored deal's stage, flags and close date are never used as features.
    """
    won = when(col("is_closed"), col("is_won"))
    deals = opportunities.select(
        "opportunity_id",
        "account_id",
        "lead_id",
        "rep_id",
        "amount",
        won.alias("won"),
        when(col("close_date") < split_date, won).alias("past_outcome"),
    )
    rep_stats = deals.groupBy("rep_id").agg(
        count("past_outcome").alias("decided"), count_if("past_outcome").alias("wins")
    )
    # Leave-one-out encoding: exclude a training deal from its rep's stats to avoid label leakage.
    other_wins = col("wins") - zeroifnull(col("past_outcome").cast("int"))
    other_deals = col("decided") - col("past_outcome").isNotNull().cast("int")
    log_odds = log(
        (other_wins + _WIN_RATE_PRIOR_WEIGHT)
        / (other_deals - other_wins + _WIN_RATE_PRIOR_WEIGHT)
    )

    features = Features(
        numbers={
            "amount": log10_ratio(nullifzero("amount"), typical=20_000),
            "rep_record": zeroifnull(log_odds),
        },
        categories={
            "channel": col("channel"),
            "segment": name_key("segment"),
            "industry": name_key("industry"),
            "region": name_key("region"),
        },
    )
    enriched = lookup_join(deals, rep_stats, "rep_id")
    enriched = lookup_join(enriched, lead_channels(leads), "lead_id")
    examples = materialize(
        enriched.join(accounts, "account_id", "left")
        .join(reps, "rep_id", "left")
        .select("opportunity_id", "amount", "won", "past_outcome", *features.columns()),
        "deal-examples",
    )
    is_past = col("past_outcome").isNotNull()
    training = examples.filter(is_past)
    to_score = examples.filter(~is_past)
    scored = fit_and_score(
        training, to_score, features, "past_outcome", "win_probability"
    )
    return scored.select("opportunity_id", "amount", "won", "win_probability")


def weighted_open_revenue(
    opportunities: DataFrame, predictions: DataFrame, stalled: DataFrame
) -> DataFrame:
    """Sum open deals per stage, at face value and weighted by ``predict_deal_wins`` probabilities.

    Stalled deals are also reported both ways, since the scorecard reports them at face value.
    """
    stalled_flags = stalled.select(
        "opportunity_id", lit(True).alias("is_stalled")
    ).distinct()
    amount = col("amount")
    expected = money(amount * col("win_probability").cast("decimal(5,4)"))
    return (
        opportunities.filter(~col("is_closed"))
        .join(predictions.select("opportunity_id", "win_probability"), "opportunity_id")
        .join(stalled_flags, "opportunity_id", "left")
        .groupBy("stage")
        .agg(
            count("*").alias("open_deals"),
            sum_or_zero(amount).alias("open_amount"),
            sum_or_zero(expected).alias("expected_amount"),
            sum_or_zero(when(col("is_stalled"), amount)).alias("stalled_amount"),
            sum_or_zero(when(col("is_stalled"), expected)).alias(
                "expected_stalled_amount"
            ),
        )
    )
