"""Predict which contracts are likely to churn at the end of their term."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, floor, when

from tieout.catalog import ACTIVE, CHURNED, CONTRACT_STATUSES
from tieout.distributed.scratch import materialize
from tieout.functions.text import name_key
from tieout.models.classifier import Features, clamp, fit_and_score, log10_ratio


def score_churn_risk(
    contracts: DataFrame, accounts: DataFrame, split_date: date
) -> DataFrame:
    """Train on renewal outcomes before ``split_date`` and score contracts ending on or after it.

    Features use only data known at the contract's start, never its status or later renewals.
    """
    features = Features(
        numbers={"acv": log10_ratio("acv", typical=20_000)},
        categories={
            "term": col("term_months"),
            "is_renewal": col("renewal_of").isNotNull(),
            "segment": name_key("segment"),
            "industry": name_key("industry"),
            "customer_years": clamp(
                floor(datediff("start_date", "created_date") / 365), 3
            ),
        },
    )
    status = col("status")
    examples = materialize(
        contracts.filter(col("end_date").isNotNull() & status.isin(*CONTRACT_STATUSES))
        .join(accounts, "account_id", "left")
        .select(
            "contract_id",
            "acv",
            when(status != ACTIVE, status == CHURNED).alias("churned"),
            (col("end_date") < split_date).alias("is_past"),
            *features.columns(),
        ),
        "churn-examples",
    )
    training = examples.filter("is_past AND churned IS NOT NULL")
    to_score = examples.filter("NOT is_past")
    scored = fit_and_score(training, to_score, features, "churned", "churn_probability")
    return scored.select("contract_id", "acv", "churned", "churn_probability")
