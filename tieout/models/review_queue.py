"""Prioritise the review queue with models trained on manually labelled revenue leaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from tieout.catalog import SILENT_CHURN, UNDER_BILLING
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import map_concurrently, union_by_name
from tieout.distributed.scratch import materialize
from tieout.functions.dates import month_number
from tieout.functions.draws import DEFAULT_SEED, Draw
from tieout.functions.money import total
from tieout.functions.text import name_key
from tieout.models.classifier import Features, clamp, fit_and_score, log10_ratio
from tieout.operators.billing import (
    billing_gap,
    due_month_bounds,
    is_silent,
    is_underbilled,
)
from tieout.operators.findings import CASE_KEY

_NUM_FOLDS = 3


def predict_contract_leaks(
    position: DataFrame,
    labels: DataFrame,
    split_date: date,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train on leak labels for contracts starting before ``split_date`` and score the rest."""
    leak_labels = (
        labels.filter(col("leak_type").isin(UNDER_BILLING.name, SILENT_CHURN.name))
        .select(col("entity_id").alias("contract_id"), lit(True).alias("has_label"))
        .distinct()
    )
    gap, silent = billing_gap(), is_silent(config)
    shortfall = when(gap > config.tolerance, gap)
    missed_share = zeroifnull(try_divide(shortfall, "amount_expected"))
    missed_months = try_divide(shortfall, "monthly_amount").cast("double")
    months_since_invoice = due_month_bounds(config.as_of)[1] - month_number(
        "last_invoice_month"
    )
    features = Features(
        numbers={
            "shortfall": log10_ratio(shortfall, typical=1_000),
            "missed_share": clamp(missed_share, 1),
            "silent_acv": log10_ratio(when(silent, col("acv")), typical=20_000),
            "acv": log10_ratio("acv", typical=20_000),
        },
        categories={
            "is_short": gap > config.tolerance,
            "is_underbilled": is_underbilled(config),
            "is_silent": silent,
            "is_credited": col("approved_reduction") != 0,
            "months_quiet": clamp(months_since_invoice, 3),
            "part_month_missing": F.abs(missed_months - rint(missed_months)) > 0.01,
        },
    )
    examples = materialize(
        position.join(leak_labels, "contract_id", "left").select(
            "contract_id",
            col("has_label").isNotNull().alias("labelled"),
            coalesce(col("start_date") < split_date, lit(False)).alias("is_past"),
            *features.columns(),
        ),
        "contract-examples",
    )
    training = examples.filter("is_past")
    to_score = examples.filter("NOT is_past")
    scored = fit_and_score(training, to_score, features, "labelled", "leak_probability")
    return scored.select("contract_id", "labelled", "leak_probability")


def triage_findings(
    findings: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Predict the probability that each case is confirmed by a label.

    Cases are assigned to folds by key, and each fold is scored by a model trained on the other
    folds to avoid label leakage.
    """
    cases = findings.groupBy(*CASE_KEY).agg(
        total("euro_impact").alias("euro_impact"),
        count("*").alias("findings"),
        F.min("account_id").alias("account_id"),
        F.min("reason_code").alias("reason_code"),
    )
    confirmations = labels.select(*CASE_KEY, lit(True).alias("has_label")).distinct()
    log_impact = log10_ratio("euro_impact", typical=3_000)
    features = Features(
        numbers={
            "size": log_impact,
            "size_above_typical": greatest(log_impact, lit(0.0)),
        },
        categories={
            "reason": col("reason_code"),
            "is_repeated": col("findings") > 1,
            "is_positive": col("euro_impact") > 0,
            "segment": name_key("segment"),
        },
    )
    examples = materialize(
        cases.join(confirmations, list(CASE_KEY), "left")
        .join(accounts, "account_id", "left")
        .select(
            *CASE_KEY,
            "euro_impact",
            col("has_label").isNotNull().alias("confirmed"),
            Draw(DEFAULT_SEED, "fold", "entity_id")
            .integer(0, _NUM_FOLDS - 1)
            .alias("fold"),
            *features.columns(),
        ),
        "triage-examples",
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = col("fold") == fold
        training = examples.filter(~held_out)
        to_score = examples.filter(held_out)
        return fit_and_score(
            training, to_score, features, "confirmed", "confirm_probability"
        )

    scored = union_by_name(
        map_concurrently(examples.sparkSession, score_fold, range(_NUM_FOLDS)).values()
    )
    return scored.select(*CASE_KEY, "euro_impact", "confirmed", "confirm_probability")
