"""Forecast monthly billing per account using only invoice history.

A contract's level is the median of its last three billed months. The share of that level that
recurs depends on the forecast month's phase in the contract year: nearly all of it mid-term, and
more in an anniversary month, when both the old term and its renewal are billed. Contracts whose
amount changes every month have no such cycle. One weight per phase is fitted on the full
history, using every earlier month as a cut-off.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tieout.distributed.frames import first_match, literal_rows, union_by_name
from tieout.distributed.hot_groups import find_hot_groups, split_by_groups
from tieout.distributed.scratch import materialize
from tieout.distributed.sizing import sized_tasks
from tieout.functions.dates import month_number, month_number_of, month_start
from tieout.functions.money import money, total, sum_or_zero
from tieout.operators.bills import distinct_bills

# Prior weight for each phase. A phase with no observations keeps its prior.
_PRIOR_WEIGHTS = {
    "lapsed": 0.0,
    "billed_by_usage": 1.0,
    "anniversary_at_cutoff": 0.0,
    "anniversary_in_month": 2.0,
    "anniversary_in_between": 1.0,
    "mid_term": 1.0,
}
_LEVEL_MONTHS = 3
_ACTIVE_MONTHS = 12
_IRLS_ITERATIONS = 5
# Residuals below this fraction of an account's level all get the same IRLS weight.
_MIN_RESIDUAL = 0.02


def account_billing_forecast(
    invoices: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` for accounts billed in the preceding year.

    The forecast uses only earlier periods. Later ones appear as ``actual_amount`` for comparison.
    """
    cutoff = month_number_of(first_month) - 1
    with sized_tasks(invoices) as num_tasks:
        batches = _batch_by_account(invoices, num_tasks * horizon)
        examples = union_by_name(
            _build_examples(batch, cutoff, horizon) for batch in batches
        )
        examples = materialize(examples, "forecast-examples")
        weights = _fit_phase_weights(examples.filter(col("target") <= cutoff))
    forecast = sum(
        col(phase) * Decimal(f"{weight:.3f}") for phase, weight in weights.items()
    )
    return examples.filter(col("cutoff") == cutoff).select(
        "account_id",
        month_start("target").alias("forecast_month"),
        "actual_amount",
        money(greatest(forecast, lit(0))).cast("double").alias("forecast_amount"),
    )


def _batch_by_account(invoices: DataFrame, num_partitions: int) -> list[DataFrame]:
    """Split valid invoices into batches, keeping each account within one batch.

    Repartitioning by account up front avoids shuffling the much larger set of examples. Hot
    accounts are not repartitioned; partial aggregation reduces their examples within each task.
    """
    valid_invoices = invoices.dropna(subset=["account_id", "period_month", "amount"])
    hot_accounts = find_hot_groups(valid_invoices, ["account_id"])
    if hot_accounts is None:
        return [valid_invoices.repartition(num_partitions, "account_id")]
    regular_invoices, hot_invoices = split_by_groups(
        valid_invoices, hot_accounts, ["account_id"]
    )
    return [regular_invoices.repartition(num_partitions, "account_id"), hot_invoices]


def _build_examples(invoices: DataFrame, last_cutoff: int, horizon: int) -> DataFrame:
    """Compute per-phase levels and actual billing for each account, cut-off and target month."""
    month = col("month")
    cutoff = col("cutoff")
    target = col("target")
    series = (
        distinct_bills(invoices, "account_id")
        .groupBy(
            "account_id", "contract_id", month_number("period_month").alias("month")
        )
        .agg(total("amount").alias("amount"))
        .groupBy("account_id", "contract_id")
        .agg(
            F.min(month).alias("began"),
            map_from_entries(collect_list(struct(month, "amount"))).alias("billed"),
        )
    )
    # A contract contributes to cut-offs with a billed month in their horizon or lookback window.
    cutoff_ranges = transform(
        map_keys("billed"), lambda m: sequence(m - horizon, m + _ACTIVE_MONTHS - 1)
    )

    def get_amount(month_index: Column) -> Column:
        return try_element_at("billed", month_index)

    recent = array_compact(
        array(*(get_amount(cutoff - lag) for lag in range(_LEVEL_MONTHS)))
    )
    level = get(sort_array("recent"), shiftright(size("recent") - 1, 1))
    active = arrays_overlap(
        map_keys("billed"), sequence(cutoff - _ACTIVE_MONTHS + 1, cutoff)
    )
    age_at_cutoff = cutoff - col("began")
    age_at_target = target - col("began")
    phase = first_match(
        {
            "lapsed": get_amount(cutoff).isNull(),
            "billed_by_usage": size(array_distinct("recent")) == _LEVEL_MONTHS,
            "anniversary_at_cutoff": (age_at_cutoff > 0) & (age_at_cutoff % 12 == 0),
            "anniversary_in_month": age_at_target % 12 == 0,
            "anniversary_in_between": age_at_target % 12 < age_at_cutoff % 12,
        }
    ).otherwise("mid_term")
    return (
        series.withColumn("cutoff", explode(array_distinct(flatten(cutoff_ranges))))
        .filter(cutoff <= last_cutoff)
        .withColumn("recent", recent)
        .withColumns({"level": greatest(level, lit(0)), "active": active})
        .withColumn("target", explode(sequence(cutoff + 1, cutoff + horizon)))
        .withColumns({"phase": phase, "actual": get_amount(target)})
        .groupBy("account_id", cutoff, target)
        .agg(
            bool_or("active").alias("active"),
            sum_or_zero("actual").alias("actual_amount"),
            *(
                sum_or_zero(when(col("phase") == name, col("level"))).alias(name)
                for name in _PRIOR_WEIGHTS
            ),
        )
        .filter("active")
    )


def _fit_phase_weights(history: DataFrame) -> dict[str, float]:
    """Fit phase weights that minimise absolute error, using iteratively reweighted least squares.

    Amounts are normalised by the account's level so that large accounts do not dominate the fit.
    The first iteration computes residuals from the prior weights to limit the effect of outliers.
    """
    phases = list(_PRIOR_WEIGHTS)
    level = sum(col(phase) for phase in phases).cast("double")
    observed = history.filter(level > 0).select(
        array(*(col(phase) / level for phase in phases)).alias("shares"),
        (col("actual_amount") / level).alias("label"),
    )
    priors = literal_rows(
        history.sparkSession,
        (
            {"shares": [float(other == phase) for other in phases], "label": weight}
            for phase, weight in _PRIOR_WEIGHTS.items()
        ),
        "shares array<double>, label double",
    )
    # Most accounts are billed exactly their level, so grouping identical examples leaves few rows.
    training = materialize(
        union_by_name([observed, priors]).groupBy("shares", "label").count(), "examples"
    )
    training = training.withColumn("features", array_to_vector(col("shares")))

    estimator = LinearRegression(
        fitIntercept=False, solver="normal", weightCol="weight"
    )
    weights = list(_PRIOR_WEIGHTS.values())
    for _ in range(_IRLS_ITERATIONS):
        residual = col("label") - sum(
            col("shares")[i] * w for i, w in enumerate(weights)
        )
        row_weight = col("count") / greatest(F.abs(residual), lit(_MIN_RESIDUAL))
        weights = (
            estimator.fit(training.withColumn("weight", row_weight))
            .coefficients.toArray()
            .tolist()
        )
    return dict(zip(phases, weights))
