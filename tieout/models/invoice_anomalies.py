"""Unsupervised anomaly detection for invoices.

Each invoice feature is assigned a severity bucket, where 0 is normal. The score sums each bucket's
surprisal, its negative log tail probability within the customer's segment. This is outlier
detection by empirical tail probabilities (Li, Zhao, Hu, Botta, Ionescu and Chen, "ECOD", 2022).
These probabilities capture how rare an outlier is but not how large, so numeric features also
contribute the logarithm of their magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    desc,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log,
    log1p,
    log2,
    map_from_entries,
    percentile,
    rint,
    struct,
    when,
)

from tieout.catalog import SEGMENTS
from tieout.distributed.joins import salted_join
from tieout.distributed.ordered import running_totals
from tieout.distributed.scratch import materialize
from tieout.distributed.settings import default_settings
from tieout.distributed.sizing import sized_tasks
from tieout.functions.dates import calendar_diff
from tieout.functions.money import prorate

# Contracts with fewer invoices use their agreed price as the baseline instead of their history.
_MIN_HISTORY = 4
# Amounts are quantized to 1% steps on a log scale, with a minimum spread of five steps.
_STEPS_PER_LOG_UNIT = 100
_MIN_SPREAD = 5
# A deviation of this many spreads or months adds as much as halving the tail probability.
_SEVERE_DEVIATION = 8
# Limits the size of the broadcast table of common scores.
_MAX_COMMON_SCORES = 100_000
# Duplicates of an invoice share a salt. Splitting the skewed partition is worth an extra shuffle.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def invoice_anomaly_scores(
    invoices: DataFrame, contracts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each distinct invoice with its score, rank (most anomalous first) and main reason."""
    with sized_tasks(invoices), default_settings(
        invoices.sparkSession, _SKEW_JOIN_SETTINGS
    ):
        ranked = _with_ranks(_score_invoices(invoices, contracts, accounts))
    return ranked.select(
        *invoices.columns, "anomaly_score", "anomaly_rank", "main_reason"
    )


def _score_invoices(
    invoices: DataFrame, contracts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Materialize the deduplicated invoices with ``anomaly_score`` and ``main_reason``."""
    deviations = _numeric_features()
    flags = _boolean_features()
    baselines = _compute_contract_baselines(invoices, contracts, accounts)
    columns = [
        *invoices.columns,
        coalesce("segment", lit("other")).alias("peers"),
        *(
            when(value >= 1, value).otherwise(0).alias(name)
            for name, value in deviations.items()
        ),
        *(when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
    ]
    features_df = salted_join(
        invoices, baselines, "contract_id", "invoice_id", "left", distinct=columns
    )
    features_df = materialize(features_df, "measured-invoices")
    feature_names = [*deviations, *flags]
    surprisal_map = _build_surprisal_map(features_df, feature_names)

    def score_feature(name: str) -> Column:
        surprisal = surprisal_map[lit(name)][col("peers")][_severity_bucket(name)]
        magnitude = log1p(col(name) / _SEVERE_DEVIATION) if name in deviations else 0
        return struct((surprisal + magnitude).alias("size"), lit(name).alias("trait"))

    score = aggregate("parts.size", lit(0.0), lambda acc, x: acc + x)
    reason = when(col("anomaly_score") > 0, array_max("parts").trait)
    return materialize(
        features_df.withColumn("parts", array(*map(score_feature, feature_names)))
        .withColumn("anomaly_score", F.round(score, 6))
        .select(*invoices.columns, "anomaly_score", reason.alias("main_reason")),
        "scored-invoices",
    )


def _with_ranks(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``, broadcasting common scores to avoid shuffling most invoices."""
    score_counts = scored.groupBy("anomaly_score").count()
    count = col("count")
    order = [desc("anomaly_score")]
    ranks = running_totals(
        score_counts, [], order, {"reached": count}, {"total": count}
    ).select(
        "anomaly_score",
        (col("reached") - count + 1).alias("anomaly_rank"),
        (count * _MAX_COMMON_SCORES >= col("total")).alias("is_common"),
    )
    ranks = materialize(ranks, "ranks")
    common_ranks = broadcast(ranks.filter("is_common"))
    rare_rows = scored.join(common_ranks, "anomaly_score", "anti").join(
        ranks, "anomaly_score"
    )
    return (
        scored.join(common_ranks, "anomaly_score")
        .unionByName(rare_rows)
        .drop("is_common")
    )


def _build_surprisal_map(features_df: DataFrame, feature_names: list[str]) -> Column:
    """Build a nested map from feature, peer group and severity bucket to tail surprisal.

    Buckets use a log2 scale, so the range of amounts and dates allows only a few dozen per feature.
    """
    buckets = (
        struct(lit(name).alias("trait"), _severity_bucket(name).alias("grade"))
        for name in feature_names
    )
    peer_window = Window.partitionBy("trait", "peers")
    tail_count = F.sum("count").over(peer_window.orderBy(desc("grade")))
    table = (
        features_df.select("peers", inline(array(*buckets)))
        .groupBy("trait", "peers", "grade")
        .count()
        .withColumn("value", log(F.sum("count").over(peer_window) / tail_count))
    )
    keys = ["trait", "peers", "grade"]
    while keys:
        entries = collect_list(struct(keys.pop(), "value"))
        table = table.groupBy(*keys).agg(map_from_entries(entries).alias("value"))
    return materialize(table, "surprises").scalar()


def _compute_contract_baselines(
    invoices: DataFrame, contracts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each contract's term, account and segment, and the centre and spread of its amounts.

    Quantizing amounts keeps the histogram used for exact quartiles small for any contract.
    """
    history = (
        invoices.filter(col("amount") > 0)
        .select(
            "invoice_id",
            "contract_id",
            _quantize_log_amount(col("amount")).alias("steps"),
        )
        .distinct()
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("billed"),
            percentile("steps", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .filter(col("billed") >= _MIN_HISTORY)
    )
    segments = accounts.filter(col("segment").isin(*SEGMENTS)).select(
        "account_id", "segment"
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    return (
        contracts.join(segments, "account_id", "left")
        .join(history, "contract_id", "left")
        .select(
            "contract_id",
            "segment",
            "start_date",
            "end_date",
            col("account_id").alias("contract_account"),
            coalesce(median, _quantize_log_amount(prorate(col("acv")))).alias("centre"),
            greatest(q3 - q1, lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def _numeric_features() -> dict[str, Column]:
    """Return deviations in units of spread or months. Nulls and values below 1 count as normal."""
    log_amount = log1p(F.abs("amount")) * _STEPS_PER_LOG_UNIT
    return {
        "unusual_amount": F.abs(log_amount - col("centre")) / col("spread"),
        "issued_off_cycle": F.abs(
            calendar_diff("month", "period_month", "invoice_date")
        ),
        "outside_term": greatest(
            calendar_diff("month", "period_month", "start_date"),
            calendar_diff("month", "end_date", "period_month"),
        ),
    }


def _boolean_features() -> dict[str, Column]:
    unknown_contract = col("spread").isNull()
    required_cols = ("account_id", "invoice_date", "period_month", "amount")
    return {
        "not_a_charge": col("amount") <= 0,
        "mid_month_period": dayofmonth("period_month") != 1,
        "wrong_link": unknown_contract | (col("account_id") != col("contract_account")),
        "missing_value": greatest(*(isnull(column) for column in required_cols)),
    }


def _quantize_log_amount(amount: Column) -> Column:
    return rint(log1p(F.abs(amount)) * _STEPS_PER_LOG_UNIT).cast("int")


def _severity_bucket(feature_name: str) -> Column:
    """Bucket a feature on a log2 scale: 0 below 1, otherwise ``floor(log2(value)) + 1``."""
    return when(col(feature_name) >= 1, floor(log2(feature_name)) + 1).otherwise(0)
