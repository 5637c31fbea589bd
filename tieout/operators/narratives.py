"""Plain-language summaries of findings for account owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    format_number,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from tieout import catalog
from tieout.distributed.frames import literal_rows
from tieout.operators.reports import EXPOSURE_COLUMNS, exposure_by_class

# Maps each reason code to (entity noun, issue, likely cause, recommended action).
_REASON_TEMPLATES = {
    catalog.PAID_ABOVE_PLAN: (
        "commission payout",
        "above the plan rate without approval",
        "a wrong rate in payroll or an uplift that was never registered",
        "obtain the approval or reclaim the excess",
    ),
    catalog.BILLED_BELOW_CONTRACT: (
        "contract",
        "billed below the contracted value",
        "skipped months or a discount that was never registered",
        "raise the missing invoices or register the credit",
    ),
    catalog.BILLING_STOPPED: (
        "active contract",
        "no longer being billed",
        "a cancellation that never reached the contract system",
        "confirm the status, then resume billing or close the contract",
    ),
    catalog.DUPLICATE_BILLING: (
        "invoice",
        "repeating the period and amount of another",
        "a billing run or an export that was repeated",
        "void the copies and correct the reported revenue",
    ),
    catalog.LEAD_MISSING: (
        "won deal",
        "with no source lead",
        "a deal entered directly instead of converted from a lead",
        "link the lead that started the deal",
    ),
    catalog.LEAD_DANGLING: (
        "won deal",
        "pointing to a lead that does not exist",
        "a lead that was merged, deleted or mistyped",
        "repair the link to the lead",
    ),
    catalog.STAGE_AGE_EXCEEDED: (
        "open deal",
        "stuck in one stage",
        "a buyer who went quiet or a stage that nobody updated",
        "revive the deal or take it out of the forecast",
    ),
}
_IMPACT_CLASS_TEMPLATES = {
    catalog.RECOVERABLE_CASH: "may be recoverable",
    catalog.OVERSTATED_REVENUE: "of revenue is overstated",
    catalog.REVENUE_AT_RISK: "of revenue is at risk",
}


def finding_narratives(findings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarise each account's findings, likely causes, euro impact and top-priority action.

    The text is rendered from fixed templates, so every figure comes directly from the audit.
    Findings are pre-aggregated by reason code, so at most seven sentences are collected per account.
    """
    clean_name = trim(regexp_replace("account_name", r"\s+", " "))
    account_label = when(
        clean_name != "", format_string("%s (%s)", clean_name, "account_id")
    ).otherwise(concat(lit("Account "), "account_id"))
    exposure_sentences = [
        when(
            col(column) != 0,
            concat(_format_euros(col(column)), lit(f" {_IMPACT_CLASS_TEMPLATES[c]}.")),
        )
        for c, column in EXPOSURE_COLUMNS.items()
    ]
    top_reason = col("points")[0]
    narrative = concat_ws(
        " ",
        format_string(
            "%s has %s.",
            account_label,
            _format_count(col("finding_count"), lit("finding")),
        ),
        *exposure_sentences,
        "points.text",
        format_string("First, %s.", top_reason.action),
    )
    per_account = _summarise_by_account(findings).join(accounts, "account_id", "left")
    return per_account.select(
        "account_id",
        "account_name",
        "finding_count",
        *EXPOSURE_COLUMNS.values(),
        top_reason.leak_type.alias("main_leak_type"),
        top_reason.cause.alias("likely_cause"),
        narrative.alias("narrative"),
    )


def _summarise_by_account(findings: DataFrame) -> DataFrame:
    """Aggregate findings into account totals and a ``points`` array with one summary per reason.

    Amounts are not comparable across impact classes, so summaries are sorted by class (recoverable
    cash first, revenue at risk last) and then by descending amount.
    """
    templates = literal_rows(
        findings.sparkSession,
        (
            {
                "reason_code": code,
                "noun": noun,
                "issue": issue,
                "cause": cause,
                "action": action,
            }
            for code, (noun, issue, cause, action) in _REASON_TEMPLATES.items()
        ),
        "reason_code string, noun string, issue string, cause string, action string",
    )
    impact = col("euro_impact")
    sentence = format_string(
        "%s %s (%s), most likely %s.",
        _format_count(col("entities"), col("noun")),
        "issue",
        coalesce(_format_euros(impact), lit("amount unknown")),
        "cause",
    )
    priority = -array_position(lit(list(_IMPACT_CLASS_TEMPLATES)), col("impact_class"))
    reason_summary = struct(
        priority,
        impact,
        "reason_code",
        "leak_type",
        "cause",
        "action",
        sentence.alias("text"),
    )
    return (
        findings.filter(col("account_id").isNotNull())
        .groupBy("account_id", "impact_class", "leak_type", "reason_code")
        .agg(
            F.count("*").alias("findings"),
            count_distinct("entity_id").alias("entities"),
            F.sum(impact).alias("euro_impact"),
        )
        .join(broadcast(templates), "reason_code")
        .groupBy("account_id")
        .agg(
            F.sum("findings").alias("finding_count"),
            *exposure_by_class(),
            sort_array(collect_list(reason_summary), asc=False).alias("points"),
        )
    )


def _format_euros(amount: Column) -> Column:
    return concat(lit("EUR "), format_number(amount, 2))


def _format_count(count: Column, noun: Column) -> Column:
    plural_suffix = when(count == 1, "").otherwise("s")
    return concat(format_number(count, 0), lit(" "), noun, plural_suffix)
