"""Test the physical plan properties that matter for performance at scale."""

import re

import pytest

from tieout.plans.registry import QUERIES


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "leak_summary",
        "audit_calibration",
        "threshold_sensitivity",
        "billing_leak_trend",
        "arr_bridge",
        "open_deal_snapshots",
        "near_duplicate_invoices",
        "attribution_repair",
        "similar_account_names",
        "stage_win_probability",
        "monetary_unit_sample",
        "finding_narratives",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("current_stage", 0),
        ("billing_schedule", 0),
        ("duplicate_invoices", 1),
        ("silent_churn", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_leak_summary_scans_invoices_once_without_ranking(plan_of):
    plan = plan_of("leak_summary")
    assert plan.count("invoices.parquet") == 1 and not re.search(
        "invoice_id|Window", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    churn_plan = plan_of("silent_churn")
    assert "ReadSchema: struct<contract_id:string,period_month:date>" in churn_plan
    assert (
        "EqualTo(status,Active)" in churn_plan
        and "GreaterThan(end_date,2026-05-31)" in churn_plan
    )
    stalled_deals_plan = plan_of("stalled_deals")
    for predicate in (
        "IsNull(exited_at)",
        "LessThan(entered_at,2026-02-20)",
        "EqualTo(is_closed,0)",
    ):
        assert predicate in stalled_deals_plan


def test_trend_plan_before_materialization_has_no_python_udfs_or_keyless_joins(
    plan_of, monkeypatch
):
    monkeypatch.setattr(
        "tieout.operators.billing_months.materialize", lambda df, purpose: df
    )
    plan = plan_of("billing_leak_trend")
    assert "invoices.parquet" in plan and not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan
    )
