"""Test that incrementally updated tables match a full recomputation."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import monotonically_increasing_id

from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    connect,
    collect_sorted,
)
from tests.support.faults import inject_task_failure
from tieout import TableStore
from tieout.distributed.frames import literal_rows
from tieout.jobs.incremental import (
    BILLING_TOTALS,
    STAGE_INTERVALS,
    apply_invoice_batch,
    upsert_stage_intervals,
)
from tieout.jobs.register import REGISTER, merge_findings
from tieout.plans.incremental import billing_totals_incremental, findings_register_merge
from tieout.plans.sql import statement
from tieout.sources.folders import read_staged_table
from tieout.sources.schemas import STAGE_HISTORY_TABLE


def split_round_robin(spark, data_dir, table, num_batches):
    """Split a table round-robin so that duplicate rows land in different batches."""
    df = read_staged_table(spark, data_dir, table)
    return [
        df.filter(monotonically_increasing_id() % num_batches == i)
        for i in range(num_batches)
    ]


def test_rejects_reused_batch_id_with_different_invoices(
    spark, messy_dir, small_dir, tmp_path
):
    totals = to_multiset(billing_totals_incremental(spark, messy_dir, tmp_path))
    with pytest.raises(
        ValueError, match="'past years' is already in .* with other invoices"
    ):
        billing_totals_incremental(spark, small_dir, tmp_path)
    assert to_multiset(billing_totals_incremental(spark, messy_dir, tmp_path)) == totals


def test_stage_interval_upsert_is_order_independent_idempotent_and_atomic(
    spark, messy_dir, tmp_path
):
    store = TableStore(spark, tmp_path)
    batches = split_round_robin(spark, messy_dir, STAGE_HISTORY_TABLE, 3)
    rows_before_failure = to_multiset(upsert_stage_intervals(store, batches[2]))
    with pytest.raises(SparkRuntimeException):
        upsert_stage_intervals(store, inject_task_failure(batches[0]))
    assert to_multiset(store.read(STAGE_INTERVALS)) == rows_before_failure
    for batch_index in (0, 1, 2):
        intervals_df = upsert_stage_intervals(store, batches[batch_index])
    assert_matches_sql(intervals_df, statement("stage_history_upsert"), messy_dir)


def test_merge_findings_opens_resolves_and_reopens_case(spark, tmp_path):
    store = TableStore(spark, tmp_path)

    def make_findings(*amounts):
        rows = [
            {"leak_type": "under_billing", "entity_id": "C1", "euro_impact": a}
            for a in amounts
        ]
        string_fields = "leak_type string, impact_class string, entity_id string"
        return literal_rows(spark, rows, f"{string_fields}, euro_impact decimal(18,2)")

    def merge(month, findings_df):
        (row,) = merge_findings(store, findings_df, date(2026, month, 1)).collect()
        seen_months = row.first_seen.month, row.last_seen.month
        return row.case_state, *seen_months, row.previous_impact, row.current_impact

    assert merge(1, make_findings(5, 5)) == ("new", 1, 1, None, 10)
    assert (
        merge(2, make_findings(20))
        == merge(2, make_findings(20))
        == ("open", 1, 2, 10, 20)
    )
    with pytest.raises(SparkRuntimeException):
        merge(3, inject_task_failure(make_findings(1)))
    assert collect_sorted(store.read(REGISTER), "case_state") == ["open"]
    assert merge(3, make_findings()) == ("resolved", 1, 2, 20, None)
    assert merge(4, make_findings(None)) == ("new", 1, 4, None, None)
    with pytest.raises(ValueError, match="later audit"):
        merge(2, make_findings())
