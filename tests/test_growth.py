"""Test shuffle volume and per-task row counts on synthetic datasets."""

import pytest

from tests.support.books import monthly_invoices, contract, invoice, write_dataset
from tests.support.compare import assert_matches_sql, to_multiset, collect_sorted
from tests.support.events import recorded_tasks, rows_per_task
from tests.support.settings import session_settings
from tieout.distributed.key_filter import KeyBloomFilter
from tieout.distributed.settings import HOT_GROUP_ROWS_SETTING
from tieout.distributed.sizing import TASK_ROWS_SETTING, sized_tasks
from tieout.plans.registry import QUERIES
from tieout.plans.sql import statement

CONTRACT_COUNT = 500
INVOICE_COUNT = CONTRACT_COUNT * 40
TASK_ROWS = 1000
# Simulate a large dataset, where no table is small enough to be broadcast automatically.
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FEW_PARTITIONS = {
    "spark.sql.shuffle.partitions": "2",
    TASK_ROWS_SETTING: str(TASK_ROWS),
}


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory) -> str:
    """Contracts that are billed in full for 40 months, and a handful of faulty invoices."""
    contracts, invoices = [], []
    for i in range(CONTRACT_COUNT):
        contract_id, account_id = f"C{i}", f"A{i}"
        contracts.append(
            contract(contract_id, account_id=account_id, start_date="2023-02-15")
        )
        invoices += monthly_invoices(
            "2023-02", "2026-05", contract_id, account_id=account_id
        )
    invalid_invoices = [
        invoices[-1],
        invoice("SECOND"),
        invoice("STRAY", contract_id="unknown"),
    ]
    data_dir = tmp_path_factory.mktemp("steady")
    return write_dataset(
        data_dir, contracts=contracts, invoices=[*invoices[1:], *invalid_invoices]
    )


@pytest.fixture
def run(spark, steady_dir):
    """Provide a function that runs a query on `steady_dir` and returns its result and task events."""

    def run_query(name: str, settings: dict[str, str] | None = None):
        settings = NO_AUTO_BROADCAST | (settings or {})
        with session_settings(spark, settings), recorded_tasks(spark) as tasks:
            result_df = QUERIES[name](spark, steady_dir)
            result_df.write.format("noop").mode("overwrite").save()
        return result_df, tasks

    return run_query


def shuffle_records_per_invoice(tasks) -> float:
    records_by_stage = rows_per_task(
        tasks, "Shuffle Write Metrics", "Shuffle Records Written"
    )
    return sum(map(sum, records_by_stage)) / INVOICE_COUNT


def max_shuffle_read_records(tasks) -> int:
    return max(
        map(max, rows_per_task(tasks, "Shuffle Read Metrics", "Total Records Read"))
    )


def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(spark):
    df = spark.range(5000).selectExpr("CAST(nullif(id % 2500, 0) AS INT) AS key")
    bloom_filter = KeyBloomFilter(
        spark.range(100).selectExpr("nullif(id, 0) AS key"), ["key"]
    )
    candidates = to_multiset(bloom_filter.candidates(df))
    non_candidates = to_multiset(bloom_filter.others(df))
    assert candidates + non_candidates == to_multiset(df) and candidates.total() < 250
    assert all(candidates[(key,)] == 2 for key in (None, *range(1, 100)))


def test_overlapping_sized_tasks_contexts_restore_session_config(spark):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(
        spark, {TASK_ROWS_SETTING: str(TASK_ROWS), split_size_key: "2k"}
    ):
        original_conf = spark.conf.getAll
        first_ctx = sized_tasks(spark.range(999 * TASK_ROWS))
        second_ctx = sized_tasks(spark.range(1))
        assert first_ctx.__enter__() == 1000 > second_ctx.__enter__()
        first_ctx.__exit__(None, None, None)
        assert (
            spark.conf.getAll != original_conf
            and spark.conf.get(split_size_key) == "2k"
        )
        second_ctx.__exit__(None, None, None)
        assert spark.conf.getAll == original_conf


def test_duplicate_monitor_shuffles_under_two_records_per_invoice(run, steady_dir):
    alerts_df, tasks = run("stream_duplicate_invoices")
    assert_matches_sql(alerts_df, statement("stream_duplicate_invoices"), steady_dir)
    assert (
        collect_sorted(alerts_df, "rebilled_count") == [0, 1]
        and shuffle_records_per_invoice(tasks) < 2
    )


def test_forecast_avoids_shuffling_training_examples_and_is_unchanged_by_skew_handling(
    run,
):
    forecasts_df, tasks = run("account_billing_forecast")
    assert (
        forecasts_df.count() == 3 * CONTRACT_COUNT
        and shuffle_records_per_invoice(tasks) < 1.2
    )
    hot_key_forecasts_df, _ = run(
        "account_billing_forecast", {HOT_GROUP_ROWS_SETTING: "40"}
    )
    assert to_multiset(hot_key_forecasts_df) == to_multiset(forecasts_df)


def test_stream_replay_writes_batches_without_buffering_rows(run):
    _, tasks = run("stream_invoice_ingest")
    metrics = [task["Task Metrics"] for task in tasks]
    writer_metrics = [
        task
        for task in metrics
        if task["Output Metrics"]["Records Written"] >= INVOICE_COUNT
    ]
    assert [task["Peak Execution Memory"] for task in writer_metrics] == [0]


def test_monthly_reconciliation_bounds_rows_per_task(run, steady_dir):
    result_df, tasks = run("monthly_billing_reconciliation", FEW_PARTITIONS)
    assert_matches_sql(
        result_df, statement("monthly_billing_reconciliation"), steady_dir
    )
    assert max_shuffle_read_records(tasks) < 4 * TASK_ROWS


def test_anomaly_ranking_avoids_reshuffling_scored_invoices(run, monkeypatch):
    ranked_df, tasks = run("invoice_anomaly_scores")
    assert (
        ranked_df.count() == INVOICE_COUNT + 1
        and shuffle_records_per_invoice(tasks) < 2.5
    )
    monkeypatch.setattr("tieout.models.invoice_anomalies._MAX_COMMON_SCORES", 2)
    assert to_multiset(run("invoice_anomaly_scores")[0]) == to_multiset(ranked_df)


def test_rows_with_valid_foreign_keys_are_not_shuffled(run, steady_dir):
    violations_df, tasks = run("check_relationships")
    assert_matches_sql(violations_df, statement("check_relationships"), steady_dir)
    assert shuffle_records_per_invoice(tasks) < 0.5


def test_primary_key_check_bounds_rows_per_task(run, steady_dir):
    result_df, tasks = run("check_primary_keys", FEW_PARTITIONS)
    assert_matches_sql(result_df, statement("check_primary_keys"), steady_dir)
    assert max_shuffle_read_records(tasks) < 4 * TASK_ROWS


def test_billing_leak_trend_bounds_rows_per_task(run, steady_dir):
    result_df, tasks = run("billing_leak_trend", FEW_PARTITIONS)
    assert_matches_sql(result_df, statement("billing_leak_trend"), steady_dir)
    assert max_shuffle_read_records(tasks) < 4 * TASK_ROWS
