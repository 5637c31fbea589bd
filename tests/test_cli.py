"""Tests for the CLI, run in-process with the shared test Spark session."""

import pytest

from tests.support.books import invoice, write_rows
from tests.support.compare import assert_matches_sql, collect_sorted
from tieout import TableStore, read_tables, write_tables
from tieout.cli import EXIT_BAD_INPUT, EXIT_CHECK_FAILED, main
from tieout.plans.registry import QUERIES
from tieout.plans.sql import statement


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_build_with_failed_checks_prints_scorecard_and_returns_failure_code(
    spark, small_dir, tmp_path, capsys
):
    write_tables(spark, read_tables(spark, small_dir), str(tmp_path / "csv"), "csv")
    (tmp_path / "csv" / "leak_labels.csv").rename(tmp_path / "csv" / "known.csv")
    options = "--data-dir", tmp_path / "csv", "--out-dir", tmp_path / "out"
    assert run("build", *options, "--labels", "known") == EXIT_CHECK_FAILED
    output = capsys.readouterr().out
    assert "under_billing" in output and "unique(invoices.invoice_id)" in output
    assert "calibration(audit_calibration.leak_type)" in output


def test_missing_tables_are_reported_on_one_line(spark, tmp_path, capsys):
    assert run("query", "silent_churn", "--data-dir", tmp_path) == EXIT_BAD_INPUT
    assert capsys.readouterr().err.endswith(
        "holds no parquet files for contracts, invoices\n"
    )


@pytest.mark.parametrize(
    "option", ["--tolerance=abc", "--tolerance=nan", "--stall-days=-5"]
)
def test_invalid_parameters_are_usage_errors(option):
    with pytest.raises(SystemExit) as exc_info:
        run("query", "leak_summary", "--data-dir", "unused", option)
    assert exc_info.value.code == EXIT_BAD_INPUT


def test_parameters_are_passed_to_audit_and_saved_in_metadata(
    spark, empty_dir, tmp_path
):
    options = "--data-dir", empty_dir, "--as-of", "2025-12-31", "--tolerance", "2.5"
    for command, table in (("audit", "findings"), ("marts", "silent_churn")):
        assert run(command, *options, "--out-dir", tmp_path / command) == 0
        saved_params = TableStore(spark, tmp_path / command).notes(table)["parameters"]
        assert (saved_params["as_of"], saved_params["tolerance"]) == (
            "2025-12-31",
            "2.5",
        )


def test_query_result_can_be_saved(spark, small_dir, tmp_path):
    assert (
        run(
            "query", "silent_churn", "--data-dir", small_dir, "--save", tmp_path / "out"
        )
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(saved_df, statement("silent_churn"), small_dir)


def test_map_applies_mapping_file_to_external_csv(spark, tmp_path):
    (tmp_path / "staff.csv").write_text("code,start\n007,31.01.2024\n")
    (tmp_path / "reps.toml").write_text("""
        source = "staff"
        table = "reps"
        [columns]
        rep_id = "code"
        rep_name = "NULL"
        region = "'EMEA'"
        commission_plan_id = "NULL"
        hire_date = "to_date(start, 'dd.MM.yyyy')"
        """)
    options = "--data-dir", tmp_path, "--format", "csv", "--out-dir", tmp_path / "out"
    assert run("map", tmp_path / "reps.toml", *options) == 0
    (rep,) = spark.read.parquet(str(tmp_path / "out" / "reps.parquet")).collect()
    assert (rep.rep_id, str(rep.hire_date)) == ("007", "2024-01-31")


def test_monitor_processes_pending_inbox_files(spark, empty_dir, tmp_path):
    write_rows(
        tmp_path / "inbox/invoices/1.parquet",
        "invoices",
        [invoice("I1"), invoice("I2")],
    )
    options = (
        "--data-dir",
        empty_dir,
        "--inbox",
        tmp_path / "inbox",
        "--out-dir",
        tmp_path,
    )
    assert run("monitor", "duplicate_alerts", *options) == 0
    assert collect_sorted(
        TableStore(spark, tmp_path).read("duplicate_alerts"), "euro_impact"
    ) == [1000]
