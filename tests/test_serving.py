"""Test querying a completed build by name from another session, and auditing injected leaks."""

import pytest
from tests.support.compare import connect
from tieout.catalog import LEAK_TYPES
from tieout.cli import EXIT_CHECK_FAILED, main
from tieout.plans.audits import serve_stored_build
from tieout.plans.sql import statement
from tieout.sources.schemas import SOURCE_TABLES

REPORTS = ("leak_summary", "audit_calibration", "cohort_retention")
LAYERS = {
    "staging": SOURCE_TABLES,
    "intermediate": (
        "commission_variance",
        "rank_invoices",
        "billing_position",
        "current_stage",
        "cohort_retention",
    ),
    "mart": (*(leak.mart for leak in LEAK_TYPES), *REPORTS[:2]),
}


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_crosscheck_runs_on_csv_directory_without_modifying_it(
    spark, small_dir, tmp_path
):
    assert (
        main(
            [
                "plant",
                "--data-dir",
                small_dir,
                "--out-dir",
                str(tmp_path),
                "--seed",
                "7",
            ]
        )
        == 0
    )
    original_mtimes = get_file_mtimes(tmp_path)
    assert main(["crosscheck", "--data-dir", str(tmp_path)]) == 0
    assert (
        main(["crosscheck", "--data-dir", str(tmp_path), "--stall-days=400"])
        == EXIT_CHECK_FAILED
    )
    assert get_file_mtimes(tmp_path) == original_mtimes
