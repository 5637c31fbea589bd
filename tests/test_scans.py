"""Test how often jobs scan the largest table, including scans run while building their plans."""

import pytest

from tests.support.books import contract, invoice
from tests.support.events import recorded_tasks, rows_per_task
from tests.support.settings import session_settings
from tieout.distributed.settings import HOT_GROUP_ROWS_SETTING
from tieout.plans import invoices

INVOICE_COUNT = 6007
SKEWS = {
    "none": lambda i: invoice(f"I{i}", amount=i),
    "one hot bill": lambda i: invoice(f"I{i}", amount=i % 3 and i),
    "one repeated row": lambda i: invoice(f"I{i % 3 and i}", amount=i % 3 and i),
}


def count_full_scans(tasks) -> int:
    """Count full scans of the invoices table. Other tables here have at most a third as many rows."""
    records_by_stage = rows_per_task(tasks, "Input Metrics", "Records Read")
    return sum(sum(task_records) // INVOICE_COUNT for task_records in records_by_stage)


def write_skewed_dataset(book, skew: str) -> str:
    return book(
        contracts=[contract()], invoices=list(map(SKEWS[skew], range(INVOICE_COUNT)))
    )


@pytest.mark.parametrize("skew", SKEWS)
def test_duplicate_detection_uses_at_most_three_scans(spark, book, skew):
    data_dir = write_skewed_dataset(book, skew)
    with session_settings(spark, {HOT_GROUP_ROWS_SETTING: "500"}), recorded_tasks(
        spark
    ) as tasks:
        duplicates = invoices.duplicate_invoices(spark, data_dir).collect()
    assert len(duplicates) == (0 if skew == "none" else INVOICE_COUNT // 3)
    assert count_full_scans(tasks) == (2 if skew == "none" else 3)


def test_quarantine_scans_once_per_sample_join_and_count(spark, book):
    data_dir = write_skewed_dataset(book, "none")
    with recorded_tasks(spark) as tasks:
        invoices.quarantine_invoices(spark, data_dir)
    # The fourth scan counts the accepted rows.
    assert count_full_scans(tasks) == 4
