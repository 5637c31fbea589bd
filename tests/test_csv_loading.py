"""Tests that CSV values load losslessly or fail, and that large files are split across tasks.

The malformed values in this module are synthetic test data.
"""

import csv
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import assert_same_rows, to_multiset, collect_sorted
from tests.support.events import recorded_tasks, rows_per_task
from tests.support.settings import session_settings
from tieout import SchemaError, TableStore, conform, read_tables
from tieout.sources.csv_files import WHOLE_FILE_BYTES_SETTING, read_csv
from tieout.sources.schemas import SCHEMAS

INVOICE_SCHEMA = SCHEMAS["invoices"]
VALID_ROW = dict(
    zip(INVOICE_SCHEMA.names, ["I1", "C1", "A1", "2026-05-02", "2026-05-01", "-12.5"])
)
MALFORMED_VALUES = [
    ("amount", "12,50"),
    ("amount", "1.234,56"),
    ("amount", "10.999"),
    ("amount", "1e3"),
    ("amount", "1" * 17),
    ("invoice_date", "2026"),
    ("invoice_date", "46143"),
    ("invoice_date", "2026-05-01 junk"),
    ("invoice_date", "2026-02-30"),
]


@pytest.fixture
def splitting_files(spark):
    settings = {
        WHOLE_FILE_BYTES_SETTING: "10",
        "spark.sql.files.maxPartitionBytes": "8k",
    }
    with session_settings(spark, settings):
        yield spark


def write_file(path, rows, line_end: str = "\n", encoding: str = "utf-8") -> str:
    with path.open("w", newline="", encoding=encoding) as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize("column, value", MALFORMED_VALUES)
def test_malformed_value_is_reported_and_nothing_is_stored(
    spark, tmp_path, column, value, infer_types
):
    malformed_row = {**VALID_ROW, column: value}
    write_file(
        tmp_path / "invoices.csv",
        [VALID_ROW, VALID_ROW.values(), malformed_row.values()],
    )
    store = TableStore(spark, tmp_path / "raw")
    tables = read_tables(spark, tmp_path, ["invoices"], "csv", infer_types=infer_types)
    with pytest.raises(
        SparkRuntimeException, match=f"invoices.csv: column {column} .* '{value}'"
    ):
        store.replace_all(tables)
    assert "invoices" not in store


def test_spreadsheet_serial_numbers_are_not_inferred_as_dates(spark, tmp_path):
    write_file(
        tmp_path / "invoices.csv",
        [VALID_ROW, {**VALID_ROW, "invoice_date": "46143"}.values()],
    )
    inferred_df = read_tables(spark, tmp_path, ["invoices"], "csv", infer_types=True)[
        "invoices"
    ]
    assert collect_sorted(inferred_df, "period_month", "amount") == [
        (date(2026, 5, 1), Decimal("-12.50"))
    ]
    with pytest.raises(SchemaError, match="invoices: invoice_date is int"):
        conform(inferred_df, "invoices")


@pytest.mark.parametrize(
    "breaks, line_end, encoding",
    [
        ([], "\r\n", "utf-8-sig"),
        (["\n", "\r"], "\n", "utf-8"),
        (["\r\n"], "\r\n", "utf-8-sig"),
    ],
)
def test_single_file_is_split_across_tasks(
    splitting_files, tmp_path, breaks, line_end, encoding
):
    rng = random.Random(4)
    fragments = [*',"\\\t #a\x00￿\U0001f642', '","', "first,last", *breaks]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(4000)]
    # One value spans several input splits, some of which contain no quote character.
    texts.insert(2000, "".join(["looks,plain", *breaks[:1]]) * 3000)
    rows = list(zip(texts, reversed(texts)))
    path = write_file(
        tmp_path / "texts.csv", [("first", "last"), *rows], line_end, encoding
    )

    df = read_csv(splitting_files, path, None)
    with recorded_tasks(splitting_files) as tasks:
        actual = to_multiset(df)
    assert_same_rows(
        actual, Counter((first or None, last or None) for first, last in rows)
    )
    scan_stages = [
        stage
        for stage in rows_per_task(tasks, "Input Metrics", "Records Read")
        if any(stage)
    ]
    assert df.columns == ["first", "last"] and all(
        max(s) < sum(s) / 5 for s in scan_stages
    )


@pytest.mark.parametrize(
    "content, fault",
    [
        (
            'plan_name,commission_plan_id,commission_rate,floor_price\n"A\nB",PL1,0.1,5\n',
            "header",
        ),
        ('{header}\nPL1,"A\nB",0.1,5,extra\n', "malformed record"),
        ('{header}\nPL1,"A\nB"C,0.1,5\n', "malformed record"),
        ('{header}\nPL1,"A,0.1,5\nPL2,B,0.1,5\n', "never closed"),
    ],
)
def test_split_read_rejects_malformed_csv(splitting_files, tmp_path, content, fault):
    schema = SCHEMAS["commission_plans"]
    path = tmp_path / "commission_plans.csv"
    path.write_text(content.format(header=",".join(schema.names)))
    with pytest.raises(Exception, match=f"commission_plans.csv has .*{fault}"):
        read_csv(splitting_files, str(path), schema).collect()
