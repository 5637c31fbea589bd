"""Tests for file I/O, schemas, staging and export mappings."""

import csv
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support.books import invoice, read_dataset
from tests.support.compare import assert_same_rows, to_multiset, collect_sorted
from tieout import ExportMapping, SchemaError, conform, read_tables, write_tables
from tieout.plans import loading
from tieout.plans.registry import QUERIES
from tieout.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tieout.sources.schemas import (
    FLAG_COLUMNS,
    STAGE_HISTORY_TABLE,
    SCHEMAS,
    SOURCE_TABLES,
)

PLAN_HEADER = "commission_plan_id,plan_name,commission_rate,floor_price"


def weight(value):
    if isinstance(value, str):
        return len(value)
    return (value - date(1970, 1, 1)).days if isinstance(value, date) else value


@pytest.mark.parametrize("fmt", ["csv", "parquet", "orc"])
def test_round_trip_preserves_values(spark, messy_dir, tmp_path, fmt):
    write_tables(spark, read_tables(spark, messy_dir), str(tmp_path), fmt)
    loaded = read_tables(spark, str(tmp_path), fmt=fmt)
    for table, rows in read_dataset(messy_dir).items():
        expected = Counter(
            tuple(
                None if fmt == "csv" and value == "" else value
                for value in row.values()
            )
            for row in rows
        )
        assert_same_rows(to_multiset(loaded[table]), expected)


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    # Synthetic fuzz input, deliberately garbled.
    rng = random.Random(2)
    tokens = [*",\"\\\n\r\t '#a\x00\x1a﻿ \U0001f642", "\r\n", '""', "NA", "null"]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    rows = list(zip(texts, reversed(texts)))
    df = spark.createDataFrame(rows, "first string, last string")
    write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(
        to_multiset(read_csv(spark, str(tmp_path / "texts"), df.schema)), Counter(rows)
    )

    parsed = Counter()
    for part_file in (tmp_path / "texts").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            parsed.update(map(tuple, list(csv.reader(csv_file))[1:]))
    assert_same_rows(parsed, Counter(rows))


@pytest.mark.parametrize("infer_types", [False, True])
def test_csv_round_trips_boundary_dates(spark, book, tmp_path, infer_types):
    days = [
        "0001-01-01",
        "1582-10-10",
        "1899-12-31",
        "1969-12-31",
        "2024-02-29",
        "9999-12-31",
    ]
    original = read_tables(
        spark, book(invoices=[invoice(day, day) for day in days]), ["invoices"]
    )
    write_tables(spark, original, str(tmp_path), "csv")
    loaded = read_tables(
        spark, str(tmp_path), ["invoices"], "csv", infer_types=infer_types
    )
    assert to_multiset(loaded["invoices"]) == to_multiset(original["invoices"])


def test_read_csv_handles_crlf_and_bom(spark, tmp_path):
    path = tmp_path / "commission_plans.csv"
    path.write_bytes(f'﻿{PLAN_HEADER}\r\nPL1,"A, B",0.1,\r\nPL2,C,0.2,5\r\n'.encode())
    plans_df = read_csv(spark, str(path), SCHEMAS["commission_plans"])
    assert collect_sorted(plans_df) == [
        ("PL1", "A, B", Decimal("0.1"), None),
        ("PL2", "C", Decimal("0.2"), 5),
    ]


def test_schema_inference_preserves_leading_zeros_and_decimal_precision(
    spark, book, tmp_path
):
    row = invoice(
        "007", contract_id="1e3", invoice_date=None, amount="9007199254740993.01"
    )
    original = read_tables(spark, book(invoices=[row]), ["invoices"])
    write_tables(spark, original, str(tmp_path), "csv")
    inferred_types = dict(
        read_csv_inferred(spark, str(tmp_path / "invoices.csv")).dtypes
    )
    assert (inferred_types["invoice_id"], inferred_types["period_month"]) == (
        "int",
        "date",
    )
    loaded = read_tables(spark, str(tmp_path), ["invoices"], "csv", infer_types=True)
    assert to_multiset(conform(loaded["invoices"], "invoices")) == to_multiset(
        original["invoices"]
    )


def test_load_profile_matches_python_reference(spark, messy_dir):
    expected = Counter()
    for table, rows in read_dataset(messy_dir).items():
        for column in SCHEMAS[table].names:
            values = [row[column] for row in rows if row[column] not in (None, "")]
            counts = len(rows), len(rows) - len(values), len(set(values))
            expected[table, column, *counts, sum(map(weight, values))] += 1
    assert_same_rows(to_multiset(loading.load_source_files(spark, messy_dir)), expected)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_staging_profile_matches_sql_views(spark, request, folder):
    profile_df = loading.stage_source_tables(spark, request.getfixturevalue(folder))
    expected = Counter()
    for table in SOURCE_TABLES:
        rows = spark.sql(f"SELECT * FROM stg_{table}").collect()
        for position, column in enumerate(SCHEMAS[table].names, start=1):
            values = [row[column] for row in rows if row[column] is not None]
            counts = len(rows), len(rows) - len(values), len(set(values))
            expected[table, column, position, *counts] += 1
    assert_same_rows(to_multiset(profile_df), expected)


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_staging_normalizes_only_flags_and_optional_keys_and_is_idempotent(
    spark, messy_dir, table
):
    optional_foreign_keys = {
        ("opportunities", "lead_id"),
        ("contracts", "renewal_of"),
        ("commissions", "contract_id"),
    }

    def normalize_value(column, value):
        if column in FLAG_COLUMNS and value is not None:
            return value != 0
        return value or None if (table, column) in optional_foreign_keys else value

    rows = read_dataset(messy_dir, table)[table]
    expected = Counter(
        tuple(normalize_value(*cell) for cell in row.items()) for row in rows
    )
    staged_df = QUERIES[
        "stage_history" if table == STAGE_HISTORY_TABLE else f"stage_{table}"
    ](spark, messy_dir)
    assert_same_rows(to_multiset(staged_df), expected)
    assert_same_rows(to_multiset(conform(staged_df, table)), expected)


def test_staging_drops_unknown_columns_and_reports_all_schema_errors(spark, messy_dir):
    raw_df = read_tables(spark, messy_dir, ["invoices"])["invoices"]
    reordered_df = raw_df.select(lit(1).alias("note"), *reversed(raw_df.columns))
    assert conform(reordered_df, "invoices").columns == raw_df.columns
    with pytest.raises(SchemaError, match="account_id is missing; amount is double"):
        conform(raw_df.drop("account_id").withColumn("amount", lit(0.1)), "invoices")


def test_mapping_requires_exactly_the_canonical_columns(spark):
    export_df = spark.sql("SELECT 7 AS code, 12 AS percent")
    columns = {
        "commission_plan_id": "concat('PL', code)",
        "plan_name": "NULL",
        "commission_rate": "CAST(percent * 0.01 AS DECIMAL(9, 6))",
    }
    with pytest.raises(SchemaError, match="floor_price is missing"):
        ExportMapping("plans", "commission_plans", columns).apply(export_df)
    with pytest.raises(SchemaError, match="no column floor"):
        ExportMapping("plans", "commission_plans", {**columns, "floor": "0"})
    valid_mapping = ExportMapping(
        "plans", "commission_plans", {**columns, "floor_price": "0"}
    )
    assert collect_sorted(valid_mapping.apply(export_df)) == [
        ("PL7", None, Decimal("0.12"), 0)
    ]
