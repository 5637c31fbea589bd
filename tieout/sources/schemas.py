"""Canonical table schemas. Exports are mapped to them once, so every job runs unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INTEGER = IntegerType()
EUROS = DecimalType(18, 2)
RATE = DecimalType(9, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _adjustment_schema(entity_key: str) -> StructType:
    return _build_schema(
        adjustment_id=TEXT,
        **{entity_key: TEXT},
        adjustment_type=TEXT,
        adjustment_amount=EUROS,
        approved_by=TEXT,
        approved_date=DATE,
    )


# Column names, order and types of the exports. The first column of each table is its primary key.
SCHEMAS = {
    "commission_plans": _build_schema(
        commission_plan_id=TEXT, plan_name=TEXT, commission_rate=RATE, floor_price=EUROS
    ),
    "reps": _build_schema(
        rep_id=TEXT, rep_name=TEXT, region=TEXT, commission_plan_id=TEXT, hire_date=DATE
    ),
    "accounts": _build_schema(
        account_id=TEXT,
        account_name=TEXT,
        industry=TEXT,
        segment=TEXT,
        country=TEXT,
        created_date=DATE,
    ),
    "leads": _build_schema(
        lead_id=TEXT, account_id=TEXT, source=TEXT, created_date=DATE, status=TEXT
    ),
    "opportunities": _build_schema(
        opportunity_id=TEXT,
        account_id=TEXT,
        lead_id=TEXT,
        rep_id=TEXT,
        created_date=DATE,
        close_date=DATE,
        stage=TEXT,
        amount=EUROS,
        is_closed=INTEGER,
        is_won=INTEGER,
    ),
    "opportunity_stage_history": _build_schema(
        history_id=TEXT,
        opportunity_id=TEXT,
        stage=TEXT,
        entered_at=DATE,
        exited_at=DATE,
    ),
    "contracts": _build_schema(
        contract_id=TEXT,
        opportunity_id=TEXT,
        account_id=TEXT,
        renewal_of=TEXT,
        start_date=DATE,
        end_date=DATE,
        term_months=INTEGER,
        acv=EUROS,
        status=TEXT,
    ),
    "invoices": _build_schema(
        invoice_id=TEXT,
        contract_id=TEXT,
        account_id=TEXT,
        invoice_date=DATE,
        period_month=DATE,
        amount=EUROS,
    ),
    "commissions": _build_schema(
        commission_id=TEXT,
        opportunity_id=TEXT,
        rep_id=TEXT,
        contract_id=TEXT,
        commission_amount=EUROS,
        paid_date=DATE,
    ),
    "commission_adjustments": _adjustment_schema("commission_id"),
    "billing_adjustments": _adjustment_schema("contract_id"),
    "leak_labels": _build_schema(
        leak_id=TEXT,
        leak_type=TEXT,
        impact_class=TEXT,
        entity_type=TEXT,
        entity_id=TEXT,
        euro_impact=EUROS,
        description=TEXT,
    ),
}

# Exported as 0 or 1, and staged as booleans.
FLAG_COLUMNS = ("is_closed", "is_won")

STAGE_HISTORY_TABLE = "opportunity_stage_history"
LABELS_TABLE = "leak_labels"
ADJUSTMENT_TABLES = ("commission_adjustments", "billing_adjustments")
BILLING_TABLES = ("contracts", "invoices", "billing_adjustments")
COMMISSION_TABLES = (
    "commissions",
    "opportunities",
    "reps",
    "commission_plans",
    "commission_adjustments",
)
ALL_TABLES = tuple(SCHEMAS)
SOURCE_TABLES = tuple(table for table in ALL_TABLES if table != LABELS_TABLE)
DETECTION_TABLES = tuple(table for table in SOURCE_TABLES if table != "accounts")


class SchemaError(ValueError):
    """Raised when a canonical column is missing or has an incompatible type."""


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty canonical table, e.g. for a client without an adjustment register."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def check_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _can_cast_losslessly(actual_types[field.name], field):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _can_cast_losslessly(actual: DataType, field: StructField) -> bool:
    expected = field.dataType
    if actual == expected or isinstance(actual, NullType):
        return True
    if isinstance(actual, BooleanType):
        return field.name in FLAG_COLUMNS
    if isinstance(actual, DecimalType):
        return isinstance(expected, DecimalType) and actual.scale <= expected.scale
    return isinstance(actual, IntegralType) and isinstance(
        expected, (IntegerType, DecimalType)
    )
