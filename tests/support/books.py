"""Row factories for the canonical tables. Tests override only the values they depend on."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.sources.schemas import SCHEMAS

ARROW_SCHEMAS = {table: to_arrow_schema(schema) for table, schema in SCHEMAS.items()}
ARROW_SCHEMAS["orders"] = pa.schema(
    {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": pa.string(),
        "o_totalprice": pa.float64(),
        "o_orderdate": pa.timestamp("us"),
    }
)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir``. Tables that are not provided are written empty."""
    assert set(tables) <= set(ARROW_SCHEMAS)
    for table in ARROW_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file. Dates and amounts may be strings; missing values become null."""
    schema = ARROW_SCHEMAS[table]
    typed_rows = [
        {name: _coerce_value(v, schema.field(name).type) for name, v in row.items()}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def read_dataset(data_dir: str, *tables: str) -> dict[str, list[dict]]:
    """Read the rows of the given tables, defaulting to all canonical tables."""
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in tables or SCHEMAS
    }


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def months(start_month: str, end_month: str) -> list[date]:
    """Return the first day of each month in an inclusive ``YYYY-MM`` range."""
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1 for month in (start_month, end_month)
    )
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]


def contract(contract_id: str = "C1", **overrides) -> dict:
    """Build an active contract with 1,000 due in each of the eight months up to the audit date."""
    return {
        "contract_id": contract_id,
        "opportunity_id": "D1",
        "account_id": "A1",
        "start_date": "2025-10-15",
        "end_date": "2026-10-15",
        "term_months": 12,
        "acv": 12_000,
        "status": "Active",
        **overrides,
    }


def invoice(
    invoice_id: str, period: str | date | None = "2026-05-01", **overrides
) -> dict:
    return {
        "invoice_id": invoice_id,
        "contract_id": "C1",
        "account_id": "A1",
        "invoice_date": period,
        "period_month": period,
        "amount": 1000,
        **overrides,
    }


def monthly_invoices(
    start_month: str, end_month: str, contract_id: str = "C1", **overrides
) -> list[dict]:
    """Build one invoice for each month in an inclusive range."""
    return [
        invoice(f"{contract_id}/{month}", month, contract_id=contract_id, **overrides)
        for month in months(start_month, end_month)
    ]


def won_deal(opportunity_id: str = "D1", **overrides) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "account_id": "A1",
        "lead_id": "L1",
        "rep_id": "R1",
        "created_date": "2025-08-01",
        "close_date": "2025-10-01",
        "stage": "Closed Won",
        "amount": 10_000,
        "is_closed": 1,
        "is_won": 1,
        **overrides,
    }


def open_deal(opportunity_id: str = "D1", **overrides) -> dict:
    defaults = {"close_date": None, "stage": "Proposal", "is_closed": 0, "is_won": 0}
    return won_deal(opportunity_id, **{**defaults, **overrides})


def stage_history_row(
    history_id: str, entered: str | None, exited: str | None = None, **overrides
) -> dict:
    return {
        "history_id": history_id,
        "opportunity_id": "D1",
        "stage": "Proposal",
        "entered_at": entered,
        "exited_at": exited,
        **overrides,
    }


def payout(amount, commission_id: str = "P1", **overrides) -> dict:
    return {
        "commission_id": commission_id,
        "opportunity_id": "D1",
        "rep_id": "R1",
        "commission_amount": amount,
        "paid_date": "2025-10-31",
        **overrides,
    }


def commission_adjustment(amount, commission_id: str = "P1", **overrides) -> dict:
    return _approved_adjustment(amount, commission_id=commission_id, **overrides)


def billing_adjustment(amount, contract_id: str = "C1", **overrides) -> dict:
    return _approved_adjustment(amount, contract_id=contract_id, **overrides)


def _approved_adjustment(amount, **overrides) -> dict:
    defaults = {
        "adjustment_id": "X1",
        "approved_by": "Finance",
        "approved_date": "2026-01-10",
    }
    return {**defaults, "adjustment_amount": amount, **overrides}


# Rep R1 earns a 10% commission on each deal.
TEN_PERCENT_REP = {
    "commission_plans": [{"commission_plan_id": "PL1", "commission_rate": "0.1"}],
    "reps": [{"rep_id": "R1", "region": "EMEA", "commission_plan_id": "PL1"}],
}
