"""Staging: conform each source table to the schema that all operators expect.

Staging is idempotent and never repairs data or drops rows. It standardizes column order and types,
converts the two opportunity flags to booleans, and replaces empty optional foreign keys with null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField

from tieout.sources.schemas import FLAG_COLUMNS, SCHEMAS, check_schema

Tables = Mapping[str, DataFrame]

STAGED_VIEW_PREFIX = "stg_"

# Foreign keys that exports leave empty when there is no parent row.
_NULLABLE_FOREIGN_KEYS = {
    "opportunities": "lead_id",
    "contracts": "renewal_of",
    "commissions": "contract_id",
}


def conform(raw_df: DataFrame, table: str) -> DataFrame:
    """Stage one table. A missing or mistyped column raises, and unknown columns are dropped."""
    check_schema(raw_df, table)
    return raw_df.selectExpr(
        *(_staged_column_sql(raw_df, table, field) for field in SCHEMAS[table])
    )


def stage_tables(raw_tables: Tables) -> dict[str, DataFrame]:
    """Stage each of the named tables."""
    return {table: conform(df, table) for table, df in raw_tables.items()}


def register_views(tables: Tables, prefix: str = "") -> None:
    """Register each DataFrame as a temporary view named ``<prefix><name>``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)


def _staged_column_sql(raw_df: DataFrame, table: str, field: StructField) -> str:
    quoted_name = f"`{field.name}`"
    if field.name not in FLAG_COLUMNS:
        expr = f"CAST({quoted_name} AS {field.dataType.simpleString()})"
    elif isinstance(raw_df.schema[field.name].dataType, BooleanType):
        expr = quoted_name
    else:
        # Unlike a cast, a comparison allows predicate pushdown for filters on the flag.
        expr = f"{quoted_name} != 0"
    if _NULLABLE_FOREIGN_KEYS.get(table) == field.name:
        expr = f"nullif({expr}, '')"
    return f"{expr} AS {quoted_name}"
