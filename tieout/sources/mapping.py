"""Client onboarding: configuration-driven mapping of external exports to canonical tables."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.sources.schemas import SCHEMAS, SchemaError
from tieout.sources.staging import conform


@dataclass(frozen=True)
class ExportMapping:
    """Column mapping from a client export to a canonical table.

    Attributes:
        source: The name of the client's export.
        table: The target canonical table.
        columns: A Spark SQL expression for every canonical column. A column without a source must
            be mapped to ``NULL``, so that an omitted mapping is not mistaken for missing data.
    """

    source: str
    table: str
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        if self.table not in SCHEMAS:
            raise SchemaError(f"{self.table} is not a canonical table")
        unknown_columns = sorted(set(self.columns) - set(SCHEMAS[self.table].names))
        if unknown_columns:
            raise SchemaError(
                f"{self.table} has no column {', '.join(unknown_columns)}"
            )

    @classmethod
    def from_toml(cls, text: str) -> ExportMapping:
        """Parse a mapping from a TOML string."""
        return cls(**tomllib.loads(text))

    @classmethod
    def bundled(cls, name: str) -> ExportMapping:
        """Load a mapping bundled with the library."""
        return cls.from_toml(
            (files(__package__) / "mappings" / f"{name}.toml").read_text("utf-8")
        )

    def apply(self, export_df: DataFrame) -> DataFrame:
        """Map an export to a staged table, validating it against the canonical schema."""
        mapped_df = export_df.select(
            *(expr(sql).alias(name) for name, sql in self.columns.items())
        )
        return conform(mapped_df, self.table)
