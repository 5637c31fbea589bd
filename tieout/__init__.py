"""Revenue reconciliation on Spark: find mismatches across sales, contracts, billing and payouts."""

from tieout.config import AuditConfig
from tieout.operators.findings import Detectors, all_findings
from tieout.session import build_session
from tieout.sources.folders import read_tables, write_tables
from tieout.sources.mapping import ExportMapping
from tieout.sources.schemas import SchemaError
from tieout.sources.staging import conform, stage_tables
from tieout.sources.store import TableStore

__all__ = [
    "AuditConfig",
    "Detectors",
    "ExportMapping",
    "SchemaError",
    "TableStore",
    "all_findings",
    "build_session",
    "conform",
    "read_tables",
    "stage_tables",
    "write_tables",
]
