"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.plans import (
    audits,
    billing,
    checks,
    commissions,
    customers,
    deals,
    incremental,
    invoices,
    loading,
    predictions,
    reports,
    streams,
)

_MODULES = (
    audits,
    reports,
    loading,
    checks,
    invoices,
    billing,
    commissions,
    deals,
    customers,
    incremental,
    streams,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
