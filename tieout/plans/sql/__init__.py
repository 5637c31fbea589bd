"""Reference implementations of the queries in DuckDB SQL, using the default parameters.

The statements favour readability over performance. Tests compare each query with the SQL file of
the same name. A file declares its dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    names = (path.name for path in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def statement(name: str) -> str:
    """Return a standalone statement over the raw tables, with its dependencies inlined as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        lines = _USES_PATTERN.findall(_read_statement(current))
        dependencies[current] = [dep for line in lines for dep in line.split(", ")]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]

    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    if not cte_names:
        return _read_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_statement(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_statement(name)})"


def _read_statement(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
