"""Reference SQL that defines the expected results of the built-in queries.

The statements target DuckDB, read views named after the input tables, and favour clarity and
correctness over performance. A statement's ``-- uses:`` line lists the statements it depends on.
A dependency named ``a_over_b`` is statement ``a`` run against ``b`` instead of the raw payments.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a statement as standalone SQL, with its dependencies inlined as CTEs."""
    return inline_dependencies(_load_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    graph, pending = {}, _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _parse_dependencies(_load_sql(name))
            pending += graph[name]
    ctes = [
        f"{name} AS (\n{_load_sql(name)})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_sql(name: str) -> str:
    base_name, sep, source = name.partition("_over_")
    sql = _SQL_FILES[base_name].read_text(encoding="utf-8")
    if not sep:
        return sql
    renames = {"raw_payments": source} | {
        dep: dep + sep + source for dep in _parse_dependencies(sql)
    }
    return f"-- uses: {source}\n" + re.sub(
        r"\w+", lambda match: renames.get(match[0], match[0]), sql
    )


def _parse_dependencies(sql: str) -> list[str]:
    return [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
