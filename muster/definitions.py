"""Reference SQL definitions of the queries, in the DuckDB dialect.

A definition specifies a query's expected result without regard to scale, and the tests validate
the Spark code against it. Each lives in the ``sql`` folder of its query's package, references the
source tables by name, and declares the definitions it depends on in a ``-- uses:`` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        deps[cte] = [
            dep
            for line in _USES_PATTERN.findall(_load_sql_files()[cte])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[cte] if dep not in deps]
    ctes = [
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
