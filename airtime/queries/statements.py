"""Reference SQL for the queries, in the DuckDB dialect.

The statements favor readability over scalability. Each is stored in a file next to its query and can reference
other statements by file name, as if they were tables.
"""

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path


@functools.cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _find_dependencies(name: str) -> list[str]:
    return sorted(
        _texts().keys() & re.findall(r"(?:FROM|JOIN)\s+(\w+)", _texts()[name])
    )


def has_statement(name: str) -> bool:
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with its dependencies inlined as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _find_dependencies(current)
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
