"""Reference SQL implementations of the queries, written for DuckDB.

Each package stores its statements in its ``sql`` directory. They express the same logic as the Spark
jobs as simply as possible, ignoring scalability, and the tests compare the jobs against them. A
``-- uses: a, b`` line makes the statements ``a`` and ``b`` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def plain_sql(name: str, *extra_roots: Path) -> str:
    """Load statement ``name`` with its dependencies inlined. It expects views named after the source tables."""
    roots = (Path(__file__).parent, *extra_roots)
    paths = [path for root in roots for path in root.glob(f"*/sql/{name}.sql")]
    if len(paths) != 1:
        raise KeyError(f"expected one statement named {name}, found {len(paths)}")
    statement = paths[0].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(statement)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{dep} AS (\n{plain_sql(dep, *extra_roots)})"
        for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
