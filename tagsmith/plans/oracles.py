"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<name>.sql`` file computes the same rows as the query of that name
from the landed tables, registered as views under their table names. Tests
compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tagsmith.plans") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
