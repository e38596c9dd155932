"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``sql/<name>.sql`` file is standard SQL (DuckDB dialect) over the input
tables registered as views under their names. The tests run it with DuckDB and
compare it with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside this module."""
    folder = resources.files(__package__) / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
