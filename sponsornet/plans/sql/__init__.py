"""Reference SQL for the named jobs.

Each ``<job>.sql`` file states, in plain SQL over the input tables (one view
per table, under the table's name), what the job of the same name returns.
The SQL runs on DuckDB and serves as an independent check of the Spark jobs.
Dollar amounts are computed in exact integer arithmetic there, since DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every job that has one."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
