"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views named after them.  The
SQL lives in ``zonalytics/plans/sql/<job>.sql`` beside the code; tests compare
each job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every ``.sql`` file shipped with the package."""
    out: dict[str, str] = {}
    for entry in resources.files("zonalytics.plans.sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
