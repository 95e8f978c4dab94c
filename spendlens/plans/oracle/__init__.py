"""DuckDB statements of what the queries return, used to test them.

Each ``<query>.sql`` file in this folder states one query's result over
views named after the tables.  They are independent formulations (plain
SQL), so a test that compares the Spark plan with them checks the result,
not the plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
