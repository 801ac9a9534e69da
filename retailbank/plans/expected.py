"""Independent SQL statements of what the report jobs return.

Each ``sql/<name>.sql`` file states one job's result in plain SQL over the
raw tables (``bank_customers``, ``bank_transactions``, ``landing_lines``)
registered as views.  The statements are written separately from the
Spark code, with the same tie-breaking rules, and are used to check the
jobs on any copy of the tables with an embedded SQL engine.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("retailbank.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files("retailbank.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
