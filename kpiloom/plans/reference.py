"""DuckDB statements of what some jobs return.

A job whose result plain SQL can state has a ``.sql`` file in ``sql/`` named
after it, written for DuckDB over the raw tables registered as views under
their table names. The tests run both and compare rows.
"""

from __future__ import annotations

from importlib import resources


def all_reference_sql() -> dict[str, str]:
    """The statements by job name."""
    folder = resources.files("kpiloom.plans").joinpath("sql")
    files = sorted((f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name)
    return {f.name.removesuffix(".sql"): f.read_text("utf-8").strip() for f in files}
