"""Reference SQL of the deterministic batch jobs, for DuckDB over the tables as views.

Each ``<job>.sql`` states what the job of the same name in
:mod:`tickframe.plans.batch` returns, in plain SQL over the tables registered
as views under their names. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has reference SQL."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
