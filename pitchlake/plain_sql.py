"""Reference SQL queries that define each job's expected output.

A job's query is stored as ``<job name>.sql`` in the job's directory. It runs in DuckDB against views named
after the input tables, and is written for clarity rather than scale. It documents the job's exact
semantics, and the tests compare the job's output against it. ``${name}`` includes a query shared by several jobs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_job_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if its output cannot be expressed in SQL (e.g. a fitted model)."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(next(_PACKAGE.rglob(f"{match[1]}.sql")))

    return re.sub(r"\$\{(\w+)\}", resolve_include, path.read_text(encoding="utf-8"))
