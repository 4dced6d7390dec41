"""Reference SQL statements for validating job results in DuckDB.

Each job's statement is stored next to its code as ``JOB.sql``. It is written for clarity rather than scale
and shares no logic with the job. It selects from the input tables and from the shared views in
``views/``. All timestamps are UTC.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS = Path(__file__).parent / "views"


def has_statement(job: Callable) -> bool:
    """Return whether the job has a reference SQL statement. Estimates and trained models have none."""
    return _statement_file(job).exists()


def load_statement(job: Callable) -> str:
    """Load the job's SQL statement, with the views it depends on prepended as CTEs."""
    return prepend_views(_statement_file(job).read_text(encoding="utf-8"))


def prepend_views(statement: str) -> str:
    """Prepend the views that a SQL statement depends on as CTEs."""
    views: dict[str, str] = {}
    _add_views(statement, views)
    if not views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _add_views(statement: str, views: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        view_path = _VIEWS / f"{name}.sql"
        if name not in views and view_path.exists():
            view_sql = view_path.read_text(encoding="utf-8")
            _add_views(view_sql, views)
            views[name] = view_sql


def _statement_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
