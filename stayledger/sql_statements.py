"""Load the DuckDB reference queries that tests compare job results against.

A job's query is ``sql/<job>.sql`` in the job's own package. It reads the input tables by name, and may
use the common table expressions (CTEs) in ``plans/sql/shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = [files("stayledger.plans") / "sql", files("stayledger.streaming") / "sql"]
_SHARED_SQL_DIR = _SQL_DIRS[0] / "shared"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
        if file.is_file()
    )


def load_job_sql(job_name: str) -> str | None:
    """Return the job's reference query with the shared CTEs it uses prepended, or None if it has no query."""
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{job_name}.sql").is_file():
            return _prepend_shared_ctes(
                (sql_dir / f"{job_name}.sql").read_text("utf-8")
            )
    return None


def _prepend_shared_ctes(sql: str) -> str:
    cte_files = {
        file.name.removesuffix(".sql"): file for file in _SHARED_SQL_DIR.iterdir()
    }
    used_ctes = [
        name for name in sorted(cte_files) if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    if not used_ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{_prepend_shared_ctes(cte_files[name].read_text('utf-8'))})"
        for name in used_ctes
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})\n"
