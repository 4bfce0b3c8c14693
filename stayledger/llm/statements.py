"""What some corpus jobs return, stated a second time in DuckDB's SQL so that tests can compare the two."""

from __future__ import annotations

from importlib.resources import files


def statement_of(job: str) -> str | None:
    """The statement in ``sql/<job>.sql``, which reads the input tables by name; None if the job has none."""
    file = files("stayledger.llm") / "sql" / f"{job}.sql"
    return file.read_text("utf-8") if file.is_file() else None
