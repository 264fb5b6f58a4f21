"""Plain SQL statements of what each job computes, for checking the Spark jobs with a second engine.

Each job's SQL lives in `sql/<job>.sql` and reads the shared relations below
(clean tables and standard selections), which are defined once, in their own
files, over the raw tables game_attendance, media_articles and
search_interest. `reference_sql(name)` returns one self-contained statement.
The SQL uses DuckDB's dialect.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared relations, each defined over the raw tables or the ones before it.
SHARED_RELATIONS = (
    "game_parts", "media_parts", "trend_parts",
    "clean_games", "clean_media", "clean_trends", "eligible_games", "standard_selection",
    "current_games", "current_eligible_games", "current_articles", "team_headline_matches",
)


@cache
def _read(name: str) -> str:
    """The statement of one file, without its leading comment lines."""
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_RELATIONS
                  or p.stem in ("eligible_games",))


def reference_sql(name: str) -> str:
    """One statement computing job `name`, with the shared relations as CTEs."""
    body = f"SELECT * FROM {name}" if name in SHARED_RELATIONS else _read(name)
    ctes = ",\n".join(f"{rel} AS (\n{_read(rel)}\n)" for rel in SHARED_RELATIONS if (SQL_DIR / f"{rel}.sql").exists())
    head = body.lstrip()
    if head.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes},\n{head[len('WITH RECURSIVE '):]}"
    if head.upper().startswith("WITH "):
        return f"WITH {ctes},\n{head[5:]}"
    return f"WITH {ctes}\n{body}"
