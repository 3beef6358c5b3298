"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each query is named after its job and stored in the `sql` directory next to the job's code. It
specifies the result without regard for scale, and the tests compare the job's output against it.
A name in double braces expands to the query of that name as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_find_sql_files())


def load(name: str) -> str:
    """Load a query and recursively expand its includes, ready to run on the input tables."""
    query = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load(match[1])}\n)", query)
