"""Reference SQL statements that define the expected result of each query.

Each package stores them in its `sql` directory. They use the DuckDB dialect and the table names
from the README, and are written for clarity rather than speed. The tests compare every query with
the statement of the same name. A `{{name}}` placeholder includes another file as a subquery.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether any package contains `name`.sql."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load `name`.sql and recursively expand its placeholders."""
    return expand_statement(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_statement(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named statement in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql.strip()
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
