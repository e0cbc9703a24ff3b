"""Reference SQL definitions of job results, which the tests run on DuckDB.

Each `<name>.sql` is stored next to the equivalent Spark implementation. It refers to input tables
by name, and `{{other}}` expands to the definition in `other.sql`. Jobs do not need these files at
runtime, so they are part of the source tree only and are not installed.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a result has a SQL definition. Approximations and model outputs do not."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the DuckDB statement for the named result, with all references expanded."""
    return expand_sql_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each `{{name}}` in a statement with that definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )
