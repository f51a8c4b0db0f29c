"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each ``sql/<name>.sql`` next to a job defines that job's expected output from the input tables,
without regard for scale. Tests compare the jobs against them. ``${other}`` includes another
statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements."""
    return set(_files())


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load a statement with all placeholders expanded."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))
