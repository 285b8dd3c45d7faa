"""Reference implementations of the queries in DuckDB SQL.

The statements favour clarity over scalability and share no code with the Spark jobs, so they serve
as an executable specification on small snapshots. They expect each table to be registered as a
view with the same name, and return times as timezone-naive UTC timestamps.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for the named query, with its includes expanded."""
    return expand_sql_includes(
        files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_includes(statement: str) -> str:
    """Replace each `{{part}}` placeholder with the shared subquery of that name."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql('parts/' + match[1])})", statement
    )
