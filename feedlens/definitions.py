"""Reference SQL queries that define each job's expected output.

Each query is stored in a ``sql`` directory next to its job and runs on the input tables in DuckDB.
The queries favour readability over scalability. The test suite validates the jobs against them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding ``{{other}}`` includes."""
    path = next(Path(__file__).parent.rglob(f"sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition of {name}")
    return _INCLUDE_PATTERN.sub(
        lambda match: definition(match[1]), path.read_text("utf-8").strip()
    )
