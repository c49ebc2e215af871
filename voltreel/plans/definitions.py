"""Reference SQL definitions of the jobs' results, for DuckDB.

A job's definition is the ``.sql`` file of the same name next to its code. Each query is written
for clarity rather than scale, and the tests compare the job's output against it.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates and unspecified layouts have none."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` include from ``other.sql``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)
