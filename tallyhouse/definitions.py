"""Reference definitions of each query, written as plain DuckDB SQL over the input tables.

The statements live in the ``sql`` directory of the query's package. They favour clarity over
performance, and the tests compare the Spark results against them. A ``-- uses: a, b as c``
directive includes other statements as CTEs, with optional aliases.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement with its dependencies recursively inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = [
        item.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for item in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{get_sql_definition(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
