"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries live in a `sql` directory next to the jobs. They favour clarity over speed and serve as
an independent check; IDs generated per run are omitted. A `-- with: a, b = c` line declares a
query's dependencies: here `a`, and `c` aliased as `b`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Check whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the named query with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- with: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                names = dependency.split(" = ")
                add_cte(names[0], names[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
