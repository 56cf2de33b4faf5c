"""Reference DuckDB SQL for each job's result, written against views named after the input tables.

The queries favor clarity over performance, and the tests compare each job with its reference query.
A `-- uses: a, b` directive includes the named queries as common table expressions.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Return self-contained SQL for a job or shared query, with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{query_name}.sql")).read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                load_query(dependency)
        sql_by_name.setdefault(query_name, sql)

    load_query(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
