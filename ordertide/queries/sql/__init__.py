"""DuckDB SQL equivalents of the queries, run against views named after the dataset's tables.

Each `<query>.sql` defines one query. It can select from any other file here or in `terms/` by that file's name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}


def has_statement(query_name: str) -> bool:
    return (_SQL_DIR / f"{query_name}.sql").exists()


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement that includes the query's dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(name: str) -> None:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in sql_by_name:
                add_with_dependencies(dependency)
        sql_by_name[name] = sql

    add_with_dependencies(query_name)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
