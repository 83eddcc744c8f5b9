"""Reference DuckDB SQL for verifying query results on small datasets.

Each statement is stored in ``sql/<query>.sql``. Its ``-- uses:`` line lists the dependencies in
``sql/shared`` that are prepended as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_statements() -> dict[str, str]:
    """Load all reference SQL statements with their CTEs, keyed by query name."""
    filenames = sorted(
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _prepend_ctes(_read(name)) for name in filenames}


def _read(name: str) -> str:
    return (_SQL_DIR / name).read_text(encoding="utf-8")


def _blocks(sql: str) -> dict[str, str]:
    """Return the direct and transitive CTE dependencies of ``sql`` in topological order."""
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            cte_sql = _read(f"shared/{name}.sql")
            ctes |= _blocks(cte_sql) | {name: cte_sql}
    return ctes


def _prepend_ctes(sql: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _blocks(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
