"""Loads the reference DuckDB statements that define each query's expected result independently of Spark.

Each is stored in the ``sql`` folder of its query's package. An optional first line ``-- needs: a, b`` declares
the other statements it depends on.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Build a self-contained statement over the four input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text('utf-8')})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _SQL_FILES[name].read_text("utf-8").partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
