"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

Each job has a ``.sql`` file of the same name next to it. These queries favor clarity over scalability,
and the tests compare the Spark jobs' output against them. All of them can use the common table
expressions (CTEs) in ``definitions.sql``.
"""

from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).with_suffix(".sql")


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that has the common CTEs in scope."""
    return f"{_COMMON_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query.rstrip()}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Return a mapping from each job name to its complete reference query."""
    sql_paths = sorted(
        path
        for path in _COMMON_SQL_PATH.parent.rglob("*.sql")
        if path != _COMMON_SQL_PATH
    )
    return {
        path.stem: with_common_ctes(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
