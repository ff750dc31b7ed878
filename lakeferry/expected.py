"""DuckDB reference queries that compute the expected job results for tests.

A job's query is stored at `sql/<job name>.sql` in its package. It references input tables by name, and can
also reference the shared subqueries in `sources/sql` and other jobs' queries by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sources" / "sql"


def load_expected_sql(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the reference queries under `root`, keyed by job name, with their dependencies included as CTEs."""
    shared_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
    paths = (
        path
        for path in sorted(root.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    )
    return {
        path.stem: _prepend_shared_ctes(path.read_text(encoding="utf-8"), shared_sql)
        for path in paths
    }


def _prepend_shared_ctes(query: str, shared_sql: dict[str, str]) -> str:
    dependencies = [
        name for name in shared_sql if re.search(rf"\b(FROM|JOIN) {name}\b", query)
    ]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{_prepend_shared_ctes(shared_sql[name], shared_sql)})"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
