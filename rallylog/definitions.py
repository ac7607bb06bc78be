"""Independent reference queries, in DuckDB SQL, that define each job's expected output.

The queries live in the ``sql`` directories next to the jobs. They reference input tables by name
and use the shared views in ``sources/sql``. They favor readability over scalability; the tests
compare every job against its reference query.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_FILES = {path.stem: path for path in _PACKAGE_DIR.glob("sources/sql/*.sql")}
_SQL_FILES = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def list_sql_jobs() -> list[str]:
    return sorted(_SQL_FILES.keys() - _VIEW_FILES.keys())


def build_query(job: str) -> str:
    """Build a self-contained query for ``job``, with its view dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{read_sql(name)})" for name in resolve_view_dependencies(job)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{read_sql(job)})" if ctes else read_sql(job)


def read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def resolve_view_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of query ``name`` in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", read_sql(name))
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            view
            for dep in direct_deps
            for view in (*resolve_view_dependencies(dep), dep)
        )
    )
