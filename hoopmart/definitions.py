"""Reference SQL definitions of each job's output, for running in DuckDB on small feeds.

A job's query is stored next to its module, in ``sql/<job>.sql``. It can reference the feeds by name
and the CTEs in the two shared files. No job depends on these definitions.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_PATHS = (
    _PACKAGE_DIR / "sources/sql/records.sql",
    _PACKAGE_DIR / "plans/sql/entities.sql",
)


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to the query and return the complete statement."""
    ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_CTE_PATHS
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query.strip()}\n)"


def has_sql_definition(job: Callable) -> bool:
    return _path(job).exists()


def get_sql_definition(job: Callable) -> str:
    """Return the SQL statement equivalent to running the job with its default arguments."""
    return with_shared_ctes(_path(job).read_text(encoding="utf-8"))


def _path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
