"""Reference implementations of the jobs in plain SQL for DuckDB.

Each job's query is stored next to its module, in ``sql/<job name>.sql``, and targets the default
study. The queries favour clarity over performance, and the tests check each job against its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_FILES = (
    _PACKAGE_DIR / "sources/sql/typed_inputs.sql",
    _PACKAGE_DIR / "plans/sql/study_steps.sql",
    _PACKAGE_DIR / "plans/sql/batch_steps.sql",
)


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_reference_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Only jobs with exact results have one."""
    return _get_sql_path(job).exists()


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query so that it depends only on the input tables."""
    shared_ctes = ",\n".join(
        path.read_text("utf-8").strip() for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def get_reference_sql(job: Callable) -> str:
    """Return the job's reference query, which reads from views named after the input tables."""
    return prepend_shared_ctes(_get_sql_path(job).read_text("utf-8"))
