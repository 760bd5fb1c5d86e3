"""Reference SQL queries for the jobs' results, in the DuckDB dialect.

The queries favor clarity over scalability and are used to validate the jobs on small datasets
with the example settings.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_PATH = Path(__file__).parent / "plans" / "terms.sql"


def statement_file(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def build_statement(job: Callable) -> str:
    """Build a self-contained query for the job's result, over views named after the landed tables."""
    shared_sql, query = (
        path.read_text(encoding="utf-8") for path in (_TERMS_PATH, statement_file(job))
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"
