"""Job entry points. Each takes a SparkSession and a source directory, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs expressible in SQL have an equivalent query in ``sql/<job>.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs (the public functions defined in this package's modules), keyed by name."""
    modules = (
        import_module(f".{info.name}", __name__) for info in iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none.

    The query reads from views named after the source tables.
    """
    sql_dir = resources.files(__name__) / "sql"
    query_file = sql_dir / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    shared_sql = (sql_dir / "shared_tables.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_file.read_text('utf-8')})"
