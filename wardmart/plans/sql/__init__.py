"""Reference DuckDB queries that define each job's expected output from the source tables.

The queries are deliberately naive, using self-joins and correlated subqueries, and share no code
with the jobs. They are too slow for production but easy to review.
"""

from __future__ import annotations

from importlib.resources import files


def get_expected_sql(job_name: str) -> str:
    """Return the complete reference query for a job, including the shared CTEs."""
    return with_shared_ctes(get_job_query(job_name))


def get_job_query(job_name: str) -> str:
    """Read a job's reference query without the shared CTEs."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``facts``, so that ``query`` can select from them."""
    shared_ctes = files(__name__).joinpath("shared_definitions.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query})"
