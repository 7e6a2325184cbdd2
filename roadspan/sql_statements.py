"""Reference implementations of the jobs in plain DuckDB SQL, run against views of the input tables.

The statements favour clarity over scalability, and the tests compare job output against them. Each is
named after its job and stored in the adjacent ``sql`` directory. Shared subqueries are stored in
``operators/sql`` and ``sources/sql``, and are prepended as CTEs to any statement that references them.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files(*packages: str) -> dict[str, str]:
    paths = [
        path
        for package in packages
        for path in files(f"roadspan.{package}").joinpath("sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _load_job_sql() -> dict[str, str]:
    return _load_sql_files("plans", "streaming")


def _resolve_subqueries(sql: str) -> dict[str, str]:
    """Return the shared subqueries that ``sql`` references, directly or transitively, in dependency order."""
    shared_ctes = _load_sql_files("operators", "sources")
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            dependencies |= _resolve_subqueries(shared_ctes[name]) | {
                name: shared_ctes[name]
            }
    return dependencies


def has_statement(job: str) -> bool:
    """Return whether the job has reference SQL. Estimates, samples and models have no single correct result."""
    return job in _load_job_sql()


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared subqueries that a statement references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_statement(job: str) -> str:
    """Return the job's reference SQL as one self-contained statement."""
    return prepend_shared_ctes(_load_job_sql()[job])
