"""Expected-result SQL of the jobs, one file per job, written for DuckDB over the
tables registered as views under their own names. Each file states the
job's result at its default parameters; the tests compare the Spark job with
it."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
