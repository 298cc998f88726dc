"""Catalogue of the batch jobs by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventloom.plans import posts, transit

Job = Callable[[SparkSession, str], DataFrame]


def query_functions() -> dict[str, Job]:
    """Every batch job by name, each a function of (spark, data_dir)."""
    jobs: dict[str, Job] = {}
    for module in (posts, transit,):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs


def describe() -> dict[str, str]:
    """Each batch job's one-line description, from its docstring."""
    return {name: (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            for name, job in sorted(query_functions().items())}
