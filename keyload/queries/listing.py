"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyload.queries import (
    audits,
    edits,
    estimates,
    loads,
    placement,
    requests,
    scans,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in (
            scans,
            loads,
            edits,
            requests,
            placement,
            audits,
            estimates,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
