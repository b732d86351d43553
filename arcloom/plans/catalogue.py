"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from arcloom.plans import (
    conversion,
    grouping,
    inspection,
    maintenance,
    prediction,
    snapshots,
    stages,
    store,
    streams,
    structure,
    traversal,
)

JOB_MODULES = (
    conversion,
    inspection,
    stages,
    snapshots,
    store,
    maintenance,
    structure,
    traversal,
    grouping,
    prediction,
    streams,
)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
