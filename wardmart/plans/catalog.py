"""Registry of the built-in jobs, keyed by function name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from wardmart.plans import (
    aggregates,
    analyses,
    audits,
    dimension_changes,
    dimensions,
    facts,
    layouts,
    loads,
    predictions,
    questions,
    streams,
    upkeep,
)

_MODULES = (
    loads,
    upkeep,
    streams,
    aggregates,
    predictions,
    dimension_changes,
    dimensions,
    facts,
    layouts,
    audits,
    questions,
    analyses,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
