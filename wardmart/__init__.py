"""A hospital encounter warehouse on Spark: a star schema with full loads, incremental loads and reports."""

from wardmart.model.derived import DerivedStar
from wardmart.session import session_builder
from wardmart.sources.extracts import Extract
from wardmart.warehouse.loads import (
    daily_load,
    full_load,
    install,
    nightly_run,
    refresh_summary_month,
)
from wardmart.warehouse.store import Warehouse

__all__ = [
    "DerivedStar",
    "Extract",
    "Warehouse",
    "daily_load",
    "full_load",
    "install",
    "nightly_run",
    "refresh_summary_month",
    "session_builder",
]
