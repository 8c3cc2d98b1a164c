"""Permanent views in the Spark catalog, which let sessions query the warehouse without this library."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from wardmart.reports.views import build_view_queries
from wardmart.session import run_concurrently
from wardmart.sources.files import Folder


def register_views(
    warehouse_root: Folder, namespace: str, tables: Mapping[str, str]
) -> None:
    """Create or replace a view for each name and query in ``tables``, then the reporting views over them.

    Each table is exposed as a permanent view over its current files, so superseded rows are never
    visible. Other catalog objects are left untouched.
    """
    spark = warehouse_root.spark
    location = (
        warehouse_root.locate("_catalog").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for queries in (tables, build_view_queries(namespace)):
        statements = [
            f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}"
            for name, query in queries.items()
        ]
        run_concurrently(
            spark, [partial(spark.sql, statement) for statement in statements]
        )
