"""Publish a warehouse to the catalog so that analysts can query it from their own Spark sessions."""

from __future__ import annotations

import re
from functools import partial

from wardmart.model.tables import TABLES
from wardmart.quality.integrity import IntegrityError
from wardmart.reports.views import VIEWS
from wardmart.session import run_concurrently
from wardmart.warehouse.store import Batch, Warehouse


def publish_views(warehouse: Warehouse, namespace: str) -> None:
    """Register the twelve tables and three views as permanent views in the catalog's ``namespace``.

    The namespace is saved in the journal, and every later batch repoints the views at its own result.
    The views outlive the application if the catalog is persistent, such as a metastore.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", namespace, re.ASCII):
        raise ValueError(f"{namespace!r} is no name for a namespace")

    def set_namespace(batch: Batch) -> None:
        batch.namespace = namespace

    snapshot = warehouse.run_batch("publish", set_namespace)
    reader_session = warehouse.spark.newSession()
    expected_columns = {table.name: table.columns for table in TABLES}
    expected_columns |= {name: view(snapshot).columns for name, view in VIEWS.items()}

    def verify_columns(name: str) -> None:
        if (
            reader_session.table(f"{namespace}.{name}").columns
            != expected_columns[name]
        ):
            raise IntegrityError(
                f"{namespace}.{name} does not have its declared columns"
            )

    run_concurrently(
        reader_session, [partial(verify_columns, name) for name in expected_columns]
    )
