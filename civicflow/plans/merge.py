"""Upsert of landed pages into the current-requests table.

Each run applies every page that is not in the table of applied pages,
however late it arrived, and merges all of them at once.  The merged table is
published first and the applied pages after it.  A run that stops between the
two applies its pages again, which changes nothing because the merge keeps the
latest arrival per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators import versions
from civicflow.sources.store import TableStore

CURRENT_TABLE = "current_requests"
APPLIED_TABLE = "current_requests_pages"


def merge_new_pages(store: TableStore, landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Apply every page not applied yet; return the current table.

    A page is known by its path and landing time, so one that lands anew, or
    is listed only later, is applied again with its new time.
    """
    rows = versions.arriving_rows(landing, listing).withColumns(
        {"_page": F.col("_arrival.p"), "_landed": F.col("_arrival.t")})
    applied = store.read(APPLIED_TABLE) if store.exists(APPLIED_TABLE) else None
    if applied is not None:
        rows = rows.join(applied, ["_page", "_landed"], "left_anti")
    pages = rows.select("_page", "_landed").distinct()
    if applied is not None and pages.isEmpty():
        return store.read(CURRENT_TABLE)
    before = store.read(CURRENT_TABLE) if store.exists(CURRENT_TABLE) else None
    current = store.publish(CURRENT_TABLE, versions.merge_rows(before, rows))
    store.publish(APPLIED_TABLE, pages if applied is None else applied.unionByName(pages))
    return current
