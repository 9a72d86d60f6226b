"""Late pages, tied versions, failed page reads and odd keys, on made-up rows."""

import datetime as dt

import pytest

from civicflow.operators import layers, quality, versions
from civicflow.plans.merge import APPLIED_TABLE, merge_new_pages
from civicflow.sources.store import TableStore
from tests.rows import landing_rows

NOON = dt.datetime(2024, 1, 1, 12)


def listing(spark, pages):
    return spark.createDataFrame(pages, "path string, modified_at timestamp")


def row(key, page, **fields):
    return {"unique_key": key, "source_file": page, "created_date": "2024-01-01T08:00:00.000", **fields}


def test_pages_that_arrive_late_are_applied(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = [row("1", "m.csv", status="Open"), row("2", "m.csv", status="Open")]
    merge_new_pages(store, landing_rows(spark, rows), listing(spark, [("m.csv", NOON)]))
    # another page of the same second with a smaller path, an earlier one, and one missing from the listing
    rows += [row("3", "a.csv"), row("4", "z.csv"), row("2", "z.csv", status="Closed"), row("5", "unlisted.csv")]
    pages = listing(spark, [("m.csv", NOON), ("a.csv", NOON), ("z.csv", NOON - dt.timedelta(hours=1))])
    current = merge_new_pages(store, landing_rows(spark, rows), pages)
    assert {r.chave_unica: r.status for r in current.collect()} == {1: "Open", 2: "Open", 3: None, 4: None, 5: None}
    before = store.versions(APPLIED_TABLE)
    assert merge_new_pages(store, landing_rows(spark, rows), pages).count() == 5
    assert store.versions(APPLIED_TABLE) == before


def test_current_requests_are_the_cleaned_latest_versions(spark):
    # tied rows whose raw and cleaned values sort differently
    rows = [row("1", "p.csv", agency="N/A", borough="b"), row("1", "p.csv", agency="HSG", borough="a"), row("2", "p.csv", agency="abc")]
    frame, pages = landing_rows(spark, rows), listing(spark, [("p.csv", NOON)])
    want = layers.staging(versions.latest_version_per_key(frame, pages))
    got = versions.current_requests(frame, pages).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and got.count() == 2


def test_only_digits_order_a_page(spark):
    frame = landing_rows(spark, [row("-5", "p.csv"), row("7", "p.csv"), row("SR-1", "p.csv")])
    got = quality.page_slice(frame, "2024-01-01 00:00:00", "2024-01-02 00:00:00", 0, 1).collect()
    assert [r.unique_key for r in got] == ["7"]
