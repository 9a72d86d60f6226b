"""The versioned store, the current-table merge, status spells and reopen
detection on small made-up pages."""

import datetime as dt

from pyspark.sql import functions as F

from civicflow.operators import versions
from civicflow.sources.store import TableStore
from tests.rows import landing_rows

D = dt.datetime


def test_store_versions_and_partitions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.publish("t", spark.createDataFrame([(1,)], "a int"))
    store.publish("t", spark.createDataFrame([(2,), (3,)], "a int"))
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    assert len(store.versions("t")) == 2
    df = spark.createDataFrame([(2024, 1, "a"), (2024, 2, "b")], "year int, month int, v string")
    store.publish_partitions("p", df, ["year", "month"])
    store.publish_partitions("p", spark.createDataFrame([(2024, 2, "c")], "year int, month int, v string"),
                             ["year", "month"])
    got = sorted((r["year"], r["month"], r["v"]) for r in store.read_partitions("p", ["year", "month"]).collect())
    assert got == [(2024, 1, "a"), (2024, 2, "c")]
    store.publish_group("g", {"x": spark.createDataFrame([(1,)], "a int"), "y": spark.createDataFrame([(2,)], "a int")})
    assert store.read_group("g", "y").first()[0] == 2


def pages(spark):
    # Made-up versions of two requests across three pages.
    rows = [
        {"unique_key": "1", "status": "Open", "resolution_action_updated_date": "2024-01-02T00:00:00", "source_file": "a"},
        {"unique_key": "1", "status": "Closed", "resolution_action_updated_date": "2024-01-05T00:00:00", "source_file": "b"},
        {"unique_key": "1", "status": "Open", "resolution_action_updated_date": "2024-01-04T00:00:00", "source_file": "c"},
        {"unique_key": "2", "status": "Closed", "source_file": "a"},
        {"unique_key": "2", "status": "Closed", "source_file": "a"},
        {"unique_key": "SR-3", "status": "Open", "source_file": "c"},
    ]
    listing = spark.createDataFrame([("a", D(2024, 1, 10)), ("b", D(2024, 1, 11)), ("c", D(2024, 1, 12))],
                                    "path string, modified_at timestamp")
    return landing_rows(spark, rows), listing


def test_latest_version_and_merge_law(spark):
    lnd, listing = pages(spark)
    latest = {r["chave_unica"]: (r["status"], r["source_file"]) for r in versions.latest_version_per_key(lnd, listing).collect()}
    assert latest == {1: ("Closed", "b"), 2: ("Closed", "a")}
    rows = versions.arriving_rows(lnd, listing)
    at_once = versions.merge_rows(None, rows)
    one_by_one = None
    for page in ["a", "b", "c"]:
        one_by_one = versions.merge_rows(one_by_one, rows.where(F.col("source_file") == page))
    again = versions.merge_rows(one_by_one, rows.where(F.col("source_file") == "b"))
    key = lambda df: sorted((r["chave_unica"], r["status"], r["source_file"]) for r in df.collect())
    assert key(at_once) == key(one_by_one) == key(again) == [(1, "Open", "c"), (2, "Closed", "a")]


def test_status_history_and_reopened(spark):
    lnd, listing = pages(spark)
    spells = sorted((r["chave_unica"], r["status"], r["valid_from"], r["valid_to"])
                    for r in versions.status_history(lnd, listing).collect())
    assert spells == [(1, "Closed", D(2024, 1, 11), D(2024, 1, 12)), (1, "Open", D(2024, 1, 10), D(2024, 1, 11)),
                      (1, "Open", D(2024, 1, 12), None), (2, "Closed", D(2024, 1, 10), None)]
    reopened = [tuple(r) for r in versions.reopened_requests(lnd, listing).collect()]
    assert reopened == [(1, D(2024, 1, 11), D(2024, 1, 12), "Open")]


def brute_sessions(rows, gap_h=2.0):
    out = []
    by_place = {}
    for key, addr, c in rows:
        by_place.setdefault(addr, []).append((c, key))
    for addr, evs in by_place.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() / 3600 > gap_h:
                out.append((addr, cur[0][0], cur[-1][0], len(cur))) if len(cur) >= 2 else None
                cur = [e]
            else:
                cur.append(e)
        if len(cur) >= 2:
            out.append((addr, cur[0][0], cur[-1][0], len(cur)))
    return sorted(out)


def brute_repeats(rows, max_h=24.0):
    out, by_group = [], {}
    for key, addr, c in rows:
        by_group.setdefault(addr, []).append((c, key))
    for evs in by_group.values():
        evs.sort()
        for (pc, pk), (cc, ck) in zip(evs, evs[1:]):
            h = (cc - pc).total_seconds() / 3600
            if h <= max_h:
                out.append((ck, pk, h))
    return sorted(out)


def test_sessions_and_repeats_across_day_and_week_edges(spark):
    import random
    random.seed(5)
    # Made-up requests at three addresses: dense bursts across midnight and
    # week edges, exact 2-hour and 24-hour gaps, and ties in time.
    base = D(2024, 1, 6, 20)
    rows, key = [], 1
    for addr in ["A St", "B St", "C St"]:
        t = base
        for _ in range(120):
            t = t + dt.timedelta(minutes=random.choice([5, 30, 90, 120, 121, 600, 1440, 1441, 3000]))
            rows.append((key, addr, t))
            key += 1
    rows.append((key, "A St", rows[0][2]))
    df = spark.createDataFrame([(k, a, "North", "Noise", c) for k, a, c in rows],
                               "chave_unica long, endereco_incidente string, bairro string, tipo_reclamacao string, "
                               "data_criacao timestamp")
    got = sorted((r[0], r[2], r[3], r[4]) for r in versions.address_sessions(df).collect())
    assert got == brute_sessions(rows)
    got_rep = sorted((r[0], r[1], round(r[2], 9)) for r in versions.repeat_location_complaints(df).collect())
    assert got_rep == [(a, b, round(h, 9)) for a, b, h in brute_repeats(rows)]


def test_store_reuses_a_version_only_for_the_same_inputs(spark, scratch_dir):
    import os
    store = TableStore(spark, scratch_dir + "/tables")
    src = scratch_dir + "/in"
    os.makedirs(src)
    with open(src + "/a.txt", "w") as fh:
        fh.write("one")
    first = store.fingerprint([src])
    store.publish("t", spark.createDataFrame([(1,)], "a int"), source=first)
    assert store.read_current("t", first).first()[0] == 1
    with open(src + "/b.txt", "w") as fh:
        fh.write("two")
    second = store.fingerprint([src])
    assert second != first and store.read_current("t", second) is None
    store.publish("t", spark.createDataFrame([(2,)], "a int"))
    assert store.read_current("t", first) is None
