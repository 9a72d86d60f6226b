"""Which fetches a later one replaces, and values moved to the columns their header names."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.plans import refetched
from tests.rows import landing_rows

DAY = dt.datetime(2024, 1, 1)


def page(start, end, tag, offset):
    day = lambda n: f"{DAY + dt.timedelta(n):%Y%m%d}"
    return f"landing/{tag}/w{day(start)}_{day(end)}_o{offset:09d}.csv"


@pytest.mark.parametrize("seed", range(4))
def test_replaced_fetches_equal_brute_force(spark, seed):
    """Made-up fetches with nested, overlapping, touching and equal windows."""
    rng = random.Random(seed)
    fetches = {}
    for n in range(60):
        start = rng.randint(0, 12)
        fetches[start, start + rng.randint(0, 9), f"f{n}"] = (rng.randint(1, 20), rng.random() < 0.3)
    files, asked, rows = [], [], []
    for (start, end, tag), (landed, broken) in fetches.items():
        files += [(page(start, end, tag, o), DAY + dt.timedelta(hours=landed - o)) for o in range(2)]
        asked += [(page(start, end, tag, o),) for o in range(3 if broken else 2)]
        rows += [{"unique_key": tag, P.SOURCE_FILE: page(start, end, tag, o)} for o in (0, 1, 1)]
    files.append(("landing/other.csv", DAY))
    rows += [{"unique_key": "other", P.SOURCE_FILE: "landing/other.csv"}, {"unique_key": "unlisted", P.SOURCE_FILE: page(0, 1, "unlisted", 0)}]
    listing, log = spark.createDataFrame(files, "path string, modified_at timestamp"), spark.createDataFrame(asked, "path string")
    gone = {f[2] for f, (landed, _) in fetches.items()
            if any(g[0] <= f[0] and g[1] >= f[1] and later > landed and not broken for g, (later, broken) in fetches.items())}
    kept = refetched.without_replaced(landing_rows(spark, rows), listing, log)
    assert 10 < len(gone) < 60
    assert sorted(r.unique_key for r in kept.collect()) == sorted(r["unique_key"] for r in rows if r["unique_key"] not in gone)
    assert refetched.without_replaced(kept, listing, log).count() == kept.count()


def test_values_move_to_their_columns(spark):
    names = list(P.LANDING_COLUMNS)
    swapped = names[:3] + [names[4], names[3]] + names[5:]
    headers = {"ok": ",".join(names), "swapped": ",".join(swapped), "short": ",".join(names[:-1]), "twice": ",".join([*names[:-1], names[0]]), "none": None}
    listing = spark.createDataFrame(list(headers.items()), "path string, header_line string")
    rows = landing_rows(spark, [{"agency": "a", "agency_name": None, "unique_key": "1", P.SOURCE_FILE: name} for name in [*headers, "unlisted"]])
    assert names[3:5] == ["agency", "agency_name"]
    got = {r.source_file: (r.unique_key, r.agency, r.agency_name, r.moved) for r in refetched.repair_drifted(rows, listing).collect()}
    assert got.pop("swapped") == ("1", None, "a", True)
    assert set(got.values()) == {("1", "a", None, False)} and len(got) == 5
