"""New pages change the published tables as a full build would."""

import pytest
from pyspark.sql import functions as F

from civicflow.operators import layers
from civicflow.plans import build, upkeep
from civicflow.sources.store import TableStore
from tests.conftest import data_dir
from tests.rows import landing_rows


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def assert_equals_full_build(store, stg):
    assert multiset(store.read(build.STAGING_TABLE)) == multiset(stg)
    for name, table in build.trusted_tables(stg).items():
        got = store.read_group(build.TRUSTED, name)
        assert got.columns == table.columns, name
        assert multiset(got) == multiset(table), name


# made-up requests: keys return in later pages with another agency, channel or close time
BATCHES = [
    [("1", "HPD", "A", None, "2024-01-20"), ("1", "HPD", "A", None, None), ("2", "DOT", "B", "PHONE", "2024-03-01"), ("x", "DOT", None, "ONLINE", None)],
    [("1", "HPD", "A", "PHONE", "2024-01-02"), ("3", None, None, None, "2024-01-05")],
    [("2", "DOT", "C", "MOBILE", "2024-01-09"), ("1", "DOT", "B", "ONLINE", "2024-02-20"), ("4", "DOT", "B", None, None)],
    [("4", "DOT", "B", None, "2024-05-05"), ("4", "DOT", "B", None, "2024-05-05")],
    [("2", "HPD", "A", "ONLINE", None), ("5", "NYPD", "D", "PHONE", "1900-01-01")],
]


def staged(spark, rows):
    return layers.staging(layers.raw_typed(landing_rows(spark, [
        {"unique_key": key, "created_date": "2024-01-01T00:00:00.000", "agency": agency, "agency_name": name, "open_data_channel_type": channel,
         "closed_date": closed and f"{closed}T00:00:00.000", "status": "Closed" if closed else "Open", "complaint_type": "HEAT", "borough": "QUEENS"}
        for key, agency, name, channel, closed in rows])))


def test_five_batches_equal_a_full_build_each_time(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    so_far = []
    for number, rows in enumerate(BATCHES):
        so_far += rows
        upkeep.add_rows(store, staged(spark, rows), f"s#{number}")
        assert_equals_full_build(store, staged(spark, so_far))


def test_a_repeated_batch_adds_nothing(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    upkeep.add_rows(store, staged(spark, BATCHES[0]), "s#0")
    with monkeypatch.context() as stopped:  # a stop after staging is appended, before the release
        stopped.setattr(store, "publish_group", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            upkeep.add_rows(store, staged(spark, BATCHES[1]), "s#1")
    for _ in range(2):
        upkeep.add_rows(store, staged(spark, BATCHES[1]), "s#1")
        assert_equals_full_build(store, staged(spark, BATCHES[0] + BATCHES[1]))


def test_a_full_build_may_come_in_between(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    build.publish_trusted(store, store.publish(build.STAGING_TABLE, staged(spark, BATCHES[0])))
    upkeep.add_rows(store, staged(spark, BATCHES[1]), "s#1")
    upkeep.add_rows(store, staged(spark, BATCHES[2]), "s#2")
    assert_equals_full_build(store, staged(spark, BATCHES[0] + BATCHES[1] + BATCHES[2]))


def test_given_requests_in_three_batches(spark, scratch_dir):
    rows = spark.read.parquet(data_dir("sf0.001") + "/request_rows.parquet")
    store = TableStore(spark, scratch_dir)
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for number in range(3):
        upkeep.add_rows(store, layers.staging(layers.raw_typed(rows.where(part == number))), f"s#{number}")
    stg = layers.staging(layers.raw_typed(rows))
    for name, table in build.trusted_tables(stg).items():
        assert table.exceptAll(store.read_group(build.TRUSTED, name)).isEmpty() and store.read_group(build.TRUSTED, name).exceptAll(table).isEmpty(), name
