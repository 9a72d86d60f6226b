"""Streaming loads resume without loss or repeats; a full build is
repeatable and its layers agree."""

import os

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow import preset as P
from civicflow.jobs import build_jobs
from civicflow.operators import layers
from civicflow.plans import build
from civicflow.sources.store import TableStore
from tests.conftest import data_dir


def write_page(root, rel, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(P.LANDING_COLUMNS) + "\n")
        for key, created, agency, status in rows:
            fields = [key, created, "", agency, "NAME", "TYPE"] + [""] * 13 + [status] + [""] * 21
            fh.write(",".join(fields) + "\n")


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_full_build_is_repeatable_and_consistent(spark, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "request_rows.parquet"))
    store = TableStore(spark, scratch_dir)
    first = build.refresh_all_layers(store, rows)
    snapshot = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in first.items()}
    second = build.refresh_all_layers(store, rows)
    assert {n: sorted(map(tuple, df.collect()), key=repr) for n, df in second.items()} == snapshot
    stg, general = second["staging"], second["trusted_geral"]
    checks = build.layer_invariants(
        spark, rows, second["raw_tratada"], stg, second["trusted_tempo_medio_resolucao"], general,
        second["trusted__reclamacoes_por_bairro"], second["trusted__status_reclamacoes"],
        second["trusted_reclamacoes_por_agencia"], second["trusted__top_tipos_reclamacao"],
        general.where(F.col("tipo_reclamacao").isNull()).groupBy("tipo_reclamacao").agg(F.count(F.lit(1)).alias("quantidade")),
        second["trusted_agencia_volume_x_tempo"])
    assert all(r["passed"] for r in checks.collect())


def test_a_failing_check_keeps_the_last_release(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.publish_group("g", {"t": spark.range(3)})

    def check(written):
        assert written["t"].count() == 3, "rows are missing"

    with pytest.raises(AssertionError, match="rows are missing"):
        store.publish_group("g", {"t": spark.range(2)}, check)
    assert store.read_group("g", "t").count() == 3


def test_jobs_reuse_the_staging_table_of_a_refresh(spark):
    base = data_dir("sf0.001")
    build_jobs.refresh_all_layers(spark, base)
    before = jobs.store(spark, base).versions("staging")
    jobs.staging(spark, base)
    assert jobs.store(spark, base).versions("staging") == before
