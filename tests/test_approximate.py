"""Approximate answers stay within their stated bounds of the exact ones,
computed here by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from civicflow.functions import elapsed_hours
from civicflow.jobs import analytics_jobs, extract_jobs, staging, version_jobs
from civicflow.operators import layers
from civicflow.sources import tables
from tests.conftest import data_dir


def within_ranks(values, q, got):
    """``got`` is a group value between the exact values at ranks
    floor((q - 0.01) n) and ceil((q + 0.01) n), clamped to 1..n."""
    v = sorted(values)
    n = len(v)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return got in values and v[lo - 1] <= got <= v[hi - 1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fetch_latency_quantiles(spark, sf):
    base = data_dir(sf)
    log = tables.fetch_log(spark, base).where("http_status = 200").toPandas()
    out = extract_jobs.fetch_latency_quantiles(spark, base).toPandas()
    assert set(out.run_id) == set(log.run_id)
    for r in out.itertuples():
        vals = list(log[log.run_id == r.run_id].elapsed_ms)
        assert r.n == len(vals)
        assert within_ranks(vals, 0.5, r.p50_ms) and within_ranks(vals, 0.95, r.p95_ms)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_resolution_days_quantiles(spark, sf):
    base = data_dir(sf)
    cur = version_jobs.current(spark, base)
    c, f = F.col("data_criacao"), F.col("data_fechamento")
    hours = cur.where(layers.valid_close(c, f)).select("agencia", elapsed_hours(c, f).alias("h")).toPandas()
    out = version_jobs.resolution_days_quantiles(spark, base).toPandas()
    assert set(out.agencia) == set(hours.agencia)
    for r in out.itertuples():
        vals = list(hours[hours.agencia == r.agencia].h)
        assert r.n == len(vals)
        assert within_ranks(vals, 0.5, r.p50_hours) and within_ranks(vals, 0.9, r.p90_hours)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_addresses_per_zip(spark, sf):
    base = data_dir(sf)
    stg = staging(spark, base).where(F.col("cep_incidente_padrao").isNotNull()).select(
        "cep_incidente_padrao", "endereco_incidente").toPandas()
    out = analytics_jobs.distinct_addresses_per_zip(spark, base).toPandas().set_index("cep_incidente_padrao")
    exact = stg[stg.endereco_incidente != "Não Informado"].groupby("cep_incidente_padrao").endereco_incidente.nunique()
    rows = stg.groupby("cep_incidente_padrao").size()
    assert set(out.index) == set(rows.index)
    for z, r in out.iterrows():
        e = int(exact.get(z, 0))
        assert r["rows"] == rows[z]
        assert (r["approx_addresses"] == 0) if e == 0 else abs(r["approx_addresses"] - e) <= 0.05 * e
