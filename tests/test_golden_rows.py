"""Eleven hand-made requests whose cleaned values and summaries were worked
out by hand from the layer rules (reporting clock 2026-01-01)."""

import pytest
from pyspark.sql import functions as F

from civicflow.operators import layers, marts
from tests.rows import landing_rows

N_INF = "Não informado"


def t(s):
    return None if s is None else s if "T" in s or not s[:4].isdigit() else s.replace(" ", "T") + ":00.000"


ROWS = [
    # key, created, closed, status, agency, name, type, zip, borough, channel
    ("1", "2024-01-01 10:00", "2024-01-03 09:00", "Closed", "nypd", "POLICE", "NOISE - RESIDENTIAL", "10001", "BROOKLYN", "PHONE"),
    ("2", "2024-01-01 23:00", "2024-01-09 01:00", "Closed", "NYPD", "POLICE", "noise - residential", " 11201 ", "brooklyn", "ONLINE"),
    ("3", "2024-01-01 23:00", "2024-02-01 01:00", "Closed - Testing", "HPD", "HOUSING", "HEAT/HOT WATER", "10001-1234", "QUEENS", "MOBILE"),
    ("4", "2024-01-01 00:00", "2024-02-01 00:00", "Closed", "HPD", "HOUSING", "NON-EMERGENCY", "83", "STATEN ISLAND", "OTHER"),
    ("4", "2024-01-01 00:00", "2024-01-09 00:00", "Closed", "HPD", "HOUSING", "EVAL(1)", "123456", "Unspecified", "PHONE"),
    ("6", "2024-01-05 00:00", None, "Open", "N/A", None, " ab ", "N/A", None, None),
    ("7", "2024-01-05 00:00", None, "Closed", None, None, None, None, "", "UNKNOWN"),
    ("8", "2024-01-05 00:00", "1899-12-31 19:00", "Closed", "DOT", "TRANSPORT", "Pothole", "10002", "BRONX", "PHONE"),
    ("9", "2024-01-05 00:00", "2999-01-01 00:00", "Cancelled", "DOT", "TRANSPORT", "Pothole", "10002", "BRONX", "ONLINE"),
    ("10", "not-a-date", "2024-01-06 00:00", "CLOSED", "DOT", "TRANSPORT", "Pothole", "10002", "BRONX", "MOBILE"),
    ("X11", "2024-01-07 00:00", "2024-01-06 00:00", "Unspecified", "DOT", "TRANSPORT", "Pothole", "10002", "MANHATTAN", "PHONE"),
]
FIELDS = ["unique_key", "created_date", "closed_date", "status", "agency", "agency_name", "complaint_type",
          "incident_zip", "borough", "open_data_channel_type"]

EXPECTED = [
    # type, zip, status group, status class, days, class, channel after backfill
    ("Noise - Residential", "10001", "Resolvido", "Rápida", 1, "Rápida", "Phone"),
    ("Noise - Residential", "11201", "Resolvido", "Média", 7, "Rápida", "Online"),
    (None, None, "Resolvido", "Lenta", 30, "Média", "Mobile"),
    ("Non-Emergency", "83", "Resolvido", "Lenta", 31, "Lenta", N_INF),
    (None, None, "Resolvido", "Média", 8, "Média", N_INF),
    (None, None, "Em andamento", "Em andamento", 0, "Rápida", None),
    (None, None, "Resolvido", "Lenta", 0, "Rápida", N_INF),
    ("Pothole", "10002", "Resolvido", "Rápida", 0, "Rápida", "Phone"),
    ("Pothole", "10002", "Cancelado", "Cancelado", 0, "Rápida", "Online"),
    ("Pothole", "10002", "Em andamento", "Não especificado", None, "Lenta", "Mobile"),
    ("Pothole", "10002", "Não especificado", "Não especificado", 0, "Rápida", None),
]


@pytest.fixture(scope="module")
def built(spark):
    rows = []
    for i, r in enumerate(ROWS):
        d = dict(zip(FIELDS, r))
        d["created_date"], d["closed_date"] = t(d["created_date"]), t(d["closed_date"])
        d["source_file"] = f"page{i}.csv"
        d["incident_address"] = f"row {i}"
        rows.append(d)
    lnd = landing_rows(spark, rows).withColumn("_row", F.monotonically_increasing_id())
    raw = layers.raw_typed(lnd, keep=("_row",))
    stg = layers.staging(raw, keep=("_row",))
    facts = layers.resolution_facts(stg)
    general = layers.general_table(layers.staging(raw, keep=("_row",)))
    return lnd, stg, facts, general


def test_row_level_values(built):
    _, stg, _, _ = built
    days = layers.days_to_resolve("data_criacao", "data_fechamento")
    got = stg.orderBy("_row").select(
        "tipo_reclamacao", "cep_incidente_padrao", "status_analise", "categoria_tempo_resolucao",
        days.alias("d"), layers.resolution_class(days).alias("c")).collect()
    assert [tuple(r) for r in got] == [e[:6] for e in EXPECTED]


def test_channel_backfill(built):
    general = built[3]
    got = [r[0] for r in general.orderBy("_row").select("tipo_canal_abertura").collect()] if "_row" in general.columns \
        else None
    if got is None:
        rows = general.select("chave_unica", "tipo_canal_abertura").collect()
        by_key = {}
        for r in rows:
            by_key.setdefault(r[0], set()).add(r[1])
        assert by_key[4] == {N_INF} and by_key[None] == {None} and by_key[6] == {None}
    else:
        assert got == [e[6] for e in EXPECTED]


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_summaries(built):
    lnd, stg, facts, general = built
    audit = marts.landing_audit(lnd).first()
    assert (str(audit[0]), str(audit[1]), audit[2]) == ("2024-01-01 00:00:00", "2024-01-07 00:00:00", 11)
    assert _pairs(marts.by_complaint_type(stg)) == [("Noise - Residential", 2), ("Non-Emergency", 1), ("Pothole", 4)]
    assert dict(_pairs(marts.by_borough(stg))) == {"Bronx": 3, N_INF: 3, "Brooklyn": 2, "Manhattan": 1,
                                                   "Queens": 1, "Staten Island": 1}
    assert dict(_pairs(marts.by_status(stg))) == {"Resolvido": 7, "Em andamento": 2, "Cancelado": 1,
                                                  "Não especificado": 1}
    assert _pairs(marts.by_agency(stg)) == [("DOT", "Transport", 4), ("HPD", "Housing", 3),
                                            ("NYPD", "Police", 2), ("NÃO INFORMADO", "Não Informado", 2)]
    assert _pairs(marts.agency_volume_vs_time(facts, stg)) == [
        ("DOT", "Transport", 3, 0.0), ("HPD", "Housing", 5, 21.6), ("NYPD", "Police", 2, 4.0),
        ("NÃO INFORMADO", "Não Informado", 2, 0.0)]
    assert _pairs(marts.agency_slow_cases(facts, stg)) == [("DOT", "Transport", 1), ("HPD", "Housing", 2)]
    assert _pairs(marts.missing_type_audit(general)) == [(None, 4)]
    assert [r[0] for r in marts.distinct_types(general).orderBy(F.col("tipo_reclamacao").asc_nulls_first()).collect()] \
        == [None, "Noise - Residential", "Non-Emergency", "Pothole"]
    assert dict((r[0], r[1]) for r in marts.by_channel(general).collect()) == {
        N_INF: 3, None: 2, "Mobile": 2, "Online": 2, "Phone": 2}
    years = dict((r[0], r[1]) for r in general.groupBy("ano").count().collect())
    assert years == {2024: 10, None: 1}


def test_join_arithmetic_equals_materialised_join(built):
    _, stg, facts, _ = built
    joined = marts.facts_join(facts, stg)
    assert joined.count() == 1 + 1 + 1 + 4 + 1 + 1 + 1 + 1 + 1
    totals = dict(((r[0], r[1]), r[2]) for r in marts.agency_volume_vs_time(facts, stg).collect())
    direct = dict(((r[0], r[1]), r[2]) for r in joined.groupBy("agencia", "nome_agencia").count().collect())
    assert totals == direct


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(marts.round_half_up_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [1.01, 0.33, None]
