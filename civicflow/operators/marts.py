"""Trusted summary tables for the dashboard and the load checks.

Summaries over the facts-to-staging join are computed from per-key
partial aggregates: both sides are reduced to one row per key (and agency)
before the join, so a key repeated n times contributes n * n joined rows
arithmetically instead of materialising them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.functions import month_start, parse_timestamp

KEY = "chave_unica"


def _count_desc(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def served_order(count_name: str, keys: list[str]):
    """Most frequent first; group keys make ties repeatable."""
    return [F.col(count_name).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def landing_audit(landing: DataFrame) -> DataFrame:
    """Earliest and latest readable creation time, and all landed records."""
    ts = parse_timestamp("created_date")
    return landing.agg(
        F.min(ts).alias("min_created_date"),
        F.max(ts).alias("max_created_date"),
        F.count(F.lit(1)).alias("total_registros"),
    )


def by_complaint_type(stg: DataFrame) -> DataFrame:
    return _count_desc(stg.where(F.col("tipo_reclamacao").isNotNull()), ["tipo_reclamacao"], "total_reclamacoes")


def by_borough(stg: DataFrame) -> DataFrame:
    return _count_desc(stg, ["bairro"], "total_reclamacoes")


def by_status(stg: DataFrame) -> DataFrame:
    return _count_desc(stg.select(F.col("status_analise").alias("status_reclamacao")), ["status_reclamacao"], "total")


def by_agency(stg: DataFrame) -> DataFrame:
    return _count_desc(stg.where(F.col("agencia").isNotNull()), ["agencia", "nome_agencia"], "total_reclamacoes")


def by_channel(general: DataFrame) -> DataFrame:
    return _count_desc(general, ["tipo_canal_abertura"], "total_reclamacoes")


def volume_over_time(general: DataFrame) -> DataFrame:
    return _count_desc(
        general.select(month_start("data_criacao").alias("month"), "bairro"), ["month", "bairro"], "total_reclamacoes"
    )


def missing_type_audit(general: DataFrame) -> DataFrame:
    t = F.col("tipo_reclamacao")
    return _count_desc(general.where(t.isNull() | (t == "")), ["tipo_reclamacao"], "quantidade")


def distinct_types(general: DataFrame) -> DataFrame:
    return general.select("tipo_reclamacao").distinct()


def facts_join(facts: DataFrame, stg: DataFrame) -> DataFrame:
    """Inner equi-join of facts to staging on the key: n x n rows per key."""
    f = facts.where(F.col(KEY).isNotNull()).select(KEY, "dias_para_resolver", "categoria_tempo_resolucao")
    s = stg.where(F.col(KEY).isNotNull()).select(KEY, "agencia", "nome_agencia")
    return s.join(f, KEY, "inner").select(KEY, "agencia", "nome_agencia", "dias_para_resolver",
                                          "categoria_tempo_resolucao")


def _joined_agency_sums(facts: DataFrame, stg: DataFrame) -> DataFrame:
    """Per agency pair: joined rows, non-NULL days, sum of days, slow rows.

    Equal to aggregating :func:`facts_join`, without its n x n rows.
    """
    f = (
        facts.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("f_rows"),
            F.count("dias_para_resolver").alias("f_days_n"),
            F.sum("dias_para_resolver").alias("f_days_sum"),
            F.sum(F.when(F.col("categoria_tempo_resolucao") == P.SLOW, 1).otherwise(0)).alias("f_slow"),
        )
    )
    s = (
        stg.where(F.col(KEY).isNotNull() & F.col("agencia").isNotNull())
        .groupBy(KEY, "agencia", "nome_agencia")
        .agg(F.count(F.lit(1)).alias("s_rows"))
    )
    return weighted_sums(s, f)


def weighted_sums(s: DataFrame, f: DataFrame) -> DataFrame:
    """Joined rows per agency pair, from staging rows per key and agency (``s``) and facts per key (``f``)."""
    return (
        s.join(f, KEY, "inner")
        .groupBy("agencia", "nome_agencia")
        .agg(
            F.sum(F.col("s_rows") * F.col("f_rows")).alias("total_reclamacoes"),
            F.sum(F.col("s_rows") * F.col("f_days_n")).alias("days_n"),
            F.sum(F.col("s_rows") * F.col("f_days_sum")).alias("days_sum"),
            F.sum(F.col("s_rows") * F.col("f_slow")).alias("casos_lentos"),
        )
    )


def round_half_up_mean(total, n, places: int = 2):
    """``total / n`` rounded half up to ``places`` decimals, exactly, for
    non-negative integer totals; NULL when n is 0."""
    scale = 10 ** places
    num = F.lit(2 * scale) * total.cast("decimal(38,0)") + n.cast("decimal(38,0)")
    den = F.lit(2) * n.cast("decimal(38,0)")
    return F.when(n > 0, (F.call_function("div", num, den) / F.lit(scale)).cast("double"))


def agency_volume_vs_time(facts: DataFrame, stg: DataFrame) -> DataFrame:
    return volume_from_sums(_joined_agency_sums(facts, stg))


def volume_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "agencia", "nome_agencia", "total_reclamacoes",
        round_half_up_mean(F.col("days_sum"), F.col("days_n")).alias("tempo_medio_resolucao_dias"),
    )


def agency_slow_cases(facts: DataFrame, stg: DataFrame) -> DataFrame:
    return slow_from_sums(_joined_agency_sums(facts, stg))


def slow_from_sums(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("casos_lentos") > 0).select("agencia", "nome_agencia", "casos_lentos")
