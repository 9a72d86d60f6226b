"""Jobs that build and publish the trusted tables and the load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.jobs import landing, staging, store
from civicflow.operators import layers, marts

FACTS_TABLE = "trusted_tempo_medio_resolucao"
GENERAL_TABLE = "trusted_geral"
BY_TYPE_TABLE = "trusted__top_tipos_reclamacao"
BY_BOROUGH_TABLE = "trusted__reclamacoes_por_bairro"
BY_STATUS_TABLE = "trusted__status_reclamacoes"
BY_AGENCY_TABLE = "trusted_reclamacoes_por_agencia"
AGENCY_TIME_TABLE = "trusted_agencia_volume_x_tempo"
AGENCY_SLOW_TABLE = "trusted_agencias_casos_lentos"


def _publish_sorted(spark, base_dir: str, name: str, df: DataFrame, count_name: str, keys: list[str]) -> DataFrame:
    return store(spark, base_dir).publish(name, df).orderBy(*marts.served_order(count_name, keys))


def landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.landing_audit(landing(spark, base_dir))


def resolution_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return store(spark, base_dir).publish(FACTS_TABLE, layers.resolution_facts(staging(spark, base_dir)))


def general(spark: SparkSession, base_dir: str) -> DataFrame:
    """The general table, computed lazily (not published)."""
    return layers.general_table(staging(spark, base_dir))


def add_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 11-column general table, then a version with the empty
    channel column added."""
    st = store(spark, base_dir)
    name = GENERAL_TABLE + "_base"
    base = st.publish(name, layers.general_base(staging(spark, base_dir)))
    return st.publish(name, layers.add_column(base, "tipo_canal_abertura"))


def backfill_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the channel of the stored general table from staging and publish
    the result as a new version."""
    st = store(spark, base_dir)
    target = add_column(spark, base_dir)
    return st.publish(GENERAL_TABLE + "_base", layers.backfill_column(target, staging(spark, base_dir)))


def value_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.value_per_key(staging(spark, base_dir))


def general_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the dashboard's general table, channel added and backfilled."""
    return store(spark, base_dir).publish(GENERAL_TABLE, general(spark, base_dir))


def facts_join(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging(spark, base_dir)
    return marts.facts_join(layers.resolution_facts(stg), stg)


def by_complaint_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publish_sorted(spark, base_dir, BY_TYPE_TABLE, marts.by_complaint_type(staging(spark, base_dir)),
                           "total_reclamacoes", ["tipo_reclamacao"])


def by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publish_sorted(spark, base_dir, BY_BOROUGH_TABLE, marts.by_borough(staging(spark, base_dir)),
                           "total_reclamacoes", ["bairro"])


def by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publish_sorted(spark, base_dir, BY_STATUS_TABLE, marts.by_status(staging(spark, base_dir)),
                           "total", ["status_reclamacao"])


def by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publish_sorted(spark, base_dir, BY_AGENCY_TABLE, marts.by_agency(staging(spark, base_dir)),
                           "total_reclamacoes", ["agencia", "nome_agencia"])


def agency_volume_vs_time(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging(spark, base_dir)
    df = marts.agency_volume_vs_time(layers.resolution_facts(stg), stg)
    return _publish_sorted(spark, base_dir, AGENCY_TIME_TABLE, df, "total_reclamacoes", ["agencia", "nome_agencia"])


def agency_slow_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging(spark, base_dir)
    df = marts.agency_slow_cases(layers.resolution_facts(stg), stg)
    return _publish_sorted(spark, base_dir, AGENCY_SLOW_TABLE, df, "casos_lentos", ["agencia", "nome_agencia"])


def by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.by_channel(general(spark, base_dir)).orderBy(
        *marts.served_order("total_reclamacoes", ["tipo_canal_abertura"]))


def volume_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.volume_over_time(general(spark, base_dir))


def missing_type_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.missing_type_audit(general(spark, base_dir))


def distinct_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.distinct_types(general(spark, base_dir)).orderBy(F.col("tipo_reclamacao").asc_nulls_first())
