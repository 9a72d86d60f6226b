"""Jobs of the raw and staging layers and their cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.jobs import landing, raw, staging, store
from civicflow.operators import layers

RAW_TABLE = "raw_tratada"
STAGING_TABLE = "staging"


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.rename_columns(landing(spark, base_dir))


def raw_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the raw layer."""
    return store(spark, base_dir).publish(RAW_TABLE, raw(spark, base_dir))


def staging_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging layer, published once per input; downstream jobs read
    the published version."""
    return staging(spark, base_dir)


def _rule(spark, base_dir, source: str, result: str, rule) -> DataFrame:
    return landing(spark, base_dir).select(F.col(source), rule(source).alias(result))


def clean_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "agency", "agencia", layers.clean_agency)


def clean_complaint_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "complaint_type", "tipo_reclamacao", layers.clean_complaint_type)


def standardize_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "incident_zip", "cep_incidente_padrao", layers.standardize_zip)


def clean_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "borough", "bairro", layers.clean_borough)


def clean_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "open_data_channel_type", "tipo_canal_abertura", layers.clean_channel)


def status_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule(spark, base_dir, "status", "status_analise", layers.status_group)


def status_resolution_class(spark: SparkSession, base_dir: str) -> DataFrame:
    from civicflow.functions import parse_timestamp
    df = landing(spark, base_dir)
    cls = layers.status_resolution_class("status", parse_timestamp("created_date"), parse_timestamp("closed_date"))
    return df.select("status", "created_date", "closed_date", cls.alias("categoria_tempo_resolucao"))


def fill_text(spark: SparkSession, base_dir: str) -> DataFrame:
    r = layers.rename_columns(landing(spark, base_dir))
    return r.select([layers.fill_missing(c, P.NOT_PROVIDED).alias(c) for c in P.FILLED_TEXT])


def days_to_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    r = raw(spark, base_dir)
    return r.select("chave_unica", "data_criacao", "data_fechamento",
                    layers.days_to_resolve("data_criacao", "data_fechamento").alias("dias_para_resolver"))


def resolution_class(spark: SparkSession, base_dir: str) -> DataFrame:
    d = days_to_resolve(spark, base_dir).select("chave_unica", "dias_para_resolver")
    return d.withColumn("categoria_tempo_resolucao", layers.resolution_class("dias_para_resolver"))
