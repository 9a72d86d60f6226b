"""Landing -> raw -> staging, and the row-level trusted tables.

Every rule reads raw values and produces one column; :func:`staging` puts
them in one projection, so no rule ever sees another rule's output (the
status groups read the raw status although the same projection also
title-cases it).  None of these operators shuffles except the channel
backfill, which needs one value per request key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.functions import (
    calendar_days, elapsed_days, fill_missing, parse_double, parse_long,
    parse_timestamp, strip, title_case,
)

__all__ = [
    "rename_columns", "raw_typed", "clean_agency", "clean_complaint_type", "standardize_zip",
    "clean_borough", "clean_channel", "status_group", "status_resolution_class", "fill_missing",
    "days_to_resolve", "valid_close", "as_timestamp", "resolution_class", "staging", "landing_to_staging",
    "resolution_facts", "general_base", "add_column", "value_per_key", "backfill_column", "general_table",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value) -> Column:
    """A datetime, ISO text or Column as a timestamp Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- raw layer

def rename_columns(landing: DataFrame) -> DataFrame:
    """The 41 landing fields under their raw names, text unchanged."""
    return landing.select([F.col(src).alias(dst) for src, dst, _ in P.LANDING_SPEC])


_PARSERS = {"long": parse_long, "timestamp": parse_timestamp, "double": parse_double}


def raw_typed(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the 41 landing fields; unreadable values become NULL.

    No row is dropped.  ``source_file`` and any other extra column is left
    out unless named in ``keep``.
    """
    cols = []
    for src, dst, typ in P.LANDING_SPEC:
        parse = _PARSERS.get(typ)
        cols.append((parse(src) if parse else F.col(src)).alias(dst))
    return landing.select(cols + [F.col(c) for c in keep])


# ---------------------------------------------------------- cleaning rules

def clean_agency(c) -> Column:
    """NULL and sentinel codes -> NÃO INFORMADO; everything upper-cased."""
    c = _col(c)
    return F.upper(
        F.when(c.isNull() | c.isin(P.AGENCY_SENTINELS), F.lit(P.NOT_PROVIDED)).otherwise(c)
    )


def clean_complaint_type(c) -> Column:
    """NULL for suspicious or too-short types; title case otherwise (untrimmed)."""
    c = _col(c)
    return (
        F.when(c.rlike(P.SUSPICIOUS_TYPE_PATTERN), F.lit(None).cast("string"))
        .when(F.length(strip(c)) < P.MIN_TYPE_LENGTH, F.lit(None).cast("string"))
        .otherwise(title_case(c))
    )


def standardize_zip(c) -> Column:
    """The stripped code when it is 1 to 5 ASCII digits, else NULL."""
    s = strip(_col(c))
    return F.when(s.rlike(r"^[0-9]{1,5}\z"), s)


def clean_borough(c) -> Column:
    """NULL, empty and sentinel boroughs -> Não informado; title case otherwise."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(P.BOROUGH_SENTINELS), F.lit(P.NOT_PROVIDED)).otherwise(title_case(c))


def clean_channel(c) -> Column:
    """Sentinel channels -> Não informado; NULL stays NULL; title case otherwise."""
    c = _col(c)
    return F.when(c.isin(P.CHANNEL_SENTINELS), F.lit(P.NOT_PROVIDED)).otherwise(title_case(c))


def status_group(status) -> Column:
    """Fold a raw source status into Resolvido, Cancelado, Em andamento or
    Não especificado.  Unknown and NULL statuses are Em andamento."""
    s = _col(status)
    expr = None
    for values, label in P.STATUS_GROUPS:
        expr = (F.when if expr is None else expr.when)(s.isin(values), F.lit(label))
    return expr.otherwise(F.lit(P.IN_PROGRESS))


def status_resolution_class(status, created, closed) -> Column:
    """Class by raw status, and for closed requests by calendar days.

    Closed requests are Rápida up to 7 calendar days (negative included),
    Média up to 30, Lenta beyond or when a time is missing.  Unknown
    statuses are Não especificado.
    """
    s = _col(status)
    d = calendar_days(created, closed)
    closed_s = s.isin(P.CLOSED_STATUSES)
    return (
        F.when(closed_s & (d <= P.FAST_MAX_DAYS), F.lit(P.FAST))
        .when(closed_s & (d <= P.MEDIUM_MAX_DAYS), F.lit(P.MEDIUM))
        .when(closed_s, F.lit(P.SLOW))
        .when(s.isin(P.OPEN_STATUSES), F.lit(P.IN_PROGRESS))
        .when(s.isin(P.CANCELLED_STATUSES), F.lit(P.CANCELLED))
        .otherwise(F.lit(P.UNSPECIFIED))
    )


def days_to_resolve(created, closed, as_of=P.AS_OF) -> Column:
    """Whole elapsed days from creation to close.

    0 when the close time is missing, before creation, after ``as_of`` or
    before 1901-01-01; NULL when only the creation time is missing.
    """
    c, f = _col(created), _col(closed)
    return (
        F.when(f.isNull(), F.lit(0).cast("bigint"))
        .when(c.isNotNull() & (f < c), F.lit(0).cast("bigint"))
        .when(f > as_timestamp(as_of), F.lit(0).cast("bigint"))
        .when(f < as_timestamp(P.EARLIEST_VALID_CLOSE), F.lit(0).cast("bigint"))
        .when(c.isNull(), F.lit(None).cast("bigint"))
        .otherwise(elapsed_days(c, f))
    )


def valid_close(created, closed, as_of=P.AS_OF) -> Column:
    """True when the close time is present, not before a known creation
    time, not after ``as_of`` and not before 1901-01-01.  A missing creation
    time makes the close time unusable (NULL, which filters as false)."""
    c, f = _col(created), _col(closed)
    return (f >= c) & (f <= as_timestamp(as_of)) & (f >= as_timestamp(P.EARLIEST_VALID_CLOSE))


def resolution_class(days) -> Column:
    """Rápida up to 7 days, Média from 8 to 30, Lenta otherwise or when NULL."""
    d = _col(days)
    return (
        F.when(d <= P.FAST_MAX_DAYS, F.lit(P.FAST))
        .when(d.between(P.FAST_MAX_DAYS + 1, P.MEDIUM_MAX_DAYS), F.lit(P.MEDIUM))
        .otherwise(F.lit(P.SLOW))
    )


# ------------------------------------------------------------ staging layer

def staging(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per raw row, 44 columns, in one projection.

    Columns named in ``keep`` (raw values or extra columns) are carried
    along under a ``raw_`` prefix when they clash with a staging column.
    """
    cols = [F.col(c) for c in P.STAGING_PASSTHROUGH]
    cols += [
        clean_agency("agencia").alias("agencia"),
        clean_complaint_type("tipo_reclamacao").alias("tipo_reclamacao"),
        F.col("cep_incidente"),
        standardize_zip("cep_incidente").alias("cep_incidente_padrao"),
        clean_borough("bairro").alias("bairro"),
        clean_channel("tipo_canal_abertura").alias("tipo_canal_abertura"),
        status_group("status").alias("status_analise"),
        status_resolution_class("status", "data_criacao", "data_fechamento").alias("categoria_tempo_resolucao"),
    ]
    cols += [fill_missing(c, P.NOT_PROVIDED).alias(c) for c in P.FILLED_TEXT]
    cols += [F.col(c).alias("raw_" + c if c in P.STAGING_COLUMNS else c) for c in keep]
    return raw.select(cols)


def landing_to_staging(landing: DataFrame) -> DataFrame:
    return staging(raw_typed(landing))


# --------------------------------------------------- row-level trusted tables

def resolution_facts(stg: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Key, both timestamps, elapsed days and the elapsed-day class per row."""
    days = days_to_resolve("data_criacao", "data_fechamento", as_of)
    return (
        stg.select("chave_unica", "data_criacao", "data_fechamento", days.alias("dias_para_resolver"))
        .withColumn("categoria_tempo_resolucao", resolution_class("dias_para_resolver"))
    )


GENERAL_BASE_COLUMNS = [
    "chave_unica", "agencia", "nome_agencia", "bairro", "tipo_reclamacao", "status_reclamacao",
    "data_criacao", "data_fechamento", "ano", "dias_para_resolver", "categoria_tempo_resolucao",
]
GENERAL_COLUMNS = GENERAL_BASE_COLUMNS + ["tipo_canal_abertura"]


def general_base(stg: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """The dashboard's general table before the channel is added (11 columns)."""
    days = days_to_resolve("data_criacao", "data_fechamento", as_of)
    return stg.select(
        "chave_unica", "agencia", "nome_agencia", "bairro", "tipo_reclamacao",
        F.col("status_analise").alias("status_reclamacao"),
        "data_criacao", "data_fechamento",
        F.year("data_criacao").cast("bigint").alias("ano"),
        days.alias("dias_para_resolver"),
    ).withColumn("categoria_tempo_resolucao", resolution_class("dias_para_resolver"))


def add_column(df: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    """Append an all-NULL nullable column."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def value_per_key(stg: DataFrame, key: str = "chave_unica", value: str = "tipo_canal_abertura") -> DataFrame:
    """One repeatable value per non-NULL key: the least non-NULL value.

    A hash aggregate with a map-side partial step, so a key repeated in
    many rows is combined before the shuffle.
    """
    return stg.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def backfill_column(target: DataFrame, source: DataFrame, key: str = "chave_unica",
                    value: str = "tipo_canal_abertura") -> DataFrame:
    """Set ``value`` of each target row from the source's value for its key.

    Rows whose key has no non-NULL source value, and NULL keys, keep their
    value.  Every target row survives (left join on a one-row-per-key side).
    """
    per_key = value_per_key(source, key, value).withColumnRenamed(value, "_filled")
    cols = [F.coalesce(F.col("_filled"), F.col(value)).alias(value) if c == value else F.col(c)
            for c in target.columns]
    return target.join(per_key, on=key, how="left").select(cols)


def general_table(stg: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """General table with the channel added and backfilled from staging."""
    return backfill_column(add_column(general_base(stg, as_of), "tipo_canal_abertura"), stg)
