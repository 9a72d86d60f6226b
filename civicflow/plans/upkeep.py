"""Keeping the trusted tables up to date with new staging rows.

A new page changes the trusted tables by what it brings, without reading
staging again.  Counts are added.  The agency summaries count a key with n
rows n * n times, so rows of a known key also change what its earlier rows
contribute: for the keys of the new rows, their part of each sum is taken out
as it was and put back as it is now.  That needs a narrow table of sums per key
and agency, which is kept in the release beside the trusted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.operators import layers, marts
from civicflow.plans.build import STAGING_TABLE, TRUSTED, trusted_tables
from civicflow.sources.store import TableStore

KEY = "chave_unica"
CHANNEL = "tipo_canal_abertura"
AGENCY = ["agencia", "nome_agencia"]
FACTS, GENERAL = "trusted_tempo_medio_resolucao", "trusted_geral"
KEY_SUMS, AGENCY_SUMS = "somas_por_chave", "somas_por_agencia"
COUNTS = {  # table: how it is counted, name of the count
    "trusted__top_tipos_reclamacao": (marts.by_complaint_type, "total_reclamacoes"),
    "trusted__reclamacoes_por_bairro": (marts.by_borough, "total_reclamacoes"),
    "trusted__status_reclamacoes": (marts.by_status, "total"),
    "trusted_reclamacoes_por_agencia": (marts.by_agency, "total_reclamacoes"),
}


def key_sums(stg: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Per key and agency: rows, known days to resolve, their sum, slow rows and the least channel."""
    days = layers.days_to_resolve("data_criacao", "data_fechamento", as_of)
    return (
        stg.where(F.col(KEY).isNotNull()).select(KEY, *AGENCY, CHANNEL, days.alias("days"))
        .groupBy(KEY, *AGENCY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count("days").alias("days_n"), F.sum("days").alias("days_sum"),
             F.sum((layers.resolution_class("days") == P.SLOW).cast("int")).alias("slow"), F.min(CHANNEL).alias(CHANNEL))
    )


def agency_sums(keys: DataFrame) -> DataFrame:
    """What the keys of ``keys`` contribute to each agency's joined rows."""
    f = keys.groupBy(KEY).agg(F.sum("rows").alias("f_rows"), F.sum("days_n").alias("f_days_n"),
                              F.sum("days_sum").alias("f_days_sum"), F.sum("slow").alias("f_slow"))
    s = keys.where(F.col("agencia").isNotNull()).groupBy(KEY, *AGENCY).agg(F.sum("rows").alias("s_rows"))
    return marts.weighted_sums(s, f)


def _changed_agency_sums(sums: DataFrame, known: DataFrame, added: DataFrame) -> DataFrame:
    """``sums`` with the part of the keys in ``added`` replaced by what it is with their new rows."""
    figures = [c for c in sums.columns if c not in AGENCY]
    before = agency_sums(known).select(*AGENCY, *((-F.col(c)).alias(c) for c in figures))
    after = agency_sums(known.unionByName(added))
    return (sums.unionByName(before).unionByName(after).groupBy(*AGENCY)
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures)))


def _release_all(store: TableStore, batch: str, as_of) -> None:
    """A release computed from the whole staging table, with the sums that later batches change."""
    stg = store.read(STAGING_TABLE)
    keys = key_sums(stg, as_of)
    store.publish_group(TRUSTED, trusted_tables(stg, as_of) | {KEY_SUMS: keys, AGENCY_SUMS: agency_sums(keys)}, batch=batch)


def add_rows(store: TableStore, new: DataFrame, batch: str, as_of=P.AS_OF) -> None:
    """Append staging rows and release the trusted tables as they are with them.

    Each ``batch`` is added once, even if it is sent again after a stop between
    the two.  The clock ``as_of`` must stay the same from batch to batch.  After a
    full build, the first batch computes its release from the whole staging table.
    """
    new = store.append(STAGING_TABLE, new, batch)
    if store.released(TRUSTED, batch):
        return
    if not store.in_group(TRUSTED, KEY_SUMS):
        _release_all(store, batch, as_of)
        return

    def last(name: str) -> DataFrame:
        return store.read_group(TRUSTED, name)

    added = key_sums(new, as_of).persist()
    known = last(KEY_SUMS).join(added.select(KEY).distinct(), KEY, "left_semi").persist()
    tables = {KEY_SUMS: added, AGENCY_SUMS: _changed_agency_sums(last(AGENCY_SUMS), known, added).persist(),
              FACTS: layers.resolution_facts(new, as_of)}
    earlier = {name: store.group_folders(TRUSTED, name) for name in (KEY_SUMS, FACTS)}
    tables["trusted_agencia_volume_x_tempo"] = marts.volume_from_sums(tables[AGENCY_SUMS])
    tables["trusted_agencias_casos_lentos"] = marts.slow_from_sums(tables[AGENCY_SUMS])
    for name, (count, total) in COUNTS.items():
        both = last(name).unionByName(count(new))
        tables[name] = both.groupBy(*(c for c in both.columns if c != total)).agg(F.sum(total).alias(total))
    tables[GENERAL], earlier[GENERAL] = _general_rows(store, new, known, added, as_of)
    store.publish_group(TRUSTED, tables, earlier=earlier, batch=batch)
    for frame in (added, known, tables[AGENCY_SUMS]):
        frame.unpersist()


def _general_rows(store: TableStore, new: DataFrame, known: DataFrame, added: DataFrame, as_of) -> tuple[DataFrame, list[str]]:
    """(rows to write, folders that stay as they are) of the general table.

    A key's rows all show its least channel.  Where new rows change that, the
    folders that hold earlier rows of the key are written anew."""
    channels = known.select(KEY, CHANNEL, F.lit(True).alias("old")).unionByName(added.select(KEY, CHANNEL, F.lit(False).alias("old"))).groupBy(KEY).agg(
        F.min(CHANNEL).alias("channel"), F.min(F.when(F.col("old"), F.col(CHANNEL))).alias("before"), F.max("old").alias("old"))
    rows = layers.general_base(new, as_of).join(channels.select(KEY, F.col("channel").alias(CHANNEL)), KEY, "left")
    changed = channels.where(F.col("old") & ~F.col("channel").eqNullSafe(F.col("before"))).select(KEY, "channel")
    folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+/[^/]+$", 1)  # the release that wrote the file
    hit = {r[0] for r in store.read_group(TRUSTED, GENERAL).select(KEY, folder.alias("release")).join(changed, KEY, "left_semi").select("release").distinct().collect()}
    stay, anew = [], []
    for path in store.group_folders(TRUSTED, GENERAL):
        (anew if path.split("/")[-2] in hit else stay).append(path)
    if anew:
        old = store.spark.read.parquet(*anew).join(changed, KEY, "left")
        rows = rows.unionByName(old.withColumn(CHANNEL, F.coalesce("channel", CHANNEL)).drop("channel"))
    return rows.select(*layers.GENERAL_COLUMNS), stay
