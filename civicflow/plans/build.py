"""A full build: every layer rebuilt from all landed pages.

Raw and staging are written once; facts, the general table and the
summaries are computed from the written staging table, and the eight
trusted tables are released together, so the dashboard never sees a mix
of old and new tables.  Rebuilding from unchanged input gives identical
tables: the reporting clock is a parameter and every choice (the channel
per key) is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.operators import layers, marts
from civicflow.sources.landing import landing_records, read_pages, too_wide_records
from civicflow.sources.store import TableStore

TRUSTED = "trusted"
RAW_TABLE = "raw_tratada"
STAGING_TABLE = "staging"
TRUSTED_TABLES = [
    "trusted__top_tipos_reclamacao", "trusted__reclamacoes_por_bairro", "trusted__status_reclamacoes",
    "trusted_tempo_medio_resolucao", "trusted_reclamacoes_por_agencia", "trusted_agencia_volume_x_tempo",
    "trusted_agencias_casos_lentos", "trusted_geral",
]


def trusted_tables(stg: DataFrame, as_of=P.AS_OF) -> dict[str, DataFrame]:
    """The eight trusted tables computed from a staging table."""
    facts = layers.resolution_facts(stg, as_of)
    return {
        "trusted__top_tipos_reclamacao": marts.by_complaint_type(stg),
        "trusted__reclamacoes_por_bairro": marts.by_borough(stg),
        "trusted__status_reclamacoes": marts.by_status(stg),
        "trusted_tempo_medio_resolucao": facts,
        "trusted_reclamacoes_por_agencia": marts.by_agency(stg),
        "trusted_agencia_volume_x_tempo": marts.agency_volume_vs_time(facts, stg),
        "trusted_agencias_casos_lentos": marts.agency_slow_cases(facts, stg),
        "trusted_geral": layers.general_table(stg, as_of),
    }


def publish_trusted(store: TableStore, stg: DataFrame, as_of=P.AS_OF) -> str:
    """Release the eight trusted tables together; returns the release id."""
    return store.publish_group(TRUSTED, trusted_tables(stg, as_of))


def refresh_all_layers(store: TableStore, landing: DataFrame, as_of=P.AS_OF, source: str | None = None) -> dict[str, DataFrame]:
    """Rebuild raw, staging and the trusted release from the landed records.

    The trusted tables are checked after they are written and before readers
    see them; a failing check raises and leaves the last release in place.
    ``source`` names the landed input, so later jobs can reuse staging.
    """
    seen = {name: Observation(name) for name in ("landing", "raw", "staging", "facts", "general")}

    def counted(name: str, df: DataFrame) -> DataFrame:
        """``df`` with its rows counted as they are written."""
        return df.observe(seen[name], F.count(F.lit(1)).alias("rows"))

    raw = store.publish(RAW_TABLE, counted("raw", layers.raw_typed(counted("landing", landing))))
    stg = store.publish(STAGING_TABLE, counted("staging", layers.staging(raw)), source=source)
    trusted = trusted_tables(stg, as_of)
    for name, table in (("facts", "trusted_tempo_medio_resolucao"), ("general", "trusted_geral")):
        trusted[table] = counted(name, trusted[table])

    def check(written: dict[str, DataFrame]) -> None:
        general = written["trusted_geral"]
        layer_invariants(store.spark, landing, raw, stg, written["trusted_tempo_medio_resolucao"], general,
                         written["trusted__reclamacoes_por_bairro"], written["trusted__status_reclamacoes"],
                         written["trusted_reclamacoes_por_agencia"], written["trusted__top_tipos_reclamacao"],
                         marts.missing_type_audit(general), written["trusted_agencia_volume_x_tempo"],
                         rows={name: observed.get["rows"] for name, observed in seen.items()})

    store.publish_group(TRUSTED, trusted, check)
    out = {RAW_TABLE: raw, STAGING_TABLE: stg}
    out.update({name: store.read_group(TRUSTED, name) for name in TRUSTED_TABLES})
    return out


LANDING_TABLE = "landing"
AUDIT_TABLE = "landing_audit"
TOO_WIDE_TABLE = "landing_too_wide"


def dashboard_from_pages(store: TableStore, landing_root: str, as_of=P.AS_OF) -> DataFrame:
    """Build every layer from a folder of landed CSV pages; returns the released general table.

    Unfinished uploads (``.tmp``) are not read.  The landed records, their number
    and time span, and records with too many fields are published beside the layers.
    """
    pages = read_pages(store.spark, landing_root)
    store.publish(TOO_WIDE_TABLE, too_wide_records(pages))
    landed = store.publish(LANDING_TABLE, landing_records(pages))
    store.publish(AUDIT_TABLE, marts.landing_audit(landed))
    refresh_all_layers(store, landed, as_of)
    return store.read_group(TRUSTED, "trusted_geral")


class InvariantError(AssertionError):
    """A build whose layers do not agree."""


def layer_invariants(spark: SparkSession, landing: DataFrame, raw: DataFrame, stg: DataFrame,
                     facts: DataFrame, general: DataFrame, by_borough: DataFrame, by_status: DataFrame,
                     by_agency: DataFrame, by_type: DataFrame, missing_types: DataFrame,
                     agency_time: DataFrame, fail: bool = True, rows: dict[str, int] | None = None) -> DataFrame:
    """Row counts across layers and sums of the summaries, one row per check.

    Every figure is a single aggregate; only the handful of resulting
    numbers reach the driver.  With ``fail`` set, a failing check raises
    :class:`InvariantError` after the table is built.  ``rows`` holds counts
    taken while the layers were written, which saves reading them again.
    """
    def count(name, df):
        return rows[name] if rows else df.agg(F.count(F.lit(1))).first()[0]

    def total(df, c):
        return df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]

    landed = count("landing", landing)
    staged = count("staging", stg)
    squares = total(stg.where(F.col("chave_unica").isNotNull()).groupBy("chave_unica").count()
                    .select((F.col("count") * F.col("count")).alias("sq")), "sq")
    checks = [
        ("raw_rows", landed, count("raw", raw)),
        ("staging_rows", landed, staged),
        ("facts_rows", landed, count("facts", facts)),
        ("general_rows", landed, count("general", general)),
        ("borough_sum", staged, total(by_borough, "total_reclamacoes")),
        ("status_sum", staged, total(by_status, "total")),
        ("agency_sum", staged, total(by_agency, "total_reclamacoes")),
        ("type_sum", staged, total(by_type, "total_reclamacoes") + total(missing_types, "quantidade")),
        ("join_rows", squares, total(agency_time, "total_reclamacoes")),
    ]
    judged = [(name, int(e), int(a), int(e) == int(a)) for name, e, a in checks]
    result = spark.createDataFrame(judged, "check string, expected bigint, actual bigint, passed boolean")
    failed = [r[0] for r in judged if not r[3]]
    if fail and failed:
        raise InvariantError(f"layer checks failed: {', '.join(failed)}")
    return result
