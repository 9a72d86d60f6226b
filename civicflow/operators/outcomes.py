"""How requests end: late closures, fair comparisons, time to close, returning
complaints, missing boroughs, and the agency report as it stood in the past.

All but the last take current requests, one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.functions import elapsed_days, month_start
from civicflow.operators import layers, versions


def usable_close(as_of=P.AS_OF) -> Column:
    """A close time that is there, not before a known creation time, not after ``as_of`` and not before 1901."""
    f = F.col("data_fechamento")
    return (F.col("status_analise") == P.RESOLVED) & layers.valid_close(F.coalesce("data_criacao", f), f, as_of)


def agency_breach_trend(cur: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Per agency and closing month: the share closed after the due date, its change
    from the month before, and whether it rose three months running."""
    late = F.col("data_fechamento") > F.col("data_vencimento")
    months = cur.where(usable_close(as_of) & F.col("data_vencimento").isNotNull()).groupBy("agencia", month_start("data_fechamento").alias("month")).agg(
        F.count(F.lit(1)).alias("with_due"), F.count(F.when(late, 1)).alias("late"))
    w = Window.partitionBy("agencia").orderBy("month")
    share = months.withColumn("late_share", F.col("late") / F.col("with_due"))
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    rose = share.withColumn("change", F.when(follows, F.col("late_share") - F.lag("late_share").over(w))).withColumn("_rose", F.coalesce(F.col("change") > 0, F.lit(False)))
    rising = F.col("_rose") & F.lag("_rose", 1, False).over(w) & F.lag("_rose", 2, False).over(w)
    return rose.select("agencia", "month", "with_due", "late", "late_share", "change", rising.alias("rising"))


def borough_service_gap(cur: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Per borough: mean days to resolve, beside what the citywide means of its complaint types would give."""
    days = layers.days_to_resolve("data_criacao", "data_fechamento", as_of)
    groups = (cur.where(usable_close(as_of) & F.col("data_criacao").isNotNull() & F.col("tipo_reclamacao").isNotNull())
              .groupBy("bairro", "tipo_reclamacao").agg(F.count(F.lit(1)).alias("n"), F.sum(days).alias("days")))
    w = Window.partitionBy("tipo_reclamacao")
    expected = groups.withColumn("expected", F.col("n") * F.sum("days").over(w) / F.sum("n").over(w))
    sums = expected.groupBy("bairro").agg(F.sum("n").alias("requests"), F.sum("days").alias("days"), F.sum("expected").alias("expected"))
    out = sums.select("bairro", "requests", (F.col("days") / F.col("requests")).alias("mean_days"), (F.col("expected") / F.col("requests")).alias("expected_days"))
    return out.withColumn("ratio", F.when(F.col("expected_days") != 0, F.col("mean_days") / F.col("expected_days")))


def time_to_close_curve(cur: DataFrame, listing: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Per complaint type and days: the share still open after them.

    Open requests count for as long as they were observed, up to the landing
    of their page.  ``cur`` keeps the page in ``source_file``."""
    seen = listing.groupBy(F.col("path").alias(P.SOURCE_FILE)).agg(F.max("modified_at").alias("seen_at"))
    rows = cur.where(F.col("data_criacao").isNotNull() & F.col("tipo_reclamacao").isNotNull()).join(seen, P.SOURCE_FILE, "left")
    still = (F.col("status_analise") == P.IN_PROGRESS) & (F.col("seen_at") >= F.col("data_criacao"))
    closed = usable_close(as_of)
    until = F.when(closed, F.col("data_fechamento")).when(still, F.col("seen_at"))
    per_day = rows.where(until.isNotNull()).groupBy("tipo_reclamacao", elapsed_days("data_criacao", until).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(closed, 1)).alias("closed"))
    w = Window.partitionBy("tipo_reclamacao")
    risk = per_day.withColumn("at_risk", F.sum("n").over(w.orderBy(F.desc("days")))).where("closed > 0")
    kept = F.product(1 - F.col("closed") / F.col("at_risk")).over(w.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risk.select("tipo_reclamacao", "days", "at_risk", "closed", kept.alias("still_open"))


def recurrence_after_closure(cur: DataFrame, days: int = 90, as_of=P.AS_OF) -> DataFrame:
    """Per agency and complaint type: closures followed within ``days`` by the same complaint at the same address.

    Creations and closures of one address and type are read from the latest to
    the earliest, carrying the next creation along, so no request meets another in a join."""
    place = ["tipo_reclamacao", "endereco_incidente", "bairro"]
    known = cur.where(F.col("data_criacao").isNotNull() & F.col("tipo_reclamacao").isNotNull() & (F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE))
    last = F.timestamp_micros(F.lit(cur.agg(F.max(F.unix_micros("data_criacao"))).first()[0]).cast("long"))
    observed = F.col("data_fechamento") <= last - F.expr(f"INTERVAL {24 * days} HOURS")
    closures = known.where(usable_close(as_of)).where(observed).select(*place, "agencia", F.col("data_fechamento").alias("at"), F.lit(0).alias("created"))
    events = closures.unionByName(known.select(*place, "agencia", F.col("data_criacao").alias("at"), F.lit(1).alias("created")))
    later = Window.partitionBy(*place).orderBy(F.desc("at"), "created").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = events.withColumn("next", F.min(F.when(F.col("created") == 1, F.col("at"))).over(later)).where("created = 0")
    back = F.col("next") <= F.col("at") + F.expr(f"INTERVAL {24 * days} HOURS")
    return follows.groupBy("agencia", "tipo_reclamacao").agg(F.count(F.lit(1)).alias("closures"), F.count(F.when(back, 1)).alias("recurred")).withColumn("share", F.col("recurred") / F.col("closures"))


def _usual_borough(named: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: its most frequent borough (``usual``) and that borough's share."""
    counts = named.where(F.col(key).isNotNull()).groupBy(key, "bairro").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(key).agg(F.sum("n").alias("total"), F.min(F.struct((-F.col("n")).alias("less"), "bairro")).alias("best"))
    return best.select(key, F.col("best.bairro").alias(f"{key}_usual"), (-F.col("best.less") / F.col("total")).alias(f"{key}_share"))


def recover_boroughs(cur: DataFrame) -> DataFrame:
    """For requests without a borough: the usual one of their tax lot, else of their postal code."""
    named = F.col("bairro") != P.NOT_PROVIDED
    missing = cur.where(~named).select("chave_unica", "bbl", "cep_incidente_padrao")
    for key in ("bbl", "cep_incidente_padrao"):
        missing = missing.join(_usual_borough(cur.where(named), key), key, "left")
    lot, code = F.col("bbl_usual").isNotNull(), F.col("cep_incidente_padrao_usual").isNotNull()
    return missing.select("chave_unica", F.coalesce("bbl_usual", "cep_incidente_padrao_usual").alias("recovered_bairro"),
                          F.when(lot, "bbl").when(code, "cep").alias("evidence"), F.coalesce("bbl_share", "cep_incidente_padrao_share").alias("share"))


def past_reports(landing: DataFrame, listing: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """The agency report as it stood at each of ``times``: only pages landed by then, with that time as the clock.

    A key has at most one best version per time at which rows of it first show;
    each stands until a better one follows, so versions are picked once, not once for every time."""
    stamps = F.array(*(layers.as_timestamp(t) for t in sorted(times)))
    first = F.size(F.filter(stamps, lambda t: t < F.col("arrived_at")))
    shown = versions.keyed_raw(landing, listing).where(F.col("arrived_at").isNotNull()).withColumn("_at", first).where(F.col("_at") < len(times))
    order = [F.coalesce("data_atualizacao_resolucao", versions.earliest()).alias("_updated"), F.col("_arrival")]
    packed = F.struct(*order, *(c for c in P.RAW_COLUMNS if c != versions.KEY))
    best = shown.groupBy(versions.KEY, "_at").agg(F.max(packed).alias("m")).select(
        versions.KEY, "_at", F.struct("m._updated", "m._arrival", "m.agencia", "m.status", "m.data_criacao", "m.data_fechamento").alias("m"))
    w = Window.partitionBy(versions.KEY).orderBy("_at")
    stands = best.select(F.max("m").over(w).alias("m"), "_at", F.coalesce(F.lead("_at").over(w), F.lit(len(times))).alias("_until"))
    rows = stands.select("m.*", F.explode(F.slice(stamps, F.col("_at") + 1, F.col("_until") - F.col("_at"))).alias("as_of"))
    days = layers.days_to_resolve("data_criacao", "data_fechamento", F.col("as_of"))
    rows = rows.select("as_of", layers.clean_agency("agencia").alias("agencia"), (layers.status_group("status") == P.IN_PROGRESS).alias("open"), "data_criacao", days.alias("days"))
    age = (F.unix_micros("as_of") - F.unix_micros("data_criacao")) / F.lit(86_400_000_000)
    return rows.groupBy("as_of", "agencia").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("open"), 1)).alias("open_requests"), F.avg(F.when(F.col("open"), age)).alias("open_age_days"),
        F.avg("days").alias("mean_days"), F.count(F.when(layers.resolution_class("days") == P.SLOW, 1)).alias("slow"))
