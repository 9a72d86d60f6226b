"""Dashboard analytics over staging, the general table and the marts.

Time series are built from per-group daily or monthly counts (a small
aggregate) laid over an explicit calendar, so gaps become zeros and
rolling windows only ever see one row per group and day.  Rankings rank
aggregated counts, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.functions import month_start



def _count():
    return F.count(F.lit(1))


def top_addresses(stg: DataFrame, k: int = 20) -> DataFrame:
    """Addresses with the most requests, rank <= k, ties at the cut kept.

    The k-th largest count is found with a distributed top-k; only
    addresses at or above it are ranked.
    """
    counts = (stg.where(F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE)
              .groupBy("endereco_incidente").agg(_count().alias("requests")))
    top = counts.orderBy(F.col("requests").desc()).limit(k).agg(F.min("requests")).first()[0]
    if top is None:
        return counts.withColumn("rank", F.lit(1)).limit(0)
    kept = counts.where(F.col("requests") >= top)
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.col("requests").desc())).cast("int"))


def top_types_per_borough(general: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent types per borough (rank <= k, ties kept)."""
    counts = (general.where(F.col("tipo_reclamacao").isNotNull())
              .groupBy("bairro", "tipo_reclamacao").agg(_count().alias("requests")))
    w = Window.partitionBy("bairro").orderBy(F.col("requests").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def type_share_in_borough(general: DataFrame) -> DataFrame:
    """Each type's share of all of its borough's rows (NULL types in the divisor)."""
    counts = general.groupBy("bairro", "tipo_reclamacao").agg(_count().alias("requests"))
    w = Window.partitionBy("bairro")
    return (counts.withColumn("share", F.col("requests") / F.sum("requests").over(w))
            .where(F.col("tipo_reclamacao").isNotNull()))


def borough_status_pivot(stg: DataFrame) -> DataFrame:
    """Borough x status-group counts, with the borough total."""
    s = F.col("status_analise")
    groups = [("resolvido", P.RESOLVED), ("em_andamento", P.IN_PROGRESS), ("cancelado", P.CANCELLED),
              ("nao_especificado", P.UNSPECIFIED)]
    return stg.groupBy("bairro").agg(*[F.count(F.when(s == v, 1)).alias(n) for n, v in groups],
                                     _count().alias("total"))


def agency_borough_rollup(stg: DataFrame) -> DataFrame:
    """Counts by agency and borough, agency subtotals and a grand total."""
    return stg.rollup("agencia", "bairro").agg(_count().alias("total_reclamacoes"))


def _span(df: DataFrame, c: str):
    return df.agg(F.min(c), F.max(c)).first()


def daily_volume_rolling(general: DataFrame, days: int = 7) -> DataFrame:
    """Daily requests per borough over the whole data span, zero days
    included, with a trailing ``days``-day average."""
    rows = general.where(F.col("data_criacao").isNotNull()).select("bairro", F.to_date("data_criacao").alias("day"))
    counts = rows.groupBy("bairro", "day").agg(_count().alias("requests"))
    first, last = _span(counts, "day")
    if first is None:
        return counts.withColumn("avg_7d", F.lit(0.0)).limit(0)
    calendar = counts.select("bairro").distinct().select(
        "bairro", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    w = Window.partitionBy("bairro").orderBy("day").rowsBetween(-(days - 1), 0)
    filled = calendar.join(counts, ["bairro", "day"], "left").withColumn(
        "requests", F.coalesce("requests", F.lit(0)).cast("bigint"))
    return filled.withColumn("avg_7d", F.sum("requests").over(w) / F.lit(float(days)))


def monthly_type_change(general: DataFrame) -> DataFrame:
    """Requests per type and month from its first to last month, with the
    month-over-month change."""
    rows = general.where(F.col("data_criacao").isNotNull() & F.col("tipo_reclamacao").isNotNull())
    counts = rows.groupBy("tipo_reclamacao", month_start("data_criacao").alias("month")).agg(_count().alias("requests"))
    spans = counts.groupBy("tipo_reclamacao").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    calendar = spans.select("tipo_reclamacao", F.explode(
        F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.partitionBy("tipo_reclamacao").orderBy("month")
    filled = calendar.join(counts, ["tipo_reclamacao", "month"], "left").withColumn(
        "requests", F.coalesce("requests", F.lit(0)).cast("bigint"))
    return (filled.withColumn("prev_requests", F.lag("requests").over(w))
            .withColumn("change", F.col("requests") - F.col("prev_requests")))


def volume_spikes(stg: DataFrame, baseline_days: int = 28, min_requests: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Days when a type's requests exceed the mean of its previous
    ``baseline_days`` days by ``sigmas`` population standard deviations."""
    rows = stg.where(F.col("data_criacao").isNotNull() & F.col("tipo_reclamacao").isNotNull())
    counts = rows.groupBy("tipo_reclamacao", F.to_date("data_criacao").alias("day")).agg(_count().alias("n"))
    last = counts.agg(F.max("day")).first()[0]
    if last is None:
        return counts.select("tipo_reclamacao", "day", F.col("n").alias("requests"),
                             F.lit(0.0).alias("baseline_mean"), F.lit(0.0).alias("baseline_std")).limit(0)
    firsts = counts.groupBy("tipo_reclamacao").agg(F.min("day").alias("_f"))
    calendar = firsts.select("tipo_reclamacao", "_f", F.explode(F.sequence("_f", F.lit(last))).alias("day"))
    filled = calendar.join(counts, ["tipo_reclamacao", "day"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("tipo_reclamacao").orderBy("day").rowsBetween(-baseline_days, -1)
    mean = F.sum("n").over(w) / F.lit(float(baseline_days))
    sq = F.sum(F.col("n") * F.col("n")).over(w) / F.lit(float(baseline_days))
    stats = filled.withColumn("baseline_mean", mean).withColumn(
        "baseline_std", F.sqrt(F.greatest(sq - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0))))
    return stats.where(
        (F.col("day") >= F.date_add("_f", baseline_days)) & (F.col("n") >= min_requests)
        & (F.col("n") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select("tipo_reclamacao", "day", F.col("n").alias("requests"), "baseline_mean", "baseline_std")


def intake_hour_profile(stg: DataFrame) -> DataFrame:
    """Requests by channel, weekday (1 Monday .. 7 Sunday) and hour (UTC)."""
    c = F.col("data_criacao")
    return stg.where(c.isNotNull()).groupBy(
        "tipo_canal_abertura", (F.weekday(c) + 1).cast("int").alias("weekday"), F.hour(c).cast("int").alias("hour")
    ).agg(_count().alias("requests"))


def agency_monthly_scorecard(general: DataFrame) -> DataFrame:
    """Per agency and creation month: requests, resolved share, mean days, slow cases."""
    rows = general.where(F.col("data_criacao").isNotNull())
    return rows.groupBy("agencia", month_start("data_criacao").alias("month")).agg(
        _count().alias("requests"),
        F.count(F.when(F.col("status_reclamacao") == P.RESOLVED, 1)).alias("resolved"),
        F.avg("dias_para_resolver").alias("mean_days"),
        F.count(F.when(F.col("categoria_tempo_resolucao") == P.SLOW, 1)).alias("slow"),
    ).withColumn("resolved_share", F.col("resolved") / F.col("requests")).select(
        "agencia", "month", "requests", "resolved", "resolved_share", "mean_days", "slow")


def agency_speed_rank(agency_time: DataFrame) -> DataFrame:
    """Dense rank of agencies by their rounded mean days, fastest first."""
    rows = agency_time.where(F.col("tempo_medio_resolucao_dias").isNotNull())
    w = Window.orderBy("tempo_medio_resolucao_dias")
    return rows.select("agencia", "nome_agencia", "tempo_medio_resolucao_dias",
                       F.dense_rank().over(w).cast("int").alias("speed_rank"))


def grid_hotspots(stg: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Requests per grid cell and the cell's most frequent type (ties to the
    smallest by code point)."""
    rows = stg.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("lon_cell"),
        "tipo_reclamacao")
    per_type = rows.groupBy("lat_cell", "lon_cell", "tipo_reclamacao").agg(_count().alias("n"))
    best = F.min(F.when(F.col("tipo_reclamacao").isNotNull(), F.struct((-F.col("n")).alias("k"), "tipo_reclamacao")))
    return per_type.groupBy("lat_cell", "lon_cell").agg(F.sum("n").alias("requests"), best.alias("_b")).select(
        "lat_cell", "lon_cell", "requests", F.col("_b.tipo_reclamacao").alias("top_type"))


def zip_borough_conflicts(stg: DataFrame) -> DataFrame:
    """Postal codes reported under two or more boroughs, with each borough's share."""
    rows = stg.where(F.col("cep_incidente_padrao").isNotNull() & (F.col("bairro") != P.NOT_PROVIDED))
    counts = rows.groupBy("cep_incidente_padrao", "bairro").agg(_count().alias("requests"))
    w = Window.partitionBy("cep_incidente_padrao")
    return (counts.withColumn("_boroughs", F.count(F.lit(1)).over(w))
            .withColumn("share", F.col("requests") / F.sum("requests").over(w))
            .where(F.col("_boroughs") >= 2).drop("_boroughs"))


def distinct_addresses_per_zip(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct addresses per postal code (HyperLogLog++) and the
    exact row count."""
    addr = F.when(F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE, F.col("endereco_incidente"))
    return stg.where(F.col("cep_incidente_padrao").isNotNull()).groupBy("cep_incidente_padrao").agg(
        F.approx_count_distinct(addr, rsd).alias("approx_addresses"), _count().alias("rows"))
