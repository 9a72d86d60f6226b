"""Versions of a request across landed pages.

A record arrives with its page: at the page's landing time, ties broken by
the greater path arriving later, and a page missing from the listing
counting as earliest.  From that order follow the latest version of each
request, the current-table merge, status spells and reopened requests.

Choosing one row per key is a grouped ``max`` over a struct whose leading
fields are the ordering: a hash-partitioned aggregate with a map-side
partial step, so even a key holding a large share of all rows is reduced
on every map task before anything is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.operators import layers

KEY = "chave_unica"


def earliest():
    """A timestamp before every real one, for ordering missing times first."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def with_arrival(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed rows with ``arrived_at`` (the page's landing time, NULL for a
    page missing from the listing) and ``_arrival``, a sortable struct of
    (landing time with missing as earliest, page path)."""
    pages = listing.select(F.col("path").alias("source_file"), F.col("modified_at").alias("arrived_at"))
    df = landing.join(pages, "source_file", "left")
    return df.withColumn("_arrival", F.struct(F.coalesce("arrived_at", earliest()).alias("t"),
                                              F.col("source_file").alias("p")))


def _pick_latest(df: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, ties by row content."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols])
    return df.groupBy(KEY).agg(F.max(packed).alias("_m")).select(KEY, *[F.col("_m." + c).alias(c) for c in cols])


def keyed_raw(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw rows with arrival columns; rows whose key does not read are dropped."""
    raw = layers.raw_typed(with_arrival(landing, listing), keep=("source_file", "arrived_at", "_arrival"))
    return raw.where(F.col(KEY).isNotNull())


def latest_version_per_key(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Per key, the row with the latest resolution update (NULL lowest); ties
    go to the later-arriving row."""
    raw = keyed_raw(landing, listing)
    order = [F.coalesce("data_atualizacao_resolucao", earliest()), F.col("_arrival")]
    cols = [c for c in P.RAW_COLUMNS if c != KEY] + ["source_file"]
    return _pick_latest(raw, order, cols)


def current_requests(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Staging values of the version :func:`latest_version_per_key` keeps.

    The row is picked by its raw values and cleaned afterwards, so Spark
    cleans only the columns that a caller reads.
    """
    latest = latest_version_per_key(landing, listing)
    return layers.staging(latest, keep=("source_file",)).select(*P.STAGING_COLUMNS, "source_file")


MERGE_COLUMNS = P.RAW_COLUMNS + ["source_file", "landed_at"]


def merge_rows(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert arriving raw rows (with ``source_file`` and ``landed_at``) into
    a current table: per key, the row from the latest-arriving page wins.

    The choice is a maximum over (landing time, page path, row content), so
    merging pages one at a time in arrival order, or all at once, gives the
    same table, and merging a page again changes nothing.
    """
    rows = arriving.select(*MERGE_COLUMNS)
    if current is not None:
        rows = current.select(*MERGE_COLUMNS).unionByName(rows)
    order = [F.coalesce("landed_at", earliest()), F.col("source_file")]
    cols = [c for c in MERGE_COLUMNS if c != KEY]
    return _pick_latest(rows, order, cols).select(*MERGE_COLUMNS)


def arriving_rows(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw rows with a readable key, their page and its landing time."""
    return keyed_raw(landing, listing).withColumnRenamed("arrived_at", "landed_at")


def _page_rows(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Keyed rows with their arrival; exact repeats within a page are one row."""
    return keyed_raw(landing, listing).select(KEY, "status", "arrived_at", "_arrival").distinct()


def status_history(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Spells of an unchanged raw status per key, in arrival order.

    Rows of one key and page collapse to one per status before the per-key
    window, so the window sees one row per page and status change.
    """
    from pyspark.sql import Window
    rows = _page_rows(landing, listing)
    w = Window.partitionBy(KEY).orderBy("_arrival", F.col("status").asc_nulls_first())
    flagged = rows.withColumn("_prev", F.lag("status").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    spells = flagged.where(F.col("_first") | ~F.col("status").eqNullSafe(F.col("_prev")))
    w2 = Window.partitionBy(KEY).orderBy("_arrival", F.col("status").asc_nulls_first())
    return spells.select(
        KEY, "status", F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(w2).alias("valid_to"),
    )


def reopened_requests(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Keys seen resolved in one page and not resolved in a later page.

    R is the earliest resolved row followed by a later non-resolved row,
    N the earliest non-resolved row after R.  Both come from grouped
    minima and maxima, joined once on the key.
    """
    rows = _page_rows(landing, listing).withColumn(
        "_resolved", layers.status_group("status") == P.RESOLVED)
    last_open = rows.where(~F.col("_resolved")).groupBy(KEY).agg(F.max("_arrival").alias("_last_open"))
    r = (rows.where(F.col("_resolved")).join(last_open, KEY)
         .where(F.col("_arrival") < F.col("_last_open"))
         .groupBy(KEY).agg(F.min(F.struct("_arrival", "arrived_at")).alias("_r")))
    n = (rows.where(~F.col("_resolved")).join(r, KEY)
         .where(F.col("_arrival") > F.col("_r._arrival"))
         .groupBy(KEY).agg(F.min(F.struct("_arrival", "arrived_at", "status")).alias("_n"),
                           F.first("_r").alias("_r")))
    return n.select(
        KEY,
        F.col("_r.arrived_at").alias("resolved_seen_at"),
        F.col("_n.arrived_at").alias("reopened_seen_at"),
        F.col("_n.status").alias("later_status"),
    )


# ------------------------------------------------ questions on current requests

def closure_cohorts(cur: DataFrame, as_of=P.AS_OF) -> DataFrame:
    """Per creation month: current requests, and those closed within 7 and 30 days."""
    from civicflow.functions import elapsed_days, month_start
    c, f = F.col("data_criacao"), F.col("data_fechamento")
    ok = layers.valid_close(c, f, as_of)
    d = elapsed_days(c, f)
    return cur.where(c.isNotNull()).groupBy(month_start(c).alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok & (d <= 7), 1)).alias("closed_7d"),
        F.count(F.when(ok & (d <= 30), 1)).alias("closed_30d"),
    )


def due_date_compliance(cur: DataFrame) -> DataFrame:
    """Per agency: resolved requests with a due date, and those closed by it."""
    f, due = F.col("data_fechamento"), F.col("data_vencimento")
    rows = cur.where((F.col("status_analise") == P.RESOLVED) & f.isNotNull() & due.isNotNull())
    return rows.groupBy("agencia").agg(
        F.count(F.lit(1)).alias("with_due"),
        F.count(F.when(f <= due, 1)).alias("on_time"),
    ).withColumn("share", F.col("on_time") / F.col("with_due"))


def agency_sla_breaches(cur: DataFrame) -> DataFrame:
    """Per agency, complaint type and closing month: resolved requests with a
    due date, how many closed after it, and the most whole days one was late.

    The groups are few and aggregate map-side, so a busy agency or month
    adds no skew.
    """
    from civicflow.functions import elapsed_days
    f, due = F.col("data_fechamento"), F.col("data_vencimento")
    rows = cur.where((F.col("status_analise") == P.RESOLVED) & f.isNotNull() & due.isNotNull())
    late = f > due
    return rows.groupBy("agencia", "tipo_reclamacao", F.trunc(f, "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("with_due"),
        F.count(F.when(late, 1)).alias("breaches"),
        F.max(F.when(late, elapsed_days(due, f))).alias("max_days_late"),
    )


def overdue_open_requests(cur: DataFrame, as_of) -> DataFrame:
    """Open requests whose due date passed before ``as_of``, with days overdue."""
    from civicflow.functions import elapsed_days
    t = layers.as_timestamp(as_of)
    due = F.col("data_vencimento")
    rows = cur.where((F.col("status_analise") == P.IN_PROGRESS) & due.isNotNull() & (due < t))
    return rows.select(KEY, "agencia", "tipo_reclamacao", "data_vencimento",
                       elapsed_days(due, t).alias("days_overdue"))


def open_backlog_by_day(cur: DataFrame, first_day: _dt.date, last_day: _dt.date, as_of=P.AS_OF) -> DataFrame:
    """Open requests per agency at the end of every day in [first_day, last_day].

    A request adds one from the day it is created and removes one from the
    day a valid close happens; the backlog is the running sum of those
    daily changes.  Changes before the first day are folded into it, so the
    running sum starts from the backlog carried in.
    """
    from pyspark.sql import Window
    c, f = F.col("data_criacao"), F.col("data_fechamento")
    rows = cur.where(c.isNotNull())
    d0, d1 = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    opened = rows.select("agencia", F.to_date(c).alias("day"), F.lit(1).alias("delta"))
    closed = rows.where(layers.valid_close(c, f, as_of)).select("agencia", F.to_date(f).alias("day"),
                                                                F.lit(-1).alias("delta"))
    deltas = (opened.unionByName(closed).where(F.col("day") <= d1)
              .select("agencia", F.greatest("day", d0).alias("day"), "delta")
              .groupBy("agencia", "day").agg(F.sum("delta").alias("delta")))
    calendar = rows.select("agencia").distinct().select("agencia", F.explode(F.sequence(d0, d1)).alias("day"))
    w = Window.partitionBy("agencia").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(deltas, ["agencia", "day"], "left")
            .select("agencia", "day", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("open_requests")))


def resolution_days_quantiles(cur: DataFrame, as_of=P.AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Per agency: approximate median and 90th percentile of hours to resolve."""
    from civicflow.functions import elapsed_hours
    c, f = F.col("data_criacao"), F.col("data_fechamento")
    rows = cur.where(layers.valid_close(c, f, as_of)).select("agencia", elapsed_hours(c, f).alias("hours"))
    return rows.groupBy("agencia").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"),
    )


def _bucket(c, seconds: int):
    """Fixed time buckets of ``seconds`` counted from the epoch."""
    return F.call_function("div", F.unix_seconds(c), F.lit(seconds))


WEEK_S = 7 * 86_400
DAY_S = 86_400


def repeat_location_complaints(cur: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Requests repeating the previous request of the same type at the same
    address and borough within ``max_hours``.

    The previous request is found within week buckets of each group, so no
    window ever holds more than one week of one address; a bucket's first
    request is matched against the last request of the week before.  Weeks
    are longer than ``max_hours``, so an earlier week can never hold a match.
    """
    from pyspark.sql import Window
    from civicflow.functions import elapsed_hours
    assert max_hours <= WEEK_S / 3600
    c = F.col("data_criacao")
    group = ["tipo_reclamacao", "endereco_incidente", "bairro"]
    rows = cur.where(c.isNotNull() & F.col("tipo_reclamacao").isNotNull()
                     & (F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE)).select(
        *group, KEY, "data_criacao", _bucket(c, WEEK_S).alias("_w"))
    w = Window.partitionBy(*group, "_w").orderBy("data_criacao", KEY)
    local = rows.select(*group, "_w", KEY, "data_criacao",
                        F.lag(KEY).over(w).alias("_pk"), F.lag("data_criacao").over(w).alias("_pc"))
    last = rows.groupBy(*group, "_w").agg(F.max(F.struct("data_criacao", KEY)).alias("_last")) \
        .select(*group, (F.col("_w") + 1).alias("_w"), "_last")
    joined = local.join(last, [*group, "_w"], "left")
    prev_key = F.coalesce("_pk", F.col("_last." + KEY))
    prev_c = F.coalesce("_pc", F.col("_last.data_criacao"))
    return joined.select(KEY, prev_key.alias("previous_key"),
                         elapsed_hours(prev_c, F.col("data_criacao")).alias("hours_since_previous")) \
        .where(F.col("previous_key").isNotNull() & (F.col("hours_since_previous") <= max_hours))


def address_sessions(cur: DataFrame, gap_hours: float = 2.0) -> DataFrame:
    """Bursts of requests per address and borough, split by gaps longer than
    ``gap_hours``; only bursts of at least two requests.

    Sessions are first found within each address and day, so a window holds
    at most one day of one address.  Only a day's first and last sessions
    can continue across midnight (a day is longer than the gap), so those
    few boundary sessions -- at most two per address and day -- are chained
    in a second pass; all other sessions are already complete.
    """
    from pyspark.sql import Window
    from civicflow.functions import elapsed_hours
    assert gap_hours * 3600 <= DAY_S
    c = F.col("data_criacao")
    place = ["endereco_incidente", "bairro"]
    rows = cur.where(c.isNotNull() & (F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE)).select(
        *place, KEY, "data_criacao", _bucket(c, DAY_S).alias("_d"))
    w = Window.partitionBy(*place, "_d").orderBy("data_criacao", KEY)
    starts = rows.withColumn("_prev", F.lag("data_criacao").over(w)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (elapsed_hours("_prev", "data_criacao") > gap_hours), 1).otherwise(0))
    local = (starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*place, "_d", "_sid").agg(F.min("data_criacao").alias("s"), F.max("data_criacao").alias("e"),
                                                F.count(F.lit(1)).alias("n")))
    per_day = Window.partitionBy(*place, "_d")
    local = local.withColumn("_first", F.col("_sid") == 1).withColumn(
        "_last", F.col("_sid") == F.max("_sid").over(per_day))
    boundary = local.where(F.col("_first") | F.col("_last"))
    inner = local.where(~(F.col("_first") | F.col("_last")))
    wb = Window.partitionBy(*place).orderBy("s")
    chained = boundary.withColumn("_pe", F.lag("e").over(wb)).withColumn(
        "_cont", F.col("_first") & F.col("_pe").isNotNull() & (elapsed_hours("_pe", "s") <= gap_hours))
    chained = chained.withColumn("_chain", F.sum(F.when(F.col("_cont"), 0).otherwise(1)).over(
        wb.rowsBetween(Window.unboundedPreceding, 0)))
    merged = chained.groupBy(*place, "_chain").agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
    sessions = merged.select(*place, "s", "e", "n").unionByName(inner.select(*place, "s", "e", "n"))
    return sessions.where(F.col("n") >= 2).select(
        *place, F.col("s").alias("session_start"), F.col("e").alias("session_end"), F.col("n").cast("bigint").alias("requests"))
