"""Periods that were fetched again: which landed pages a later fetch replaces.

The pages of one fetch share their path up to the record offset, which ends in
the fetched window.  A later fetch that landed whole and covers an earlier one's
window takes its place, so that no refetched period counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import preset as P

_PAGE = r"^([\s\S]*w([0-9]{8})_([0-9]{8}))_o[0-9]+\.csv$"


def fetch_of(path: str) -> Column:
    """The fetch a page path belongs to; NULL for other paths."""
    return F.when(F.col(path).rlike(_PAGE), F.regexp_extract(path, _PAGE, 1))


def landed_fetches(listing: DataFrame, log: DataFrame) -> DataFrame:
    """One row per fetch with a page in ``listing``: fetch, window_start, window_end,
    landed_at (of its last page) and complete (every page that was asked for is there)."""
    day = lambda group: F.try_to_timestamp(F.regexp_extract("fetch", r"w([0-9]{8})_([0-9]{8})$", group), F.lit("yyyyMMdd")).cast("date")
    fetches = listing.select(fetch_of("path").alias("fetch"), "modified_at").where(F.col("fetch").isNotNull()).groupBy("fetch").agg(F.max("modified_at").alias("landed_at"))
    missing = log.select("path", fetch_of("path").alias("fetch")).join(listing.select("path"), "path", "left_anti").select("fetch").distinct().withColumn("missing", F.lit(True))
    return fetches.join(missing, "fetch", "left").select("fetch", day(1).alias("window_start"), day(2).alias("window_end"), "landed_at", F.col("missing").isNull().alias("complete"))


def replaced_fetches(fetches: DataFrame) -> DataFrame:
    """The fetches that a complete one with a later landing time covers, by name.

    A sweep instead of a join of windows with windows: every fetch appears on the
    days it covers, and on each day the latest landing time is carried from the
    windows that end last to those that end first.  A fetch looks at its first day."""
    valid = fetches.where("window_start <= window_end")
    days = valid.select("*", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    covering = Window.partitionBy("day").orderBy(F.desc("window_end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("complete"), F.col("landed_at"))).over(covering)
    return days.withColumn("latest", latest).where("day = window_start AND latest > landed_at").select("fetch")


def without_replaced(landing: DataFrame, listing: DataFrame, log: DataFrame) -> DataFrame:
    """Landed records but for those of replaced fetches."""
    replaced = replaced_fetches(landed_fetches(listing, log))
    return landing.withColumn("_fetch", fetch_of(P.SOURCE_FILE)).join(replaced.withColumnRenamed("fetch", "_fetch"), "_fetch", "left_anti").select(*landing.columns)


def repair_drifted(landing: DataFrame, listing: DataFrame) -> DataFrame:
    """Move each value to the column its page's header names; ``moved`` tells where that changed the order.

    Only pages whose header has the 41 names, each once, in another order are
    repaired.  All others keep their values where they are."""
    names = F.split("header_line", ",")
    own = F.array(*(F.lit(c) for c in P.LANDING_COLUMNS))
    drifted = listing.groupBy("path").agg(F.min("header_line").alias("header_line")).where((names != own) & (F.array_sort(names) == F.array_sort(own)))
    places = drifted.select(F.col("path").alias(P.SOURCE_FILE), F.transform(own, lambda c: F.array_position(names, c).cast("int")).alias("_places"))
    moved = F.col("_places").isNotNull()
    values = F.array(*P.LANDING_COLUMNS)
    columns = [F.when(moved, F.element_at("_values", F.col("_places")[i])).otherwise(F.col(c)).alias(c) for i, c in enumerate(P.LANDING_COLUMNS)]
    return landing.join(places, P.SOURCE_FILE, "left").withColumn("_values", F.when(moved, values)).select(*columns, P.SOURCE_FILE, moved.alias("moved"))
