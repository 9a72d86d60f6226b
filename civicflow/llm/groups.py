"""Joining values of groups back to rows when one group may hold a third of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 10_000) -> DataFrame:
    """``rows`` with the columns of their group, nulls in ``key`` matching each other.

    ``groups`` has one row per value of ``key`` and the number of its rows in
    ``size``.  Groups with more than one in ``share`` of all rows are broadcast,
    which are never more than ``share`` groups; all others meet their rows in a
    shuffle, where none is large enough to hold up a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * share > F.lit(total)
    named = groups.withColumnRenamed(key, "_key")
    same = rows[key].eqNullSafe(named["_key"])
    often, seldom = F.broadcast(named.where(large)), named.where(~large)
    return (rows.join(often, same).unionByName(rows.join(often, same, "left_anti").join(seldom, same))).drop("_key")
