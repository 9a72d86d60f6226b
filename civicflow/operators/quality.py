"""Data-quality checks over landed records and built layers.

Profiles and duplicate checks are two-level aggregations: the first level
groups on the full value (with a map-side partial step, so repeated values
are combined before they are shuffled) and the second summarises those
groups.  None of them collects a group's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.functions import is_blank, parse_long, parse_timestamp

KEY_SHAPE_STRICT = r"^[0-9]{1,18}\z"


def column_quality_profile(landing: DataFrame, columns: list[str] = P.LANDING_COLUMNS,
                           sentinels: list[str] = P.PROFILE_SENTINELS) -> DataFrame:
    """Per column: rows, NULLs, blank text, sentinel values, distinct values."""
    long = landing.select(*columns).unpivot([], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    return per_value.groupBy("column_name").agg(
        F.sum(n).alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(is_blank(v), n)), F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce(F.sum(F.when(v.isin(sentinels), n)), F.lit(0)).cast("bigint").alias("sentinel_count"),
        F.count(v).alias("distinct_count"),
    )


def exact_duplicate_rows(landing: DataFrame, shown: list[str] = ("unique_key", "created_date", "status", "source_file")) -> DataFrame:
    """Full rows (every column, NULL equal to NULL) that occur more than once."""
    counted = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*shown, "copies")


def quarantine_reason(key_col: str = "unique_key", created_col: str = "created_date") -> Column:
    """bad_key when the key is not 1 to 18 ASCII digits, else bad_created when
    the creation time does not parse, else NULL (accepted)."""
    return (F.when(~F.coalesce(F.col(key_col).rlike(KEY_SHAPE_STRICT), F.lit(False)), F.lit("bad_key"))
            .when(parse_timestamp(created_col).isNull(), F.lit("bad_created")))


def split_bad_rows(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with their reason)."""
    reason = quarantine_reason()
    accepted = landing.where(reason.isNull())
    quarantined = landing.where(reason.isNotNull()).select("unique_key", "created_date", "source_file",
                                                            reason.alias("reason"))
    return accepted, quarantined


def unknown_statuses(landing: DataFrame, known: list[str] = P.KNOWN_STATUSES) -> DataFrame:
    """Raw statuses the status rules do not name (NULL included), with counts."""
    s = F.col("status")
    return landing.where(s.isNull() | ~s.isin(known)).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def key_conflicts(landing: DataFrame, columns: list[str] = P.LANDING_COLUMNS) -> DataFrame:
    """Keys landed with differing content, and the columns that differ.

    A column differs within a key when its least and greatest values differ
    or when it is NULL in some rows and not in others.  Both are partial
    aggregates, so no key's rows are gathered in one place.  Keys landed only
    once cannot conflict and are left out before any column is compared.
    """
    keyed = landing.select(parse_long("unique_key").alias("chave_unica"), "source_file", *columns) \
        .where(F.col("chave_unica").isNotNull())
    repeated = keyed.groupBy("chave_unica").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    keyed = keyed.join(repeated, "chave_unica", "left_semi")
    contents = keyed.groupBy("chave_unica", *columns).agg(F.count(F.lit(1)).alias("_n"))
    pages = keyed.groupBy("chave_unica").agg(F.count_distinct("source_file").alias("pages"))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in columns:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_key = contents.groupBy("chave_unica").agg(*aggs).where(F.col("versions") > 1)
    differs = [
        F.when((F.col(f"_mn_{c}") != F.col(f"_mx_{c}"))
               | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("versions"))), F.lit(c))
        for c in columns
    ]
    return per_key.join(pages, "chave_unica").select(
        "chave_unica", "rows", "versions", "pages",
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"),
    )


def agency_name_variants(stg: DataFrame) -> DataFrame:
    """Agency codes seen with more than one agency name."""
    pairs = stg.groupBy("agencia", "nome_agencia").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("agencia")
            .agg(F.sort_array(F.collect_list("nome_agencia")).alias("names"), F.sum("_n").alias("rows"))
            .where(F.size("names") >= 2))


def in_range(c: Column, start, end) -> Column:
    """start <= c < end (half-open)."""
    return (c >= start) & (c < end)


def created_range(landing: DataFrame, start, end) -> DataFrame:
    """Landed records whose readable creation time lies in [start, end)."""
    from civicflow.operators.layers import as_timestamp
    return landing.where(in_range(parse_timestamp("created_date"), as_timestamp(start), as_timestamp(end)))


def page_slice(landing: DataFrame, start, end, offset: int, limit: int) -> DataFrame:
    """One page of a window's records in key order, as a paged source serves it.

    The order is key (NULL last; only digits count as one), page file, then every landing column
    (NULL first); Spark keeps only the top ``offset + limit`` rows per
    partition before the final merge.
    """
    key = parse_long("unique_key", r"^[0-9]+\z")
    window = created_range(landing, start, end)
    order = [key.asc_nulls_last(), F.col("source_file").asc_nulls_first()] + \
            [F.col(c).asc_nulls_first() for c in P.LANDING_COLUMNS]
    return window.orderBy(*order).offset(offset).limit(limit)


def with_window_month(landing: DataFrame) -> DataFrame:
    """Add year and month from the YYYY/MM folders of the page file path."""
    pattern = P.LANDING_PREFIX + r"/([0-9]{4})/([0-9]{2})/"
    y = F.regexp_extract("source_file", pattern, 1)
    m = F.regexp_extract("source_file", pattern, 2)
    return landing.select(
        "*",
        F.when(y != "", y.cast("int")).alias("year"),
        F.when(m != "", m.cast("int")).alias("month"),
    )
