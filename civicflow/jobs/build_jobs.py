"""Entry points that rebuild and publish every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.jobs import landed_source, landing, staging, store
from civicflow.plans import build, refetched
from civicflow.sources import tables

REPAIRED_TABLE = "landing_repaired"


def refresh_all_layers(spark: SparkSession, base_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Rebuild raw, staging and the trusted release from all landed records,
    checked before it shows; returns the row count of every published table.
    A close time after ``as_of``, the reporting clock, counts as not reached."""
    st = store(spark, base_dir)
    out = build.refresh_all_layers(st, landing(spark, base_dir), as_of, landed_source(spark, base_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in out.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def publish_trusted(spark: SparkSession, base_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Release the eight trusted tables together from staging; returns the
    released general table."""
    st = store(spark, base_dir)
    build.publish_trusted(st, staging(spark, base_dir), as_of)
    return st.read_group(build.TRUSTED, "trusted_geral")


def replace_refetched_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the landing table without pages that a later, complete fetch of their period replaces."""
    kept = refetched.without_replaced(landing(spark, base_dir), tables.page_files(spark, base_dir), tables.fetch_log(spark, base_dir))
    return store(spark, base_dir).publish(build.LANDING_TABLE, kept)


def repair_drifted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the landing table with the values of drifted pages in the columns that their header names."""
    repaired = refetched.repair_drifted(landing(spark, base_dir), tables.page_files(spark, base_dir))
    return store(spark, base_dir).publish(REPAIRED_TABLE, repaired)
