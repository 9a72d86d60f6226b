"""Jobs of the data-quality checks and landing maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import landing, raw, staging, store
from civicflow.operators import layers, marts, quality
from civicflow.plans import build

QUARANTINE_TABLE = "landing_quarantine"
ACCEPTED_TABLE = "landing_accepted"
COMPACT_TABLE = "landing_compact"

# The window and page served by the page-slice job, and the range of the
# created-range job: the first quarter of 2024, its March, third page of 100.
RANGE_START, RANGE_END = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
SLICE_START, SLICE_END, SLICE_OFFSET, SLICE_LIMIT = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), 200, 100


def column_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_quality_profile(landing(spark, base_dir))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(landing(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish accepted rows unchanged and quarantined rows with their reason;
    return the quarantined rows."""
    accepted, quarantined = quality.split_bad_rows(landing(spark, base_dir))
    st = store(spark, base_dir)
    st.publish(ACCEPTED_TABLE, accepted)
    return st.publish(QUARANTINE_TABLE, quarantined)


def unknown_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_statuses(landing(spark, base_dir))


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_conflicts(landing(spark, base_dir))


def agency_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.agency_name_variants(staging(spark, base_dir))


def created_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.created_range(landing(spark, base_dir), RANGE_START, RANGE_END)


def page_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.page_slice(landing(spark, base_dir), SLICE_START, SLICE_END, SLICE_OFFSET, SLICE_LIMIT)


def compact_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the landed records as a Parquet table partitioned by the
    window year and month; each rewrite replaces only the months it holds."""
    df = quality.with_window_month(landing(spark, base_dir)).hint("rebalance", "year", "month")
    return store(spark, base_dir).publish_partitions(COMPACT_TABLE, df, ["year", "month"])


def layer_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check a build computed from the landed records; raises when a check fails."""
    lnd = landing(spark, base_dir)
    r = raw(spark, base_dir)
    stg = staging(spark, base_dir)
    facts = layers.resolution_facts(stg)
    general = layers.general_table(stg)
    return build.layer_invariants(
        spark, lnd, r, stg, facts, general, marts.by_borough(stg), marts.by_status(stg),
        marts.by_agency(stg), marts.by_complaint_type(stg), marts.missing_type_audit(general),
        marts.agency_volume_vs_time(facts, stg))
