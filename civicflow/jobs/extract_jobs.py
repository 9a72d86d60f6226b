"""Jobs that plan and account for extracts from the remote paged service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import start, store
from civicflow.plans import extract
from civicflow.sources import tables

REJECTED_PERIODS_TABLE = "rejected_periods"


def month_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month windows of every run; runs with unusable periods are published
    to the rejected-periods table."""
    runs = tables.ingest_runs(start(spark), base_dir)
    store(spark, base_dir).publish(REJECTED_PERIODS_TABLE, extract.rejected_periods(runs))
    return extract.month_windows(runs).select("run_id", "window_start", "window_end", "page_size")


def _plan(spark, base_dir) -> DataFrame:
    runs = tables.ingest_runs(start(spark), base_dir)
    windows = extract.month_windows(runs)
    counts = extract.window_counts(windows, tables.request_rows(spark, base_dir))
    return extract.page_plan(counts)


def page_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages each window needs.  The record count per window stands in for
    the count the remote service would report, taken from the landed
    records."""
    return _plan(spark, base_dir)


def pending_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.pending_pages(_plan(spark, base_dir), tables.page_files(spark, base_dir))


def ingest_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    start(spark)
    return extract.ingest_manifest(tables.fetch_log(spark, base_dir), tables.page_files(spark, base_dir),
                                   tables.request_rows(spark, base_dir))


def retry_failed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    start(spark)
    return extract.retry_failed_pages(tables.fetch_log(spark, base_dir), tables.page_files(spark, base_dir))


def fetch_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.fetch_error_summary(tables.fetch_log(start(spark), base_dir))


def page_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    start(spark)
    return extract.page_reconciliation(tables.fetch_log(spark, base_dir), tables.page_files(spark, base_dir),
                                       tables.request_rows(spark, base_dir))


def landing_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    start(spark)
    return extract.landing_freshness(tables.fetch_log(spark, base_dir), tables.page_files(spark, base_dir))


def fetch_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.fetch_latency_quantiles(tables.fetch_log(start(spark), base_dir))


def header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.header_drift(tables.page_files(start(spark), base_dir))
