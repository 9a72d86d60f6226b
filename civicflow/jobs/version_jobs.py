"""Jobs over request versions and the current state of each request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import landing, start, store
from civicflow.operators import outcomes, versions
from civicflow.plans import merge
from civicflow.session import code_digest
from civicflow.sources import tables

# Reference time of the overdue report, and the calendar of the daily backlog.
OVERDUE_AS_OF = dt.datetime(2025, 2, 1)
BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY = dt.date(2021, 1, 1), dt.date(2024, 12, 31)
# Quarter starts for which the agency report is reproduced.
REPORT_TIMES = [dt.datetime(year, month, 1) for year in range(2022, 2026) for month in (1, 4, 7, 10)][1:14]

CURRENT_STATE_TABLE = "current_state"


def _inputs(spark, base_dir):
    return landing(spark, base_dir), tables.page_files(spark, base_dir)


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current state of each request, picked, cleaned and published once per input."""
    st = store(start(spark), base_dir)
    inputs = [tables.table_path(base_dir, name) for name in (tables.REQUEST_ROWS, tables.PAGE_FILES)]
    source = f"{st.fingerprint(inputs)}/{code_digest()}"
    published = st.read_current(CURRENT_STATE_TABLE, source)
    if published is not None:
        return published
    return st.publish(CURRENT_STATE_TABLE, versions.current_requests(*_inputs(spark, base_dir)), source=source)


def latest_version_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.latest_version_per_key(*_inputs(spark, base_dir)).select(
        "chave_unica", "status", "data_criacao", "data_fechamento", "data_atualizacao_resolucao", "source_file")


def merge_new_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert pages not applied yet, in arrival order, into the current table."""
    return merge.merge_new_pages(store(spark, base_dir), *_inputs(spark, base_dir))


def status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.status_history(*_inputs(spark, base_dir))


def reopened_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.reopened_requests(*_inputs(spark, base_dir))


def closure_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.closure_cohorts(current(spark, base_dir))


def due_date_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.due_date_compliance(current(spark, base_dir))


def agency_sla_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.agency_sla_breaches(current(spark, base_dir))


def overdue_open_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.overdue_open_requests(current(spark, base_dir), OVERDUE_AS_OF)


def open_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.open_backlog_by_day(current(spark, base_dir), BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY)


def resolution_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.resolution_days_quantiles(current(spark, base_dir))


def repeat_location_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.repeat_location_complaints(current(spark, base_dir))


def address_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.address_sessions(current(spark, base_dir))


def agency_breach_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.agency_breach_trend(current(spark, base_dir))


def borough_service_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.borough_service_gap(current(spark, base_dir))


def time_to_close_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.time_to_close_curve(current(spark, base_dir), tables.page_files(spark, base_dir))


def recurrence_after_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.recurrence_after_closure(current(spark, base_dir))


def recover_boroughs(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.recover_boroughs(current(spark, base_dir))


def past_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.past_reports(*_inputs(spark, base_dir), REPORT_TIMES)
