"""Every job that has a DuckDB statement gives the same rows as DuckDB over
the same tables (as multisets, floats to 9 digits)."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from civicflow.jobs import (
    analytics_jobs, build_jobs, extract_jobs, layer_jobs, quality_jobs, trusted_jobs, version_jobs,
)
from civicflow.operators import analytics_sql, layers_sql, marts_sql, outcomes_sql, quality_sql, versions_sql
from civicflow.plans import build_sql, extract_sql, merge_sql, refetched_sql
from tests.conftest import data_dir

CASES = {
    "rename_columns": (layer_jobs.rename_columns, layers_sql.RENAME_COLUMNS_SQL),
    "raw_typed": (layer_jobs.raw_typed, layers_sql.RAW_TYPED_SQL),
    "clean_agency": (layer_jobs.clean_agency, layers_sql.CLEAN_AGENCY_SQL),
    "clean_complaint_type": (layer_jobs.clean_complaint_type, layers_sql.CLEAN_COMPLAINT_TYPE_SQL),
    "standardize_zip": (layer_jobs.standardize_zip, layers_sql.STANDARDIZE_ZIP_SQL),
    "clean_borough": (layer_jobs.clean_borough, layers_sql.CLEAN_BOROUGH_SQL),
    "clean_channel": (layer_jobs.clean_channel, layers_sql.CLEAN_CHANNEL_SQL),
    "status_group": (layer_jobs.status_group, layers_sql.STATUS_GROUP_SQL),
    "status_resolution_class": (layer_jobs.status_resolution_class, layers_sql.STATUS_RESOLUTION_CLASS_SQL),
    "fill_text": (layer_jobs.fill_text, layers_sql.FILL_TEXT_SQL),
    "days_to_resolve": (layer_jobs.days_to_resolve, layers_sql.DAYS_TO_RESOLVE_SQL),
    "resolution_class": (layer_jobs.resolution_class, layers_sql.RESOLUTION_CLASS_SQL),
    "staging": (layer_jobs.staging_table, layers_sql.STAGING_SQL),
    "resolution_facts": (trusted_jobs.resolution_facts, layers_sql.RESOLUTION_FACTS_SQL),
    "add_column": (trusted_jobs.add_column, layers_sql.ADD_COLUMN_SQL),
    "backfill_column": (trusted_jobs.backfill_column, layers_sql.BACKFILL_COLUMN_SQL),
    "value_per_key": (trusted_jobs.value_per_key, layers_sql.VALUE_PER_KEY_SQL),
    "general_table": (trusted_jobs.general_table, layers_sql.GENERAL_TABLE_SQL),
    "facts_join": (trusted_jobs.facts_join, marts_sql.FACTS_JOIN_SQL),
    "landing_audit": (trusted_jobs.landing_audit, marts_sql.LANDING_AUDIT_SQL),
    "by_complaint_type": (trusted_jobs.by_complaint_type, marts_sql.BY_COMPLAINT_TYPE_SQL),
    "by_borough": (trusted_jobs.by_borough, marts_sql.BY_BOROUGH_SQL),
    "by_status": (trusted_jobs.by_status, marts_sql.BY_STATUS_SQL),
    "by_agency": (trusted_jobs.by_agency, marts_sql.BY_AGENCY_SQL),
    "agency_volume_vs_time": (trusted_jobs.agency_volume_vs_time, marts_sql.AGENCY_VOLUME_VS_TIME_SQL),
    "agency_slow_cases": (trusted_jobs.agency_slow_cases, marts_sql.AGENCY_SLOW_CASES_SQL),
    "by_channel": (trusted_jobs.by_channel, marts_sql.BY_CHANNEL_SQL),
    "volume_over_time": (trusted_jobs.volume_over_time, marts_sql.VOLUME_OVER_TIME_SQL),
    "missing_type_audit": (trusted_jobs.missing_type_audit, marts_sql.MISSING_TYPE_AUDIT_SQL),
    "distinct_types": (trusted_jobs.distinct_types, marts_sql.DISTINCT_TYPES_SQL),
    "month_windows": (extract_jobs.month_windows, extract_sql.MONTH_WINDOWS_SQL),
    "page_plan": (extract_jobs.page_plan, extract_sql.PAGE_PLAN_SQL),
    "pending_pages": (extract_jobs.pending_pages, extract_sql.PENDING_PAGES_SQL),
    "ingest_manifest": (extract_jobs.ingest_manifest, extract_sql.INGEST_MANIFEST_SQL),
    "retry_failed_pages": (extract_jobs.retry_failed_pages, extract_sql.RETRY_FAILED_PAGES_SQL),
    "fetch_error_summary": (extract_jobs.fetch_error_summary, extract_sql.FETCH_ERROR_SUMMARY_SQL),
    "page_reconciliation": (extract_jobs.page_reconciliation, extract_sql.PAGE_RECONCILIATION_SQL),
    "landing_freshness": (extract_jobs.landing_freshness, extract_sql.LANDING_FRESHNESS_SQL),
    "header_drift": (extract_jobs.header_drift, extract_sql.HEADER_DRIFT_SQL),
    "column_quality_profile": (quality_jobs.column_quality_profile, quality_sql.COLUMN_QUALITY_PROFILE_SQL),
    "exact_duplicate_rows": (quality_jobs.exact_duplicate_rows, quality_sql.EXACT_DUPLICATE_ROWS_SQL),
    "quarantine_bad_rows": (quality_jobs.quarantine_bad_rows, quality_sql.QUARANTINE_BAD_ROWS_SQL),
    "unknown_statuses": (quality_jobs.unknown_statuses, quality_sql.UNKNOWN_STATUSES_SQL),
    "key_conflicts": (quality_jobs.key_conflicts, quality_sql.KEY_CONFLICTS_SQL),
    "agency_name_variants": (quality_jobs.agency_name_variants, quality_sql.AGENCY_NAME_VARIANTS_SQL),
    "created_range": (quality_jobs.created_range, quality_sql.CREATED_RANGE_SQL),
    "page_slice": (quality_jobs.page_slice, quality_sql.PAGE_SLICE_SQL),
    "compact_landing": (quality_jobs.compact_landing, quality_sql.COMPACT_LANDING_SQL),
    "latest_version_per_key": (version_jobs.latest_version_per_key, versions_sql.LATEST_VERSION_PER_KEY_SQL),
    "status_history": (version_jobs.status_history, versions_sql.STATUS_HISTORY_SQL),
    "reopened_requests": (version_jobs.reopened_requests, versions_sql.REOPENED_REQUESTS_SQL),
    "closure_cohorts": (version_jobs.closure_cohorts, versions_sql.CLOSURE_COHORTS_SQL),
    "due_date_compliance": (version_jobs.due_date_compliance, versions_sql.DUE_DATE_COMPLIANCE_SQL),
    "agency_sla_breaches": (version_jobs.agency_sla_breaches, versions_sql.AGENCY_SLA_BREACHES_SQL),
    "overdue_open_requests": (version_jobs.overdue_open_requests, versions_sql.OVERDUE_OPEN_REQUESTS_SQL),
    "open_backlog_by_day": (version_jobs.open_backlog_by_day, versions_sql.OPEN_BACKLOG_BY_DAY_SQL),
    "repeat_location_complaints": (version_jobs.repeat_location_complaints, versions_sql.REPEAT_LOCATION_COMPLAINTS_SQL),
    "address_sessions": (version_jobs.address_sessions, versions_sql.ADDRESS_SESSIONS_SQL),
    "top_addresses": (analytics_jobs.top_addresses, analytics_sql.TOP_ADDRESSES_SQL),
    "top_types_per_borough": (analytics_jobs.top_types_per_borough, analytics_sql.TOP_TYPES_PER_BOROUGH_SQL),
    "type_share_in_borough": (analytics_jobs.type_share_in_borough, analytics_sql.TYPE_SHARE_IN_BOROUGH_SQL),
    "borough_status_pivot": (analytics_jobs.borough_status_pivot, analytics_sql.BOROUGH_STATUS_PIVOT_SQL),
    "agency_borough_rollup": (analytics_jobs.agency_borough_rollup, analytics_sql.AGENCY_BOROUGH_ROLLUP_SQL),
    "daily_volume_rolling": (analytics_jobs.daily_volume_rolling, analytics_sql.DAILY_VOLUME_ROLLING_SQL),
    "monthly_type_change": (analytics_jobs.monthly_type_change, analytics_sql.MONTHLY_TYPE_CHANGE_SQL),
    "volume_spikes": (analytics_jobs.volume_spikes, analytics_sql.VOLUME_SPIKES_SQL),
    "intake_hour_profile": (analytics_jobs.intake_hour_profile, analytics_sql.INTAKE_HOUR_PROFILE_SQL),
    "agency_monthly_scorecard": (analytics_jobs.agency_monthly_scorecard, analytics_sql.AGENCY_MONTHLY_SCORECARD_SQL),
    "agency_speed_rank": (analytics_jobs.agency_speed_rank, analytics_sql.AGENCY_SPEED_RANK_SQL),
    "grid_hotspots": (analytics_jobs.grid_hotspots, analytics_sql.GRID_HOTSPOTS_SQL),
    "zip_borough_conflicts": (analytics_jobs.zip_borough_conflicts, analytics_sql.ZIP_BOROUGH_CONFLICTS_SQL),
    "publish_trusted": (build_jobs.publish_trusted, build_sql.PUBLISH_TRUSTED_SQL),
    "refresh_all_layers": (build_jobs.refresh_all_layers, build_sql.REFRESH_ALL_LAYERS_SQL),
    "layer_invariants": (quality_jobs.layer_invariants, build_sql.LAYER_INVARIANTS_SQL),
    "replace_refetched_periods": (build_jobs.replace_refetched_periods, refetched_sql.REPLACE_REFETCHED_PERIODS_SQL),
    "repair_drifted_pages": (build_jobs.repair_drifted_pages, refetched_sql.REPAIR_DRIFTED_PAGES_SQL),
    "agency_breach_trend": (version_jobs.agency_breach_trend, outcomes_sql.AGENCY_BREACH_TREND_SQL),
    "borough_service_gap": (version_jobs.borough_service_gap, outcomes_sql.BOROUGH_SERVICE_GAP_SQL),
    "time_to_close_curve": (version_jobs.time_to_close_curve, outcomes_sql.TIME_TO_CLOSE_CURVE_SQL),
    "recurrence_after_closure": (version_jobs.recurrence_after_closure, outcomes_sql.RECURRENCE_AFTER_CLOSURE_SQL),
    "recover_boroughs": (version_jobs.recover_boroughs, outcomes_sql.RECOVER_BOROUGHS_SQL),
    "merge_new_pages": (version_jobs.merge_new_pages, merge_sql.MERGE_NEW_PAGES_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: [(x is None, repr(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    base = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, tables, name):
    base, con = tables
    job, sql = CASES[name]
    got = rows_of(job(spark, base).collect())
    want = rows_of(con.sql(sql).fetchall())
    assert got == want
