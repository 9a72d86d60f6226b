"""Jobs of the dashboard analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import staging
from civicflow.jobs.trusted_jobs import general
from civicflow.operators import analytics, layers, marts


def top_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_addresses(staging(spark, base_dir))


def top_types_per_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_types_per_borough(general(spark, base_dir))


def type_share_in_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.type_share_in_borough(general(spark, base_dir))


def borough_status_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.borough_status_pivot(staging(spark, base_dir))


def agency_borough_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.agency_borough_rollup(staging(spark, base_dir))


def daily_volume_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_volume_rolling(general(spark, base_dir))


def monthly_type_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_type_change(general(spark, base_dir))


def volume_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.volume_spikes(staging(spark, base_dir))


def intake_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.intake_hour_profile(staging(spark, base_dir))


def agency_monthly_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.agency_monthly_scorecard(general(spark, base_dir))


def agency_speed_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = staging(spark, base_dir)
    return analytics.agency_speed_rank(marts.agency_volume_vs_time(layers.resolution_facts(stg), stg))


def grid_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.grid_hotspots(staging(spark, base_dir))


def zip_borough_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.zip_borough_conflicts(staging(spark, base_dir))


def distinct_addresses_per_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.distinct_addresses_per_zip(staging(spark, base_dir))
