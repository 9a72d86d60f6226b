"""Physical plans: the layer projections stay native and shuffle-free, and
summaries read only the columns they use."""

import os

from civicflow.operators import layers, marts
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def landing(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "request_rows.parquet"))


def test_raw_and_staging_are_native_projections(spark):
    plan = plan_of(layers.staging(layers.raw_typed(landing(spark))))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_summary_scans_only_needed_columns(spark):
    stg = layers.staging(layers.raw_typed(landing(spark)))
    plan = plan_of(marts.by_agency(stg))
    read = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert read and all("agency_name" in line for line in read)
    assert not any("resolution_description" in line or "complaint_type" in line for line in read)


def test_agency_summary_joins_aggregates_not_rows(spark):
    stg = layers.staging(layers.raw_typed(landing(spark)))
    plan = plan_of(marts.agency_volume_vs_time(layers.resolution_facts(stg), stg))
    assert "partial_count" in plan or "partial_sum" in plan
