"""Jobs over links between requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import staging
from civicflow.operators import graph


def linked_request_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.linked_request_groups(staging(spark, base_dir))
