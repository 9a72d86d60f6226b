"""Reading the extract's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUEST_ROWS = "request_rows"
PAGE_FILES = "page_files"
FETCH_LOG = "fetch_log"
INGEST_RUNS = "ingest_runs"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``{base_dir}/{name}.parquet`` as a DataFrame (schema from the file)."""
    return spark.read.parquet(table_path(base_dir, name))


def request_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records; the largest table."""
    return read_table(spark, base_dir, REQUEST_ROWS)


def page_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAGE_FILES)


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FETCH_LOG)


def ingest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INGEST_RUNS)
