"""Jobs that read landed page files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs import start, store
from civicflow.sources import landing

TOO_WIDE_TABLE = "landing_too_wide"


def scan_landing(spark: SparkSession, landing_root: str, base_dir: str | None = None) -> DataFrame:
    """Read every landed page under ``landing_root`` into the landing table;
    records with more than 41 fields are published to a report table."""
    pages = landing.read_pages(start(spark), landing_root)
    store(spark, base_dir or landing_root).publish(TOO_WIDE_TABLE, landing.too_wide_records(pages))
    return landing.landing_records(pages)
