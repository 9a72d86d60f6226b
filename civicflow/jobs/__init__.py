"""Runnable jobs: each takes a SparkSession and the folder holding the
extract's tables, and returns the job's result as a DataFrame.

Jobs that publish a table write it to the versioned store under the
session's warehouse folder and return the published version.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from civicflow import session
from civicflow.operators import layers
from civicflow.sources import tables
from civicflow.sources.store import TableStore


def start(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


def source_name(base_dir: str) -> str:
    """A folder name for everything published from one input folder, so
    that tables and saved progress of different inputs never mix."""
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", base_dir.rstrip("/").rsplit("/", 1)[-1]) or "root"
    return f"{tail}-{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:8]}"


def store(spark: SparkSession, base_dir: str) -> TableStore:
    """The versioned store for tables built from ``base_dir``."""
    return TableStore(spark, f"{session.warehouse_dir(spark)}/civicflow/{source_name(base_dir)}")


def landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records: 41 text fields plus their page file."""
    return tables.request_rows(start(spark), base_dir)


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.raw_typed(landing(spark, base_dir))


STAGING_TABLE = "staging"


def landed_source(spark: SparkSession, base_dir: str) -> str:
    """What staging is built from: the landed files and this package's code."""
    return store(spark, base_dir).fingerprint([tables.table_path(base_dir, tables.REQUEST_ROWS)]) + "/" + session.code_digest()


def staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published staging table, built once per input.

    When the newest published staging version was built from the same
    landed files by the same code it is read back; otherwise staging is
    built from the landed records, published, and read back.  Downstream
    jobs thus read the written table and prune it to the columns they use.
    """
    st = store(start(spark), base_dir)
    source = landed_source(spark, base_dir)
    current = st.read_current(STAGING_TABLE, source)
    if current is not None:
        return current
    return st.publish(STAGING_TABLE, layers.staging(raw(spark, base_dir)), source=source)
