"""Following the service as a stream, landing through a committing writer, and asking only for the months needed."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicflow.session import register_source
from civicflow.sources import page_sink
from civicflow.streaming.follow import follow_service

# made-up records: key;creation time, three of them at one midnight
RECORDS = "|".join(f"{key};{created}" for key, created in [
    (1, "2024-01-05T10:00:00"), (2, "2024-02-01T00:00:00"), (3, "2024-02-01T00:00:00"), (4, "2024-02-01T00:00:00"),
    (5, "2024-03-31T23:59:59"), (6, "2024-04-01T00:00:00"), (7, "2024-12-31T12:00:00"), (8, "2025-01-01T00:00:00")])


def options(**more):
    return {"transport": "tests.transport:ListTransport", "records": RECORDS, "start": "2024-01-01T00:00:00", "end": "2025-01-01T00:00:00",
            "page_size": "2", "attempts": "1", **more}


def keys(df):
    return sorted(int(r.unique_key) for r in df.collect())


def test_a_failed_write_shows_no_page(spark, scratch_dir):
    register_source(spark, page_sink.PageFilesSink)
    pages = spark.range(6).select(F.format_string("2024/p%d.csv", "id").alias("page_path"), F.concat(F.lit("h\n"), F.col("id").cast("string")).alias("body"))
    land = lambda df: df.repartition(3).write.format("civicflow_pages").mode("append").option("path", page_sink.sink_uri(spark, scratch_dir)).save()
    with pytest.raises(PySparkException):
        land(pages.withColumn("body", F.when(F.col("page_path") != "2024/p4.csv", F.col("body"))))  # a page without text cannot be written
    assert not os.path.exists(scratch_dir + "/2024")
    land(pages)
    assert sorted(os.listdir(scratch_dir + "/2024")) == [f"p{n}.csv" for n in range(6)]
