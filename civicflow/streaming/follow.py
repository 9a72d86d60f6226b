"""Following the remote service: what was created since the last run lands once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import prepare, register_source
from civicflow.sources import landing, page_sink, paged
from civicflow.streaming.incremental import run_until_caught_up, state_root


def follow_service(spark: SparkSession, options: dict, landing_root: str, root: str | None = None) -> DataFrame:
    """Land the records created from where the last run ended up to the option ``end``.

    ``options`` are those of the paged source; ``start`` counts in the first run
    only.  The position reached is kept in a checkpoint under ``root``.  A run that
    fails lands nothing of its batch, and the next one fetches that batch again.
    Returns the landing table of all runs.
    """
    root = root or state_root(spark, "follow_service")
    register_source(prepare(spark), paged.PagedServiceSource)
    register_source(spark, page_sink.PageFilesSink)
    pages = spark.readStream.format("civicflow_paged").options(**options).load()
    name = F.format_string("w%s_%s_o%09d.csv", F.date_format("window_start", "yyyyMMdd'T'HHmmss"), F.date_format("window_end", "yyyyMMdd'T'HHmmss"), "page_offset")
    run_until_caught_up(pages.select(name.alias("page_path"), "body").writeStream.format("civicflow_pages")
                        .option("path", page_sink.sink_uri(spark, landing_root)).option("checkpointLocation", f"{root}/checkpoint"))
    return landing.landing_records(landing.read_pages(spark, landing_root))
