"""The report of a past time equals the report over the pages that had landed by then."""

from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.jobs import tables, version_jobs
from civicflow.operators import layers, versions
from tests.conftest import data_dir


def test_each_report_equals_one_over_the_pages_of_its_time(spark):
    base = data_dir("odd")
    got = {(r.as_of, r.agencia): tuple(r)[2:] for r in version_jobs.past_reports(spark, base).collect()}
    landing, listing = tables.request_rows(spark, base), tables.page_files(spark, base)
    assert len(version_jobs.REPORT_TIMES) == 13 and len({t for t, _ in got}) == 13
    for time in version_jobs.REPORT_TIMES[::4]:
        now = layers.as_timestamp(time)
        known = listing.where(F.col("modified_at") <= now)
        rows = landing.join(known.select(F.col("path").alias(P.SOURCE_FILE)), P.SOURCE_FILE, "left_semi")
        days = layers.days_to_resolve("data_criacao", "data_fechamento", time)
        open_now = F.col("status_analise") == P.IN_PROGRESS
        want = versions.current_requests(rows, known).withColumn("days", days).groupBy(now.alias("as_of"), "agencia").agg(
            F.count(F.lit(1)), F.count(F.when(open_now, 1)), F.avg(F.when(open_now, (F.unix_micros(now) - F.unix_micros("data_criacao")) / 86_400_000_000)),
            F.avg("days"), F.count(F.when(layers.resolution_class("days") == P.SLOW, 1))).collect()
        assert len(want) == sum(t == want[0].as_of for t, _ in got)
        for r in want:
            mine = got[r.as_of, r.agencia]
            assert [round(x, 6) if x is not None else None for x in mine] == [round(x, 6) if x is not None else None for x in tuple(r)[2:]]
