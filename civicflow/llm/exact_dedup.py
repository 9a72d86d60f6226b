"""Exact duplicates, found against a lasting index of text digests.

The index is a Parquet table in buckets by digest, sorted within each, so that
joins with it merge it as it lies: however large it grows, only the digests of
new documents are shuffled.  Texts are read once and never move.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import add_columns, stored, text_buffer
from civicflow.llm.groups import join_groups

_NO_ID = -(1 << 63)


def _digests(texts: pa.Array) -> list[pa.Array]:
    """SHA-256 of each text with A-Z as a-z; a null text counts as empty."""
    data, offsets = text_buffer(pc.ascii_lower(texts))
    return [pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())]


class DigestIndex:
    """One row for each text seen so far: ``digest`` and ``keep_id``, the document that stays.

    ``folder`` holds the table and outlives the session.  ``buckets`` counts
    when the index is new; an index that exists keeps its own number.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/buckets-*")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        if found:
            buckets = int(found[0].getPath().getName().rsplit("-", 1)[1])
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        place = f"{folder}/buckets-{self.buckets}"
        self.name = f"digests_{hashlib.sha256(place.encode()).hexdigest()[:24]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, documents: DataFrame) -> DataFrame:
        """Find out which of ``documents`` are new and enter their texts.

        Returns one row per row of ``documents``: doc_id, keep_id, group_size
        (rows of ``documents`` with this text), kept and digest.  A text that the
        index knows keeps the document it has there; of equal new texts the one
        with the largest doc_id stays, and if that document comes in repeated
        rows, one of them.  Rows without a doc_id give way to all others and count
        as one document.  Adding the same documents again, such as after a stop,
        gives the same result and enters nothing twice.
        """
        texts = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.monotonically_increasing_id().alias("row"), "text")
        rows = stored(add_columns(texts, "digest binary", lambda: _digests).drop("text"))
        groups = stored(rows.groupBy("digest").agg(F.max("id").alias("largest"), F.max_by("row", "id").alias("stays"), F.count(F.lit(1)).alias("group_size")))
        new = groups.join(self.read().hint("merge"), "digest", "left_anti").select("digest", F.col("largest").alias("keep_id"))
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        known = groups.join(self.read().hint("merge"), "digest")
        found = join_groups(rows, known, "digest", "group_size")
        id_of = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
        return found.select(id_of("id").alias("doc_id"), id_of("keep_id").alias("keep_id"), "group_size",
                            ((F.col("id") == F.col("keep_id")) & ((F.col("row") == F.col("stays")) | (F.col("id") != F.col("largest")))).alias("kept"), "digest")
