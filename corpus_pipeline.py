"""From raw documents to training windows, stage by stage.

``run(spark, base_dir)`` takes the documents table of a folder through all
stages.  Each stage's result is written to the shared checkpoint folder and
read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import decontamination, minhash_dedup, packing, passage_dedup, toxicity
from civicflow.llm.queries import TRAINING_WINDOW, VOCABULARY, labelled_toxic, table
from civicflow.llm.tokens import tokenizer_path
from civicflow.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, labelled_toxic(spark, base_dir))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    extra = minhash_dedup.near_duplicates(docs, size=5, least=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; leave out documents of which nothing is left."""
    cut = passage_dedup.remove_repeated_passages(docs)
    left = cut.where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_benchmark_text(docs, table(spark, base_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training windows, related documents together."""
    return packing.pack_documents(docs, tokenizer_path(VOCABULARY), end_id=1, size=TRAINING_WINDOW)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents of ``base_dir`` through all stages."""
    docs = table(spark, base_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
