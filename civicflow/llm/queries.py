"""Jobs over the corpus tables: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds documents, benchmark, labels, pages and embeddings as
Parquet.  Each job runs one operator over its whole table and returns a digest
of what it made, one row per document, page, piece or vector.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import decontamination, exact_dedup, language_model, minhash_dedup, packing, page_text, passage_dedup, phrases, token_counts, token_files, toxicity, vector_codes, vector_dedup
from civicflow.llm.groups import join_groups
from civicflow.llm.tokens import tokenizer_path
from civicflow.session import checkpoint_dir

VOCABULARY = "word_bpe_49k.json"
TRAINING_WINDOW = 2048
_SPACE = "[\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part, 0 to parts - 1, that a hash of doc_id puts a document in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document's text is, learnt from six sevenths of them."""
    scored = language_model.score_texts(table(spark, base_dir, "documents"), fold(7) != 2)
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold text of which benchmark items."""
    found = decontamination.find_benchmark_text(table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def training_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path(VOCABULARY), end_id=1, size=TRAINING_WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def labelled_toxic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled documents but for the fifth that is held out: doc_id, text, label."""
    labels = table(spark, base_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.labelled_texts(table(spark, base_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labelled ones."""
    scored = toxicity.score_toxicity(table(spark, base_dir, "documents").select("doc_id", "text"), labelled_toxic(spark, base_dir))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash_dedup.near_duplicates(table(spark, base_dir, "documents"), size=4, least=80)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_main_text(table(spark, base_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(table(spark, base_dir, "embeddings"), least=0.95)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    cut = passage_dedup.remove_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training window."""
    counted = token_counts.count_tokens(table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_path(VOCABULARY), TRAINING_WINDOW)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files in a new folder and list what the files hold."""
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, base_dir, "documents"), folder, tokenizer_path(VOCABULARY), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector as four bytes, with what that loses for it and for its label."""
    coded, books = vector_codes.encode_vectors(table(spark, base_dir, "embeddings"), parts=4, entries=256, rounds=4, scale=1_024)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return join_groups(coded, labels, "label", "rows").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))


def exact_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each text, entered into a new digest index."""
    index = exact_dedup.DigestIndex(spark, f"{checkpoint_dir(spark)}/digests-{uuid.uuid4().hex}")
    return index.add(table(spark, base_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def telling_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in each language."""
    return phrases.mine_phrases(table(spark, base_dir, "documents"), longest=3, least=10, within=50, top=2_000)
