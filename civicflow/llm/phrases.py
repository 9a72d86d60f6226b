"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The words lie in shards that are scanned in turn, over and over.  Single words are
counted from the first scan on.  A longer phrase joins in with the scan after its
two shorter parts (all words but the last, all but the first) have occurred often
enough, wherever in the cycle that is, and is complete after one full cycle.  So
phrases of all lengths are counted side by side, and most never at all.

Scans count phrases by slots of a table, which shared slots can only raise.  A
last pass counts the phrases of full slots by their text, exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import WordRule, Words, by_bytes, merge_blocks, mix, ready, stored
from civicflow.session import checkpoint_dir

SHARDS = 3
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
RULE = WordRule(b" \t" + _BREAKS, lower=True)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_GROW = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = 64
_FULL = 128  # slots below it hold a count; _FULL + s marks one that filled up in scan s
_FLUSH = 1 << 20
_SLICE = 1 << 21  # bytes of text worked on at once


class Slots:
    """What the scans so far counted in each slot; opened once by each worker."""

    def __init__(self, bits: int, blocks: dict[int, bytes]):
        self.bits, self.blocks, self.table = bits, blocks, None

    def read(self, hashes: np.ndarray) -> np.ndarray:
        if self.table is None:
            self.table = np.zeros((_BLOCKS, (1 << self.bits) // _BLOCKS), np.uint8)
            for block, data in self.blocks.items():
                self.table[block] = np.frombuffer(pa.decompress(data, self.table.shape[1], codec="zstd"), np.uint8)
            self.table = self.table.reshape(-1)
        return self.table[hashes >> np.uint64(64 - self.bits)]


def _numbers(words: Words, language: str) -> np.ndarray:
    """A number above 0 for each word, by its language and letters."""
    seed = Words(pa.array([f"{language}|"]), WordRule(b"", lower=False)).hashes[0]
    return np.maximum(mix(words.hashes ^ seed) >> np.uint64(32), np.uint64(1))


def _joined(words: Words) -> np.ndarray:
    """For each word but the last, whether the next one follows in the same row without a break."""
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data])])
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    return (row[1:] == row[:-1]) & (breaks[words.begins[1:]] == breaks[words.ends[:-1]])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for part in by_bytes(batch, "text", _SLICE):
            for language in part.column("lang").unique().to_pylist():
                yield language, part.column("text").filter(pc.equal(part.column("lang"), language))


def _to_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their words, with 0 wherever a phrase cannot go on."""
    for language, texts in _by_language(batches):
        words = Words(texts, RULE)
        numbers = _numbers(words, language).astype(np.uint32)
        numbers = np.append(np.insert(numbers, np.flatnonzero(~_joined(words)) + 1, 0), np.uint32(0))
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language], pa.string()), "words": pa.array([numbers.tobytes()], pa.binary()), "n": pa.array([len(words.hashes)])})


def _to_count(words: np.ndarray, scan: int, longest: int, slots: Slots) -> Iterator[np.ndarray]:
    """Hashes of the phrases that this scan counts, one for each occurrence; those of full slots need no counting."""
    hashes = mix(words * _GROW)
    state = np.where(words > 0, slots.read(hashes), 0)
    if scan < SHARDS:
        yield hashes[(words > 0) & (state < _FULL)]
    for size in range(2, longest + 1):
        at = np.flatnonzero((state[:-1] >= _FULL) & (state[1:] >= _FULL))
        known = np.maximum(state[at], state[at + 1])
        joins = known.astype(np.int64) - _FULL + 1
        longer = mix(hashes[at] * _GROW + words[at + size - 1])
        seen = slots.read(longer)
        yield longer[(scan < joins + SHARDS) & (seen < _FULL)]
        hashes, state = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint8)
        hashes[at], state[at] = longer, np.where(seen >= _FULL, np.maximum(seen, known), 0)  # a shared slot may fill up before its phrase joins in


def _scan(shard: DataFrame, before: DataFrame | None, scan: int, longest: int, enough: int, bits: int, told: Broadcast) -> DataFrame:
    """The slots (block, data) after a scan of ``shard``."""
    size = (1 << bits) // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            slot, times = np.unique(np.concatenate(held), return_counts=True)
            edges = np.searchsorted(slot, np.arange(_BLOCKS + 1) * size)
            times = np.minimum(times, _FULL - 1).astype(np.uint8)
            parts = [(b, b"+" + times[i:j].tobytes() + (slot[i:j] - b * size).astype(np.uint32).tobytes()) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
            return pa.RecordBatch.from_pydict({"block": pa.array([b for b, _ in parts], pa.int32()), "data": pa.array([d for _, d in parts], pa.binary())})

        for batch in batches:
            for value in batch.column("words"):
                words = np.frombuffer(value.as_buffer(), np.uint32).astype(np.uint64)
                held += [(h >> np.uint64(64 - bits)).astype(np.uint32) for h in _to_count(words, scan, longest, told.value)]
                if sum(map(len, held)) >= _FLUSH:
                    yield flush()
                    held = []
        if held:
            yield flush()

    def merge(held: np.ndarray | None, data: bytes) -> np.ndarray:
        held = np.zeros(size, np.uint8) if held is None else held
        if data[:1] == b"=":
            old = np.frombuffer(pa.decompress(data[1:], size, codec="zstd"), np.uint8)
            return np.where(old >= _FULL, old, np.minimum(held + old, _FULL - 1)).astype(np.uint8)
        n = (len(data) - 1) // 5
        slot = np.frombuffer(data, np.uint32, offset=1 + n)
        held[slot] = np.where(held[slot] >= _FULL, held[slot], np.minimum(held[slot] + np.frombuffer(data, np.uint8, n, 1), _FULL - 1))
        return held

    def finish(held: np.ndarray) -> bytes:
        held[(held < _FULL) & (held >= enough)] = _FULL + scan
        return b"=" + pa.compress(held.tobytes(), codec="zstd", asbytes=True)

    counts = shard.mapInArrow(count, "block int, data binary")
    return stored(merge_blocks(counts if before is None else counts.unionByName(before), merge, finish))


def _spelled(batches: Iterator[pa.RecordBatch], longest: int, slots: Slots) -> Iterator[pa.Table]:
    """(lang, phrase, size, f) of the phrases with full slots in each part of the texts."""
    def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
        coded = values.dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary

    for language, texts in _by_language(batches):
        words = Words(texts, RULE)
        if not len(words.hashes):
            continue
        ends = np.concatenate([[0], np.cumsum(words.ends - words.begins)]).astype(np.int64)
        letters = np.ascontiguousarray(_LOWER[words.data[RULE.inside[words.data]]])
        number, names = numbered(pa.Array.from_buffers(pa.large_string(), len(words.hashes), [None, pa.py_buffer(ends), pa.py_buffer(letters)]))
        joined = _joined(words)
        values = np.zeros(len(names), np.uint64)
        values[number] = _numbers(words, language)
        head, spelled, hashes = number, names, mix(values * _GROW)
        at = np.arange(len(number))
        for size in range(1, longest + 1):
            if size > 1:
                at = np.flatnonzero((head[:-1] >= 0) & (head[1:] >= 0) & joined)
                phrase, keys = numbered(pa.array(head[at] * len(names) + number[at + size - 1]))
                shorter, last = np.divmod(keys.to_numpy(), len(names))
                spelled = pc.binary_join_element_wise(spelled.take(pa.array(shorter)), names.take(pa.array(last)), pa.scalar(" ", pa.large_string()))
                hashes = mix(hashes[shorter] * _GROW + values[last])
            else:
                phrase = number
            full = slots.read(hashes) >= _FULL
            some = np.flatnonzero(full)
            n = len(some)
            yield pa.table({"lang": pa.array([language] * n, pa.string()), "phrase": spelled.take(pa.array(some)).cast(pa.string()),
                            "size": pa.array(np.full(n, size, np.int32)), "f": pa.array(np.bincount(phrase, minlength=len(hashes))[some].astype(np.int64))})
            head = np.full(len(number), -1)
            head[at] = np.where(full[phrase], phrase, -1)


def count_phrases(texts: DataFrame, longest: int, least: int, most_bits: int = 28) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, size, f): exact counts of the phrases of up to ``longest`` words that occur ``least`` times or more in their language; (lang, n): all words).

    ``texts`` holds lang and text, neither null.  There is a slot of one byte for
    every two to four words, but there are never more than 2**most_bits.  With fewer slots than
    that, the last pass counts more phrases, and the result is the same.
    """
    spark = ready(texts).sparkSession
    folder = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    numbers = texts.mapInArrow(_to_numbers, "lang string, words binary, n long").withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int"))
    numbers.write.partitionBy("shard").parquet(folder)
    numbers = spark.read.schema("lang string, words binary, n long, shard int").parquet(folder)
    total = numbers.agg(F.sum("n")).first()[0] or 0
    bits = min(most_bits, max(16, (total // 4).bit_length()))
    state, told = None, spark.sparkContext.broadcast(Slots(bits, {}))
    for scan in range(SHARDS * longest):  # each length is complete a cycle after the one before, at the latest
        state = _scan(numbers.where(F.col("shard") == scan % SHARDS).select("words"), state, scan, longest, min(least, _FULL - 1), bits, told)
        told.destroy()
        told = spark.sparkContext.broadcast(Slots(bits, {block: bytes(data)[1:] for block, data in state.toLocalIterator()}))

    def summed(held: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(held).group_by(["lang", "phrase", "size"]).aggregate([("f", "sum")])
        return table.select(["lang", "phrase", "size", "f_sum"]).rename_columns(["lang", "phrase", "size", "f"]).to_batches(100_000)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for table in _spelled(batches, longest, told.value):
            held.append(table)
            if sum(map(len, held)) >= _FLUSH:
                yield from summed(held)
                held = []
        if held:
            yield from summed(held)

    counts = texts.mapInArrow(spell, "lang string, phrase string, size int, f long")
    counts = stored(counts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    told.destroy()
    return counts, numbers.groupBy("lang").agg(F.sum("n").alias("n"))


def mine_phrases(documents: DataFrame, longest: int = 3, least: int = 10, within: int = 50, top: int | None = 2_000) -> DataFrame:
    """The most telling phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``documents`` holds lang and text.  A-Z count as a-z.  A phrase is two to
    ``longest`` words in a row without a punctuation mark or line break between
    them, occurring ``a`` times, ``least`` or more.  Cut in two where that gives the
    lowest score, its parts occur ``l`` and ``r`` times; ``score`` is a million times
    a * a / (l * r), rounded down.  ``n`` counts all words of the language.  A
    phrase goes if a longer one holds it in ``within`` percent of its occurrences or
    more.  ``top`` phrases of each language are returned, or all if it is None.
    Documents without a language count as ``und``; null and empty texts hold no
    phrases, and repeated rows count as often as they come.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    counts, words = count_phrases(texts, longest, least)
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000), exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "size", "a", "cut.score", "cut.l", "cut.r")

    parts = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))")
    holders = phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    told = scored.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    if top is not None:  # first within slices of each language, so that no task ranks all of one
        told = told.withColumn("slice", F.pmod(F.hash("phrase"), F.lit(64)))
        told = told.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = told.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
