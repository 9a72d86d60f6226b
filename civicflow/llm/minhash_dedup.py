"""Near-duplicate documents by MinHash, checked on whole shingle sets.

One permutation hashing: a single hash of each shingle names its bin and its
rank there; empty bins copy a bin that a fixed random order names for them.
Bands of bins put likely duplicates into buckets.  A bucket's documents are
compared with one centre each, a star, and then with a second one.  That joins
large groups cheaply but leaves pairs that never met a centre.  So the documents
of buckets that still hold several groups are matched by their rarest shingles:
sets that are alike enough must share one, so no pair of these is missed.
Documents with the same shingle set count as one node throughout, and only
texts that meet a centre travel again, to have their whole sets compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import WHITE_SPACE, WordRule, Words, add_columns, by_bytes, merge_blocks, ready, stored
from civicflow.llm.components import components

RULE = WordRule(WHITE_SPACE, lower=True)
BINS, ROWS, BANDS = 128, 5, 25
#: The table that counts shingles has at most 2**MOST_BITS slots and travels in so many blocks.
MOST_BITS, _BLOCKS = 26, 64
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_rng = np.random.default_rng(7)
#: For each attempt and bin, the bin that an empty one copies.
_DONOR = _rng.integers(0, BINS, (4096, BINS))
_BAND_BINS = _rng.permutation(BINS)[:ROWS * BANDS].reshape(BANDS, ROWS)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of all rows, row offsets).  A text of
    fewer than ``size`` words has its whole sequence as one shingle."""
    words = Words(texts, RULE)
    hashes, row, _ = words.windows(size)
    sets = np.split(hashes, np.searchsorted(row, np.arange(1, len(texts))))
    for few in range(1, size):
        short = np.flatnonzero(words.counts == few)
        if len(short):
            hashes, row, _ = words.windows(few)
            for r in short:
                at = np.searchsorted(row, r)
                sets[r] = hashes[at:at + 1]
    sets = [np.unique(s) for s in sets] if len(texts) else []
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """BINS minima for each non-empty set, empty bins filled in."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    place = row * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    out = np.full((len(rows) - 1, BINS), _EMPTY)
    out.ravel()[place[first]] = hashes[first]
    full = out != _EMPTY
    r, b = np.nonzero(~full & (np.diff(rows) > 0)[:, None])
    for donors in _DONOR:
        if not len(r):
            break
        found = full[r, donors[b]]
        out[r[found], b[found]] = out[r[found], donors[b[found]]]
        r, b = r[~found], b[~found]
    return out


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketch(size: int):
    def start():
        def sketch(texts: pa.Array) -> list:
            hashes, rows = shingle_sets(texts, size)
            bands = signatures(hashes, rows)[:, _BAND_BINS]
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
            for k in range(ROWS):
                keys = (keys ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            counts = np.diff(rows)
            sets = [_digest(hashes[a:b]) if b > a else None for a, b in zip(rows[:-1], rows[1:])]
            flat = pa.array(keys.view(np.int64).ravel())
            return [pa.array(counts), pa.array(sets, pa.binary()), pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)]
        return sketch
    return start


def _similar(size: int, least: int):
    """Keep the pairs (a, b, text_a, text_b) whose sets share ``least`` percent of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text_a"):
                hashes, rows = shingle_sets(part.column("text_a"), size)
                new = np.diff(part.column("b").to_numpy(), prepend=-1) != 0  # rows of one centre mostly follow each other
                centres, cuts = shingle_sets(part.column("text_b").take(pa.array(np.flatnonzero(new))), size)
                keep = []
                for row, centre in enumerate(np.cumsum(new) - 1):
                    both = np.sort(np.concatenate([hashes[rows[row]:rows[row + 1]], centres[cuts[centre]:cuts[centre + 1]]]))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * shared >= least * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


class ShingleCounts:
    """In how many texts the shingles of each slot occur, up to 65,535; opened once by each worker."""

    def __init__(self, bits: int, blocks: dict[int, bytes]):
        self.bits, self.blocks, self.table = bits, blocks, None

    def read(self, hashes: np.ndarray) -> np.ndarray:
        if self.table is None:
            self.table = np.zeros((_BLOCKS, (1 << self.bits) // _BLOCKS), np.uint16)
            for block, data in self.blocks.items():
                self.table[block] = np.frombuffer(pa.decompress(data, self.table[block].nbytes, codec="zstd"), np.uint16)
            self.table = self.table.reshape(-1)
        return self.table[hashes & np.uint64((1 << self.bits) - 1)]


def _shingle_counts(texts: DataFrame, size: int) -> ShingleCounts:
    """The counts of all shingles of ``texts`` (text, n), with two slots or more for each as long as they fit."""
    total = texts.agg(F.sum("n")).first()[0] or 0
    bits = min(MOST_BITS, max(12, int(2 * total).bit_length()))
    width = (1 << bits) // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                slot, times = np.unique(shingle_sets(part.column("text"), size)[0] & np.uint64((1 << bits) - 1), return_counts=True)
                edges = np.searchsorted(slot, np.arange(_BLOCKS + 1, dtype=np.uint64) * np.uint64(width))
                times, slot = np.minimum(times, 65_535).astype(np.uint16), (slot % np.uint64(width)).astype(np.uint32)
                parts = [(k, slot[i:j].tobytes() + times[i:j].tobytes()) for k, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
                yield pa.RecordBatch.from_pydict({"block": pa.array([k for k, _ in parts], pa.int32()), "data": pa.array([d for _, d in parts], pa.binary())})

    def merge(held: np.ndarray | None, data: bytes) -> np.ndarray:
        held, n = np.zeros(width, np.uint16) if held is None else held, len(data) // 6
        slot = np.frombuffer(data, np.uint32, n)
        held[slot] = np.minimum(held[slot].astype(np.int64) + np.frombuffer(data, np.uint16, n, 4 * n), 65_535)
        return held

    rows = merge_blocks(texts.select("text").mapInArrow(count, "block int, data binary"), merge,
                        lambda held: pa.compress(held.tobytes(), codec="zstd", asbytes=True)).toLocalIterator()
    return ShingleCounts(bits, {block: bytes(data) for block, data in rows})


def _rare_shingles(texts: DataFrame, size: int, least: int) -> DataFrame:
    """(node, n, shingle, rest): the rarest shingles of each text's set of n.

    All sets are put in one order, rare shingles first; ``rest`` counts the
    shingles from this one to the end.  The first shingle that two sets share
    has all they share in the rest of both, so it lies early in sets that are
    alike.  Shingles that occur once are left out."""
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                hashes, rows = shingle_sets(part.column("text"), size)
                n = np.diff(rows)
                row, times = np.repeat(np.arange(len(n)), n), counts.value.read(hashes)
                order = np.lexsort((hashes, times, row))
                rest = rows[1:][row] - np.arange(len(row))
                kept = (100 * rest >= least * n[row]) & (times[order] > 1)
                row = row[kept]
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(row)), pa.array(n[row]), pa.array(hashes[order][kept].view(np.int64)), pa.array(rest[kept])],
                                                 names=["node", "n", "shingle", "rest"])

    rare = stored(texts.select("node", "text").mapInArrow(pick, "node long, n long, shingle long, rest long"))
    counts.destroy()
    return rare


def _sharing_pairs(rare: DataFrame, roots: DataFrame, least: int, heads: bool) -> DataFrame:
    """Pairs (a, b) of different groups that can be alike by a rare shingle they share.

    With ``heads``, b is only one document of its group for each shingle."""
    grouped = rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    grouped = stored(grouped.join(mixed, "shingle"))
    groups = grouped.groupBy("shingle", "root").agg(F.max(F.struct("rest", "n", "node")).alias("b"), F.max("rest").alias("most"), F.min("n").alias("fewest"))

    def enough(rest: str, n: str, other_rest: str, other_n: str) -> Column:
        """Whether sets of these sizes can be alike if what they share starts here."""
        return F.least(rest, other_rest) * (100 + least) >= (F.col(n) + F.col(other_n)) * least

    if heads:
        pairs = grouped.withColumnRenamed("root", "other").join(groups, "shingle").where("other <> root")
    else:  # groups are paired before their members, so that members of one group never meet
        others = groups.select("shingle", F.col("root").alias("other"), F.col("most").alias("other_most"), F.col("fewest").alias("other_fewest"))
        met = others.join(groups.drop("b"), "shingle").where((F.col("other") < F.col("root")) & enough("most", "fewest", "other_most", "other_fewest"))
        second = grouped.select("shingle", "root", F.struct("rest", "n", "node").alias("b"))
        pairs = met.join(grouped.withColumnRenamed("root", "other"), ["shingle", "other"]).where(enough("rest", "n", "most", "fewest")).join(second, ["shingle", "root"])
    return pairs.where(enough("rest", "n", "b.rest", "b.n")).select(F.col("node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, size: int = 5, least: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents (doc_id, text) are linked when their sets of ``size``-word
    shingles share ``least`` percent of their union; ``component_id`` is the
    least doc_id reachable over links and ``kept`` marks the document that has
    it.  Null or wordless texts are linked with nothing.  A row without a
    doc_id is never linked, has no component and is kept; rows that repeat a
    doc_id count as one document.
    """
    spark = ready(documents).sparkSession
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = stored(add_columns(docs, "n_shingles long, set_id binary, bands array<long>", _sketch(size)).drop("text"))
    sets = stored(rows.where("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "bands")).alias("first"))
                  .select("set_id", "first.*", F.monotonically_increasing_id().alias("node")))

    members = sets.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    crowded = members.groupBy("key").agg(F.min(F.struct("node", "n")).alias("centre"), F.max("node").alias("last")).where("centre.node < last").drop("last")
    members = stored(members.join(crowded, "key"))
    needed = sets.join(members.select("node").distinct(), "node", "left_semi").select("doc_id", "text_key", "node")
    texts = stored(docs.join(needed, ["doc_id", "text_key"]).groupBy("node").agg(F.first("text").alias("text")))

    def linked_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return stored(pairs.mapInArrow(_similar(size, least), "a long, b long"))

    pairs, roots = members.where("node <> centre.node"), spark.createDataFrame([], "node long, root long")
    for turn in (1, 2):
        alike = F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * least  # else the sets cannot share enough
        found = linked_pairs(pairs.where(alike).select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())
        roots = components(found.unionByName(roots.toDF("a", "b")))
        # the next centre comes from a bucket's largest group, so only documents outside that group are compared
        sized = roots.join(roots.groupBy("root").agg(F.count(F.lit(1)).alias("size")), "root")
        grouped = members.select("node", "n", "key").join(sized, "node", "left").withColumns({"root": F.coalesce("root", "node"), "size": F.coalesce("size", F.lit(1))})
        rank = F.struct((-F.col("size")).alias("size"), "root", F.xxhash64("node", "key", F.lit(turn)), "node", "n")
        centres = grouped.groupBy("key").agg(F.min(rank).alias("centre"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        pairs = grouped.join(centres, "key").where("root <> centre.root")

    open_nodes = grouped.join(centres.select("key"), "key").select("node", "n").distinct()
    rare = _rare_shingles(stored(texts.join(open_nodes, "node")), size, least)
    for heads in (True, False):  # large groups that belong together are joined by few pairs before all others are compared
        found = linked_pairs(_sharing_pairs(rare, roots, least, heads))
        if not found.isEmpty():
            roots = components(found.unionByName(roots.toDF("a", "b")))

    named = sets.select("set_id", "doc_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    linked = rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
