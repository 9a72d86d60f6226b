"""Removing passages that an earlier document already holds.

A first pass counts every word window in a count-min sketch: partitions send
the cells they touched and the merged sketch tells which windows may occur
twice.  It never counts too low, so a second pass needs to group only those
windows, exactly, and loses none.  Later copies of a whole text are cut as a
whole: the first copy starts all their windows earlier, so they send none.
The sketch has a fixed size; the more text it covers, the more single windows
pass it and are sorted out by the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType

from civicflow.llm.arrow_text import WHITE_SPACE, WordRule, Words, by_bytes, merge_blocks, ready, shuffles_freed, stored

RULE = WordRule(WHITE_SPACE, lower=False)
_SALTS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_BLOCKS = 64  # of each row of the sketch
_FLUSH = 4 << 20


def _cells(hashes: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    cells = hashes * _SALTS[row]
    cells >>= np.uint64(64 - width_bits)
    return cells.view(np.int64)


def _pack(cells: np.ndarray) -> bytes:
    """Ascending numbers as compressed gaps."""
    gaps = np.diff(cells, prepend=0)
    small = not len(gaps) or int(gaps.max()) < 1 << 16
    body = gaps.astype(np.uint16 if small else np.uint32).tobytes()
    return bytes([small]) + len(body).to_bytes(4, "little") + pa.compress(body, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    body = pa.decompress(data[5:], int.from_bytes(data[1:5], "little"), codec="zstd", asbytes=True)
    return np.cumsum(np.frombuffer(body, np.uint16 if data[0] else np.uint32), dtype=np.int64)


def _sketch_parts(hashes: np.ndarray, width_bits: int) -> Iterator[tuple[int, bytes]]:
    """(block, cells counted once and cells counted more often) of these windows."""
    size = (1 << width_bits) // _BLOCKS
    for row in range(len(_SALTS)):
        cells = _cells(hashes, row, width_bits)
        cells.sort()
        first = np.ones(len(cells), bool)
        np.not_equal(cells[1:], cells[:-1], out=first[1:])
        for block in range(_BLOCKS):
            low, high = np.searchsorted(cells, (block * size, (block + 1) * size))
            if low < high:
                own, new = cells[low:high] - block * size, first[low:high]
                new[0] = True
                once, again = _pack(own[new]), _pack(np.unique(own[~new]))
                yield row * _BLOCKS + block, len(once).to_bytes(4, "little") + once + again


class Sketch:
    """Which cells of the merged sketch count two or more.

    Travels as compressed blocks, since every executor keeps a copy on disk; a
    worker opens them once."""

    def __init__(self, blocks: dict[int, bytes], width_bits: int):
        self.blocks, self.width_bits, self.bits = blocks, width_bits, None

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the windows that every row of the sketch counts twice."""
        if self.bits is None:
            size = (1 << self.width_bits) // _BLOCKS // 8
            bits = np.zeros((len(_SALTS) * _BLOCKS, size), np.uint8)
            for block, data in self.blocks.items():
                bits[block] = np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8)
            self.bits = bits.reshape(len(_SALTS), -1)
        left = np.arange(len(hashes))
        for row, bits in enumerate(self.bits):
            cells = _cells(hashes[left], row, self.width_bits)
            left = left[(bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]
        return left


def count_windows(texts: DataFrame, window: int, width_bits: int) -> Sketch:
    """The merged sketch of all windows of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            hashes = np.concatenate(held)
            held.clear()
            parts = list(_sketch_parts(hashes, width_bits))
            return pa.RecordBatch.from_pydict({"block": pa.array([b for b, _ in parts], pa.int32()), "data": pa.array([d for _, d in parts], pa.binary())})

        for batch in batches:
            for part in by_bytes(batch, "text"):
                held.append(Words(part.column("text"), RULE).windows(window)[0])
                n += len(held[-1])
                if n >= _FLUSH:
                    yield flush()
                    n = 0
        if n:
            yield flush()

    size = (1 << width_bits) // _BLOCKS

    def merge(counts: np.ndarray | None, data: bytes) -> np.ndarray:
        counts = np.zeros(size, np.uint8) if counts is None else counts
        cut = 4 + int.from_bytes(data[:4], "little")
        once = _unpack(data[4:cut])
        counts[once] = np.minimum(counts[once] + 1, 2)
        counts[_unpack(data[cut:])] = 2
        return counts

    def finish(counts: np.ndarray) -> bytes:
        return pa.compress(np.packbits(counts == 2, bitorder="little").tobytes(), codec="zstd", asbytes=True)

    rows = stored(merge_blocks(texts.mapInArrow(count, "block int, data binary"), merge, finish)).toLocalIterator()
    return Sketch({block: bytes(data) for block, data in rows}, width_bits)


def remove_repeated_passages(documents: DataFrame, window: int = 13, width_bits: int = 29) -> DataFrame:
    """``documents`` with ``text`` cut, and ``n_words`` and ``n_removed`` appended.

    A word goes when a run of ``window`` words around it also starts in a
    document with a smaller doc_id; runs are judged on the texts as given.  A
    cut takes the white space after the removed words along, and texts without
    a cut stay as they are.  Null texts stay null and have no words.  Rows
    without a doc_id come before all others; rows that share a doc_id never
    cut each other.  ``width_bits`` sets the sketch's size: 2 rows of
    2**width_bits bits, held by every task.
    """
    spark = ready(documents).sparkSession
    with shuffles_freed(spark):
        sketch = spark.sparkContext.broadcast(count_windows(documents.select("text"), window, width_bits))
    kept = [f for f in documents.schema if f.name.lower() not in ("n_words", "n_removed")]
    key = ["_text_key", "_text_check"]
    placed = documents.select(*(f.name for f in kept), F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("_rank"),
                              F.xxhash64("text").alias("_text_key"), F.hash("text").alias("_text_check"))
    with shuffles_freed(spark):
        copied = stored(placed.groupBy(key).agg(F.min("_rank").alias("_first"), F.max("_rank").alias("_last")).where("_first < _last").drop("_last"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch.filter(pc.less_equal(batch.column("_rank"), pc.coalesce(batch.column("_first"), batch.column("_rank")))), "text"):
                words = Words(part.column("text"), RULE)
                hashes, row, begin = words.windows(window)
                at = sketch.value.maybe_repeated(hashes)
                row, begin = row[at], begin[at]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c).take(pa.array(row)) for c in ("_rank", *key)),
                    pa.array((begin - words.rows[row]).astype(np.int32)), pa.array(hashes[at].view(np.int64)),
                    pa.array((words.window_check(begin, window) >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    names=["_rank", *key, "first_word", "hash", "check"])

    with shuffles_freed(spark):
        found = stored(placed.join(copied, key, "left").mapInArrow(candidates, "_rank long, _text_key long, _text_check int, first_word int, hash long, check int"))
        cuts = stored(_later_windows(found).groupBy(key).agg(F.collect_set("first_word").alias("_cut_at")))
    sketch.destroy()
    cut = placed.join(copied.join(cuts, key, "full"), key, "left")
    schema = StructType([*kept, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                new = dict(zip(("text", "n_words", "n_removed"), _cut(part.column("text"), part.column("_cut_at"), pc.greater(part.column("_rank"), part.column("_first")), window)))
                yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else part.column(f.name) for f in schema], names=schema.names)

    return cut.mapInArrow(shorten, schema)


def _later_windows(found: DataFrame, share: int = 10_000) -> DataFrame:
    """The rows of ``found`` whose window a smaller ``_rank`` holds too.

    Windows that make up more than one in ``share`` of all rows are broadcast, which
    are never more than ``share``, so that a passage of many documents is spread over
    the tasks; all others meet their rows in a shuffle."""
    window = ["hash", "check"]
    repeated = stored(found.groupBy(window).agg(F.min("_rank").alias("holder"), F.max("_rank").alias("last"), F.count(F.lit(1)).alias("rows"))
                      .where("holder < last").drop("last"))
    total = repeated.agg(F.sum("rows")).first()[0] or 0
    often = F.broadcast(repeated.where(F.col("rows") * share > total).drop("rows"))
    seldom = repeated.where(F.col("rows") * share <= total).drop("rows")
    return found.join(often, window).unionByName(found.join(often, window, "left_anti").join(seldom, window)).where("_rank > holder")


def _cut(texts: pa.Array, cut_at: pa.Array, copy: pa.Array, window: int) -> list[pa.Array]:
    """(texts without the words of windows that start at ``cut_at``, words before, words removed).

    A later ``copy`` of a whole text loses all words, unless it is too short for a window."""
    words = Words(texts, RULE)
    row = pc.list_parent_indices(cut_at).to_numpy()
    begin = words.rows[row] + cut_at.flatten().to_numpy()
    edges = np.bincount(begin, minlength=len(words.hashes) + 1) - np.bincount(begin + window, minlength=len(words.hashes) + 1)
    whole = copy.fill_null(False).to_numpy(zero_copy_only=False) & (words.counts >= window)
    gone = (np.cumsum(edges[:-1]) > 0) | np.repeat(whole, words.counts)
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.rows])
    if gone.any():
        # a removed word goes with all that follows it up to the next word or the text's end
        ends = np.append(words.begins[1:], len(words.data))
        filled = words.rows[1:][words.counts > 0]
        ends[filled - 1] = words.offsets[1:][words.counts > 0]
        change = np.zeros(len(words.data) + 1, np.int8)
        np.add.at(change, words.begins[gone], 1)
        np.add.at(change, ends[gone], -1)
        stays = np.cumsum(change[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
        shorter = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[stays])])
        texts = pc.if_else(pc.is_null(texts), pa.scalar(None, texts.type), shorter.cast(texts.type))
    return [texts, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())]
