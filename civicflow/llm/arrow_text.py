"""Text columns as arrays: words, word hashes and word windows of whole batches.

Spark deals the rows out; these helpers work on one Arrow batch of a task.
Words are found on the UTF-8 bytes.  Every separator class used here is
plain ASCII, so a byte rule and a character rule agree on every text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicflow.session import checkpoint_dir, prepare

SLICE_BYTES = 8 << 20
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def ready(frame: DataFrame) -> DataFrame:
    """Set the session up for the operators of this package: shipped code, a
    checkpoint folder and Arrow batches of a bounded size."""
    spark = prepare(frame.sparkSession)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return frame


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read back: lost
    executors cost nothing that came before, and Spark plans what follows by its
    real size."""
    folder = f"{checkpoint_dir(frame.sparkSession)}/tables/{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes a query's shuffle files as soon as the query ends.

    For chains of ``stored`` tables, which never read an earlier query's shuffle."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, lower: bool):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        letters = np.arange(256, dtype=np.uint64)
        if lower:
            letters[65:91] += np.uint64(32)
            self.inside[65:91] = True
        self.value = mix(letters + np.uint64(1))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, _SEGMENT + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, row offsets) of a string column; a null text has no bytes."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return np.ascontiguousarray(whole[offsets[0]:offsets[-1]]), offsets - offsets[0]


class Words:
    """The words of a batch: a 64-bit hash, first byte and end byte of each,
    and ``rows``, the number of the first word of every row (one more at the end).

    ``stems`` asks for more hashes of each word, one array for each number n
    in it: of its first n bytes, or of its last -n bytes for a negative n;
    shorter words count whole."""

    def __init__(self, texts: pa.Array, rule: WordRule, stems: tuple[int, ...] = ()):
        self.data, self.offsets = text_buffer(texts)
        parts = list(_word_parts(self.data, self.offsets, rule, stems))
        self.begins, self.ends, self.hashes, *self.stems = (
            np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, t)
            for k, t in enumerate((np.int64, np.int64, np.uint64, *[np.uint64] * len(stems))))
        self.rows = np.searchsorted(self.begins, self.offsets)
        self.counts = np.diff(self.rows)

    def window_check(self, begin: np.ndarray, size: int) -> np.ndarray:
        """A second, independent hash of the windows that start at ``begin``."""
        out = np.full(len(begin), size, np.uint64)
        for k in range(size):
            out = mix(out + self.hashes[begin + k])
        return out

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, row, first word) of every run of ``size`` words of one row."""
        per_row = np.maximum(self.counts - size + 1, 0)
        row = np.repeat(np.arange(len(per_row)), per_row)
        begin = np.arange(len(row)) + np.repeat(self.rows[:-1] - (np.cumsum(per_row) - per_row), per_row)
        total = max(0, len(self.hashes) - size + 1)
        rolled = np.full(total, size, np.uint64)
        for k in range(size):
            rolled *= _STEP
            rolled += self.hashes[k:k + total]
        return mix(rolled[begin]), row, begin


def _word_parts(data: np.ndarray, offsets: np.ndarray, rule: WordRule, stems: tuple[int, ...]) -> Iterator[tuple]:
    """Hash the words segment by segment; a segment ends between two words."""
    low, starts = 0, offsets[:-1]
    while low < len(data):
        size = _SEGMENT
        while True:
            high = min(low + size, len(data))
            inside = rule.inside[data[low:high]]
            if high == len(data):
                break
            gaps = np.flatnonzero(~inside[-4096:]) if size == _SEGMENT else np.flatnonzero(~inside)
            cut = low + len(inside) - min(len(inside), 4096 if size == _SEGMENT else len(inside)) + gaps[-1] + 1 if len(gaps) else low
            row = np.searchsorted(starts, high, "right") - 1
            cut = max(cut, int(starts[row]))
            if cut > low:
                high, inside = cut, inside[:cut - low]
                break
            size *= 2
        first, last = np.searchsorted(starts, (low, high))
        edges = starts[first:last] - low
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        begin[edges] = inside[edges]
        edges = edges[edges > 0]
        end[edges - 1] = inside[edges - 1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end)
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(rule.value[data[low:high]] * up[:high - low], out=sums[1:])
        end += 1
        spans = [(begin, end), *((begin, np.minimum(begin + n, end)) if n > 0 else (np.maximum(end + n, begin), end) for n in stems)]
        yield begin + low, end + low, *(mix((sums[e] - sums[b]) * down[b]) for b, e in spans)
        low = high


class HashIndex:
    """Looks up many 64-bit hashes at once: the number of each known hash, -1 for others."""

    def __init__(self, hashes: np.ndarray):
        self.bits = max(4, int(len(hashes)).bit_length() + 2)
        self.number = np.full((1 << self.bits) + 1, -1, np.int32)
        self.hash = np.zeros((1 << self.bits) + 1, np.uint64)
        left, slot = np.arange(len(hashes)), self._slot(hashes)
        while len(left):
            free = left[self.number[slot] < 0]
            at = slot[self.number[slot] < 0]
            self.number[at] = free
            self.hash[at] = hashes[self.number[at]]
            missed = self.number[slot] != left
            left, slot = left[missed], (slot[missed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slot = self._slot(hashes)
        out = self.number[slot]
        left = np.flatnonzero((out >= 0) & (self.hash[slot] != hashes))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            out[left] = self.number[slot]
            missed = (out[left] >= 0) & (self.hash[slot] != hashes[left])
            left, slot = left[missed], slot[missed]
        return out


def merge_blocks(frame: DataFrame, merge: Callable[[np.ndarray | None, bytes], np.ndarray],
                 finish: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Fold rows (block int, data binary) into one row per block.

    Rows of a block meet in one task, one block after the other, and are folded one
    by one: a task holds a single block, however many blocks or parts it gets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((block, data) for batch in batches for block, data in zip(batch.column(0).to_pylist(), batch.column(1)))
        for block, rows in groupby(parts, key=itemgetter(0)):
            held = None
            for _, data in rows:
                held = merge(held, data.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([finish(held)], pa.binary())], names=["block", "data"])

    return frame.repartition("block").sortWithinPartitions("block").mapInArrow(run, "block int, data binary")


def binary_rows(flat: np.ndarray, rows: np.ndarray) -> pa.Array:
    """One binary value for each row: its elements of ``flat``, as stored."""
    size = flat.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer((rows * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def by_bytes(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``limit`` bytes."""
    _, offsets = text_buffer(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def add_columns(frame: DataFrame, added: str, start: Callable[[], Callable[[pa.Array], list]],
                column: str = "text") -> DataFrame:
    """Append columns computed from each row's text to all columns of ``frame``.

    ``start()`` runs once in a task and returns the function from an array of
    texts to the new columns, in the order of ``added`` (a DDL string).  A
    column of ``frame`` that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in frame.schema if f.name.lower() not in names]
    schema = StructType([*kept, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in by_bytes(batch, column):
                columns = [part.column(f.name) for f in kept] + compute(part.column(column))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ready(frame).mapInArrow(run, schema)
