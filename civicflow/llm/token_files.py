"""Flat token files for training loaders, with Elias-Fano document boundaries.

A dataset is a folder.  ``*.ids`` holds the ids of a range of documents one
after another (2 bytes each, or 4 for a large vocabulary); the ``*.index``
beside it holds where each document ends and which document it is, both as
Elias-Fano sequences: about ``2 + log2(largest / count)`` bits a document
instead of a 64-bit table.  ``manifest`` lists the files that count, so
files of a lost or repeated task are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import SLICE_BYTES, binary_rows, by_bytes, ready
from civicflow.llm.tokens import encoder

_HEAD = struct.Struct("<qqqq")


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The low bits of each value are packed; the high parts are written in
    unary.  ``samples`` remembers the place of every EVERY-th one bit, so
    ``select`` reads a short stretch only.
    """

    EVERY = 256

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = np.zeros((n, low_bits), np.uint8)
        for k in range(low_bits):
            low[:, k] = (values >> np.uint64(k)) & np.uint64(1)
        kind = np.uint32 if len(high) < 1 << 32 else np.uint64
        return cls(n, low_bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"), places[::cls.EVERY].astype(kind))

    def select(self, i: int) -> int:
        """The i-th value, from the sample before it."""
        at = int(self.samples[i // self.EVERY])
        left, byte = i % self.EVERY, at // 8
        start = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[start:])
            if left < len(ones):
                place = byte * 8 + start + int(ones[left])
                break
            left, byte, start = left - len(ones), byte + 64, 0
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")[first % 8:first % 8 + self.low_bits]
        return ((place - i) << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        out = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        for k in range(self.low_bits):
            out |= low[:, k].astype(np.uint64) << np.uint64(k)
        return out

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.astype(np.uint64).tobytes() if self.samples.dtype == np.uint64 else self.samples.tobytes()]
        return _HEAD.pack(self.count, self.low_bits, len(parts[0]), len(parts[1])) + struct.pack("<qq", self.samples.dtype.itemsize, len(self.samples)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple["EliasFano", bytes]:
        """The sequence at the start of ``data``, and what follows it."""
        count, low_bits, n_low, n_high = _HEAD.unpack_from(data)
        width, n = struct.unpack_from("<qq", data, _HEAD.size)
        at = _HEAD.size + 16
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        samples = np.frombuffer(data, np.uint32 if width == 4 else np.uint64, n, at + n_low + n_high)
        return cls(count, low_bits, low, high, samples), data[at + n_low + n_high + width * n:]


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme, as every executor understands it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path


def _open(folder: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``documents`` (doc_id, text) in ascending doc_id order and return the manifest.

    ``folder`` must be new and shared by all executors.  Each document's ids
    end with ``end_id``; a null or empty text has that id alone.  Rows without
    a doc_id come first; rows of one doc_id are ordered by their text's hash.
    An empty table gives an empty manifest.
    """
    spark = ready(documents).sparkSession
    folder = full_path(spark, folder)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, store, task = encoder(tokenizer), None, TaskContext.get()
        width = np.uint32 if end_id > 0xFFFF or own.largest_id > 0xFFFF else np.uint16
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        ends, doc_ids, total, no_id = [], [], 0, 0
        for batch in batches:
            if store is None:
                store, root = _open(folder)
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.ids")
            for part in by_bytes(batch, "text"):
                ids, cuts = own.encode(part.column("text"))
                ids = np.insert(ids, cuts[1:], end_id)
                out.write(ids.astype(width).tobytes())
                ends.append(cuts[1:] + np.arange(1, len(cuts)) + total)
                total += len(ids)
                given = part.column("doc_id").drop_null()
                no_id += part.num_rows - len(given)
                doc_ids.append(given.to_numpy())
        if store is None:
            return
        out.close()
        doc_ids = np.concatenate(doc_ids)
        first = int(doc_ids[0]) if len(doc_ids) else 0
        with store.open_output_stream(f"{root}/{name}.index") as index:
            index.write(struct.pack("<qqq", np.dtype(width).itemsize, no_id, first))
            index.write(EliasFano.of(np.concatenate(ends)).to_bytes())
            index.write(EliasFano.of((doc_ids - first).astype(np.uint64)).to_bytes())
        yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "name": [name], "n_docs": [no_id + len(doc_ids)], "n_ids": [total]})

    rows.mapInArrow(write, "shard long, name string, n_docs long, n_ids long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a dataset: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    folder = full_path(spark, folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(folder, row["name"], row["start"])

    return (files.select("name", "start").repartition(spark.sparkContext.defaultParallelism * 4, "name")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _read_file(folder: str, name: str, start: int) -> Iterator[pa.RecordBatch]:
    store, root = _open(folder)
    with store.open_input_file(f"{root}/{name}.index") as index:
        data = index.read()
    width, no_id, first = struct.unpack_from("<qqq", data)
    ends, rest = EliasFano.from_bytes(data[24:])
    doc_ids = EliasFano.from_bytes(rest)[0].values().astype(np.int64) + first
    doc_ids = pa.concat_arrays([pa.nulls(no_id, pa.int64()), pa.array(doc_ids, pa.int64())])
    cuts = np.concatenate([[0], ends.values().astype(np.int64)])
    with store.open_input_file(f"{root}/{name}.ids") as ids:
        low = 0
        while low < len(cuts) - 1:
            high = max(low + 1, int(np.searchsorted(cuts, cuts[low] + SLICE_BYTES // 8, "right")) - 1)
            own = np.frombuffer(ids.read(int(cuts[high] - cuts[low]) * width), f"<u{width}").astype("<u4")
            rows = cuts[low:high + 1]
            yield pa.RecordBatch.from_arrays([
                doc_ids.slice(low, high - low), pa.array(rows[:-1] + start), pa.array(np.diff(rows)),
                binary_rows(own, rows - rows[0])], names=["doc_id", "start", "n_tokens", "ids"])
            low = high
