"""Packing documents into fixed training windows beside related ones.

Each task keeps an inverted index of the documents it is about to pack, with
BM25 weights from the whole corpus.  The document that opens a window asks
the index for its nearest unused neighbours, which fill the window; what no
longer fits opens the next one, so windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import binary_rows, by_bytes, merge_blocks, ready
from civicflow.llm.tokens import encoder

K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _encoded(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                ids, rows = own.encode(part.column("text"))
                ids = np.insert(ids, rows[1:], end_id).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary_rows(ids, rows + np.arange(len(rows)))], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint32) for v in column]


def _term_weights(encoded: DataFrame) -> tuple[np.ndarray, float]:
    """(BM25's inverse document frequency of each id, mean length) over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, total = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for ids in _ids(batch.column("ids")):
                own = np.unique(ids)
                if own[-1] >= len(found):
                    found = np.concatenate([found, np.zeros(int(own[-1]) + 1 - len(found), np.int64)])
                found[own] += 1
                n, total = n + 1, total + len(ids)
        if n:
            yield pa.RecordBatch.from_pydict({"block": pa.array([0], pa.int32()), "data": [np.concatenate([[n, total], found]).tobytes()]})

    def merge(held: np.ndarray | None, data: bytes) -> np.ndarray:
        new = np.frombuffer(data, np.int64)
        if held is None:
            return new
        short, long = sorted((held, new), key=len)
        out = long.copy()
        out[:len(short)] += short
        return out

    rows = merge_blocks(encoded.select("ids").mapInArrow(count, "block int, data binary"), merge, lambda a: a.tobytes()).collect()
    n, total, *_ = held = np.frombuffer(bytes(rows[0].data), np.int64) if rows else np.array([1, 1, 0])
    return np.log1p((n - held[2:] + 0.5) / (held[2:] + 0.5)), total / n


class _Index:
    """BM25 postings of a shard, ordered by token id."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        lengths = np.array([len(d) for d in docs], np.int64)
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), lengths), return_counts=True)
        term, self.doc = keys // len(docs), keys % len(docs)
        self.weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.doc] / mean))
        self.first = np.searchsorted(term, np.arange(len(idf) + 1))
        self.used = np.zeros(len(docs), bool)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The score of each document for the different ids of ``query``."""
        terms = np.unique(query)
        low, n = self.first[terms], self.first[terms + 1] - self.first[terms]
        take = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        return np.bincount(self.doc[take], self.weight[take], len(self.used))


class _Packer:
    """Fills windows of ``size`` ids and numbers them from ``sequence``."""

    def __init__(self, size: int, sequence: int):
        self.size, self.sequence, self.offset = size, sequence, 0
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray, start: int, total: int) -> tuple[np.ndarray, int]:
        """Put in what fits; returns the rest and where it starts."""
        fits = ids[:self.size - self.offset]
        self.open.append((doc_id, start, len(fits), fits, total, self.sequence, self.offset))
        self.offset += len(fits)
        if self.offset == self.size:
            self.done += self.open
            self.open, self.offset, self.sequence = [], 0, self.sequence + 1
        return ids[len(fits):], start + len(fits)

    def close(self) -> None:
        """Deal the last, short window out to windows whose sizes are powers of two, so that none needs padding."""
        left, pieces = self.offset, self.open
        self.open, self.offset = [], 0
        sizes = iter([1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1])
        self.size = next(sizes, 0)
        for doc_id, start, _, ids, total, *_ in pieces:
            while len(ids):
                ids, start = self.add(doc_id, ids, start, total)
                if not self.offset:
                    self.size = next(sizes, 0)

    def take(self) -> pa.RecordBatch:
        doc_id, start, length, ids, total, sequence, offset = zip(*self.done)
        self.done = []
        long = lambda x: pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays([long(doc_id), long(start), long(length), pa.array([i.tobytes() for i in ids], pa.binary()), long(total), long(sequence), long(offset)],
                                          names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048, shard: int = 1024) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into windows of ``size`` token ids.

    One row per piece: doc_id, start and length in its document, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset there.
    Every document ends with ``end_id`` and every id lies in exactly one
    piece; a null or empty text is that id alone.  Neighbours come from the
    ``shard`` documents that a task has at hand.  Windows are full; the last
    ids of a task make windows of 1, 2, 4 ... ids instead of a padded one.
    Rows with a null or repeated doc_id are packed like others.
    """
    spark = ready(documents).sparkSession
    encoded = _encoded(documents, tokenizer, end_id).checkpoint()
    weights = spark.sparkContext.broadcast(_term_weights(encoded))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, mean = weights.value
        first = TaskContext.get().partitionId() << 40
        mixed, whole, held = _Packer(size, first), _Packer(size, first + (1 << 39)), []

        def fill() -> None:
            """Pack what is held; each window is filled by the neighbours of the document that opened it."""
            index, scores = _Index([ids for _, ids, _, _ in held], idf, mean), None
            for _ in held:
                best = int(np.argmin(index.used) if scores is None else np.argmax(np.where(index.used, -1.0, scores)))
                index.used[best] = True
                doc_id, ids, start, total = held[best]
                rest, start = mixed.add(doc_id, ids, start, total)
                if len(rest):
                    mixed.add(doc_id, rest, start, total)
                if not mixed.offset:
                    scores = None
                elif len(rest) or scores is None:
                    scores = index.scores(ids)
            held.clear()

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch.column("ids"))):
                start, total = 0, len(ids)
                while len(ids) >= size:
                    whole.add(doc_id, ids[:size], start, total)
                    ids, start = ids[size:], start + size
                if len(ids):
                    held.append((doc_id, ids, start, total))
                if len(held) == shard:
                    fill()
            yield from (p.take() for p in (mixed, whole) if p.done)
        if held:
            fill()
        mixed.close()
        if mixed.done:
            yield mixed.take()

    return encoded.mapInArrow(pack, PIECES)
