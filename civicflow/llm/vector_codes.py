"""Vectors as short codes: each part of a vector by its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  For each dimension the
entries' coordinates are sorted, and every place in that order has a bit mask of
the entries before it.  The entries within a radius of a coordinate are then two
lookups and one operation on masks, and the masks of all dimensions ANDed leave
the candidates, whose distances are computed.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import merge_blocks, ready, stored

_LARGEST = 1 << 16  # components below this keep all sums of squares within 64 bits
_CHUNK = 1_024
_NONE = 1 << 62


class SlicedEntries:
    """The entries of one codebook, ready to be searched."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, 0).T.copy()
        before = np.zeros((width, count + 1, -(-count // 64) * 64), bool)
        for place in range(count):
            before[:, place + 1] = before[:, place]
            before[np.arange(width), place + 1, order[place]] = True
        self.masks = np.packbits(before, axis=2, bitorder="little").view(np.uint64)
        # vectors lie about as far from their entry as entries from each other; most are found at once a little beyond
        squares = (entries.astype(np.float64) ** 2).sum(1)
        apart = squares[:, None] + squares - 2 * entries.astype(np.float64) @ entries.T.astype(np.float64)
        np.fill_diagonal(apart, np.inf)
        near = apart.min(1)[np.isfinite(apart.min(1))]
        self.radius = int(1.25 * np.sqrt(max(0.0, np.median(near)))) + 1 if len(near) else 1

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from each vector by at most ``radius`` in every dimension."""
        out = np.full((len(vectors), self.masks.shape[2]), ~np.uint64(0))
        for column, coordinates, masks in zip(vectors.T, self.coordinates, self.masks):
            low = np.searchsorted(coordinates, column - radius, "left")
            high = np.searchsorted(coordinates, column + radius, "right")
            out &= masks[high] & ~masks[low]
        return out

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of the nearest entry to each vector; the lower entry of equals.

        A candidate no farther than the radius proves that none outside is
        nearer.  The others search again as far as their best candidate lies, or
        twice as far if they had none.  The candidates of a chunk of vectors are
        multiplied with it at once."""
        entry, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        farthest = int(np.abs(vectors).max(initial=0)) + int(np.abs(self.entries).max())
        kind = np.float64 if farthest ** 2 * vectors.shape[1] < 1 << 53 else np.int64  # both are exact
        values, entries = vectors.astype(kind), self.entries.astype(kind)
        own, theirs = (values * values).sum(1), (entries * entries).sum(1)
        for low in range(0, len(vectors), _CHUNK):
            left = np.arange(low, min(low + _CHUNK, len(vectors)))
            radius = np.full(len(left), self.radius, np.int64)
            while len(left):
                masks = self.within(vectors[left], radius)
                some = np.flatnonzero(_bits(np.bitwise_or.reduce(masks, 0)))
                if len(some):
                    squared = own[left, None] + theirs[some] - 2 * (values[left] @ entries[some].T)
                    squared[_bits(masks)[:, some] == 0] = _NONE
                    best = squared.argmin(1)
                    distance[left], entry[left] = squared[np.arange(len(left)), best], some[best]
                else:
                    distance[left] = _NONE
                again = distance[left] > radius * radius
                found = distance[left] < _NONE
                radius = np.where(found, np.sqrt(distance[left]).astype(np.int64) + 1, 2 * radius + 1)[again]
                left = left[again]
        return entry, distance


def _bits(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.view(np.uint8), axis=-1, bitorder="little")


def _whole_numbers(scale: int):
    """Rows with floor(scale * x) of each component x; rows without a usable vector go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, data = [], []
            for i, value in enumerate(batch.column("embedding")):
                if value.is_valid and len(value.values) and not value.values.null_count:
                    x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if np.isfinite(x).all() and np.abs(x).max() < _LARGEST:
                        at.append(i)
                        data.append(np.floor(scale * x).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at, pa.int64())), batch.column("label").take(pa.array(at, pa.int64())), pa.array(data, pa.binary())], names=["vec_id", "label", "whole"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in column), np.int32).reshape(len(column), -1).astype(np.int64)


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """One codebook for each part of the vectors (vec_id, whole), all of one length.

    They start as the vectors with the smallest vec_ids.  A round moves each entry
    to the floored mean of the parts nearest to it; unused entries stay.  Tasks send
    sums and counts of each codebook, never vectors."""
    first = _matrix(pa.array([bytes(r.whole) for r in vectors.orderBy("vec_id", "whole").limit(entries).collect()]))
    books = np.array_split(first, parts, axis=1)
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            search = [SlicedEntries(b) for b in books]
            totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
            for batch in batches:
                for part, slices, total in zip(np.array_split(_matrix(batch.column("whole")), parts, axis=1), search, totals):
                    entry = slices.nearest(part)[0]
                    np.add.at(total, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(parts), pa.int32()), "data": pa.array([t.tobytes() for t in totals], pa.binary())})

        merged = merge_blocks(vectors.select("whole").mapInArrow(sums, "block int, data binary"),
                              lambda held, data: np.frombuffer(data, np.int64) + (0 if held is None else held), np.ndarray.tobytes).collect()
        moved = list(books)
        for block, data in merged:
            total = np.frombuffer(bytes(data), np.int64).reshape(len(books[block]), -1)
            moved[block] = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), books[block])
        books = moved
    return books


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1_024) -> tuple[DataFrame, list[np.ndarray]]:
    """(vec_id, label, code, error) of each vector, and the codebooks.

    ``vectors`` holds vec_id, embedding and label.  A component x counts as
    floor(scale * x).  ``code`` has one byte for each part: its nearest entry, of at
    most 256.  ``error`` is the squared distance to the entries named.  Rows are
    left out if their vector is null or empty or has a null, non-finite or absurdly
    large component (65,536 or more).  Repeated rows and rows without a vec_id are
    coded like others.  The codebooks are for vectors as long as most are; those of
    another length have a null code and error.
    """
    whole = stored(ready(vectors).select("vec_id", "embedding", "label").mapInArrow(
        _whole_numbers(scale), f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, whole binary"))
    lengths = whole.groupBy(F.octet_length("whole").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return whole.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), []
    usual = F.octet_length("whole") == lengths[0].length
    books = learn_codebooks(whole.where(usual).where("vec_id IS NOT NULL"), parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [SlicedEntries(b) for b in books]
        for batch in batches:
            found = [s.nearest(p) for s, p in zip(search, np.array_split(_matrix(batch.column("whole")), parts, axis=1))]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    coded = whole.where(usual).mapInArrow(encode, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code binary, error long")
    others = whole.where(~usual).select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    return stored(coded.unionByName(others)), books
