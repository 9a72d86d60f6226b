"""Near-duplicate vectors by exact comparison within k-means cells.

Spherical k-means on a sample gives the cells.  A vector lives in its nearest
cell and also visits those whose centre is hardly farther.  Within a cell, blocks
of vectors are multiplied with each other.  A pair found in either home counts for
both vectors, once.  Equal vectors count as one throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import ready, stored
from civicflow.llm.components import components


def _units(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector at length 1 in double precision; None for one without a direction."""
    out = []
    for value in column:
        v = None if value.as_py() is None or value.values.null_count else value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if v is not None and len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            out.append(v / np.sqrt(v @ v))
        else:
            out.append(None)
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = _units(batch.column(1))
        keys = [None if u is None else hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array([None if u is None else u.tobytes() for u in units], pa.binary())], names=["vec_id", "key", "unit"])


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of length 1, from spread-out first guesses."""
    rng = np.random.default_rng(3)
    centres = units[rng.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _local_roots(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(root of each row, root of each column): parts connected by True cells, named by their least row."""
    rows = np.arange(close.shape[0])
    none = close.shape[0]
    while True:
        columns = np.min(np.where(close, rows[:, None], none), 0, initial=none)
        new = np.minimum(rows, np.min(np.where(close, columns[None], none), 1, initial=none))
        new = np.minimum(new, new[new])
        if (new == rows).all():
            return rows, columns
        rows = new


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, margin: float | None = 0.15, sample: int = 40_000, per_cell: int = 1_000, block: int = 2_048) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` holds vec_id and embedding.  Vectors of one length are linked
    when their cosine is ``least`` or more; ``component_id`` is the least vec_id
    reachable and ``kept`` marks the vector that has it.  Null and zero vectors
    and those with a null or non-finite part are linked with nothing.  A row
    without a vec_id is compared with nothing and is kept.  A vector visits the
    cells whose centres have a cosine with it at most ``margin`` below its own
    centre's.  With None it visits every cell in which a close enough vector could
    live: no pair is missed, at many more visits.  ``sample`` bounds the vectors
    that k-means learns from and, at eight for each, the cells; all are compared.
    """
    spark = ready(vectors).sparkSession
    rows = stored(vectors.select("vec_id", "embedding").mapInArrow(_read, "vec_id long, key binary, unit binary"))
    rows_with_id = rows.where("vec_id IS NOT NULL AND key IS NOT NULL")
    points = stored(rows_with_id.groupBy("key").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("unit").alias("unit")))

    widths = [r[0] for r in points.select(F.octet_length("unit")).distinct().collect()]
    count = points.count()
    centres = {}
    for width in widths:
        some = points.where(F.octet_length("unit") == width).orderBy("key").limit(sample).select("unit").collect()
        units = np.frombuffer(b"".join(bytes(r.unit) for r in some)).reshape(len(some), -1)
        centres[width] = spherical_kmeans(units, max(1, min(len(units) // 8, -(-count // per_cell))))
    shared = spark.sparkContext.broadcast(centres)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every cell in ``cells``, those it lives in or visits.

        A vector within ``reach`` of one that lives in cell c is at most
        reach * |own centre - centre c| nearer to its own centre than to c's."""
        for batch in batches:
            at, cell, homes, cells = [], [], [], []
            for i, value in enumerate(batch.column("unit")):
                unit, own = np.frombuffer(value.as_buffer()), shared.value[len(value.as_buffer())]
                near = own @ unit
                home = int(np.argmax(near))
                farther = reach * np.linalg.norm(own - own[home], axis=1) + 1e-9 if margin is None else margin
                visited = [len(unit) << 32 | int(c) for c in np.flatnonzero(near[home] - near <= farther)]
                at += [i] * len(visited)
                cell += visited
                homes += [len(unit) << 32 | home] * len(visited)
                cells += [visited] * len(visited)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at, pa.int64())) for c in ("key", "first", "copies", "unit")), pa.array(cell, pa.int64()), pa.array(homes, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
                                             names=["key", "first", "copies", "unit", "cell", "home", "cells"])

    placed = stored(points.mapInArrow(place, "key binary, first long, copies long, unit binary, cell long, home long, cells array<long>"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.where("cell = home").select("*", all_parts.alias("other")).select("cell", F.col("part").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "first", "copies", "unit", "home", "cells")
    right = placed.select("*", all_parts.alias("other")).select("cell", F.col("other").alias("i"), F.col("part").alias("j"), F.lit(False).alias("asks"), "first", "copies", "unit", "home", F.lit(None).cast("array<long>").alias("cells"))

    def compare(table: pa.Table) -> pa.Table:
        """Links of the block's residents with the other block, and one edge from each linked vector to its part's root."""
        asks = table.column("asks").to_numpy()
        units = np.frombuffer(b"".join(v.as_py() for v in table.column("unit"))).reshape(table.num_rows, -1)
        mine, theirs = np.flatnonzero(asks), np.flatnonzero(~asks)
        close = units[mine] @ units[theirs].T >= least
        first, copies, home = (table.column(c).to_numpy() for c in ("first", "copies", "home"))
        links = np.concatenate([close @ copies[theirs], np.zeros(len(theirs), np.int64)])
        cells = table.column("cells").take(pa.array(mine)).combine_chunks()
        resident, visited = pc.list_parent_indices(cells).to_numpy(), cells.flatten().to_numpy()
        for other in np.unique(home[theirs]):  # a visitor's own home counts the residents that visit it
            comes = np.zeros(len(mine), bool)
            comes[resident[visited == other]] = True
            visitors = np.flatnonzero(home[theirs] == other)
            links[len(mine) + visitors] = copies[mine[~comes]] @ close[np.ix_(~comes, visitors)]
        rows, columns = _local_roots(close) if len(mine) else (mine, np.full(len(theirs), 0))
        ids = np.concatenate([first[mine], first[theirs]])
        linked = columns < len(mine)
        roots = np.concatenate([first[mine[rows]], np.where(linked, first[mine[np.where(linked, columns, 0)]], first[theirs])]) if len(mine) else ids
        keep = (links > 0) | (ids != roots)
        return pa.table({"a": ids[keep], "b": roots[keep], "links": links[keep].astype(np.int64)})

    found = stored(left.unionByName(right).groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    roots = components(found.select("a", "b")).withColumnRenamed("node", "first")
    named = points.select("key", "first").join(links, "first", "left").join(roots, "first", "left").select(
        "key", (F.coalesce("links", F.lit(1)) - 1).alias("n_links"), F.coalesce("root", "first").alias("root"))
    linked = rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("key")).alias("key")).join(named, "key", "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
                         F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
