"""Finding and removing benchmark text in training documents.

The benchmark's word windows are a small hash set that every task holds; the
documents are scanned where they lie and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import NOT_ALPHANUMERIC, HashIndex, WordRule, Words, add_columns, ready

RULE = WordRule(NOT_ALPHANUMERIC, lower=True)
_RUN = pa.struct([(name, pa.int64()) for name in ("first_word", "next_word", "start", "end")])
_FOUND = "n_words long, item_ids array<long>, runs array<struct<first_word:long,next_word:long,start:long,end:long>>"


def _words_of(words: Words, begin: int, size: int) -> tuple[bytes, ...]:
    """The words of a window as lower-case bytes."""
    return tuple(words.data[b:e].tobytes().lower() for b, e in zip(words.begins[begin:begin + size], words.ends[begin:begin + size]))


def benchmark_windows(items: list[tuple[int, str]], size: int) -> dict[int, dict[tuple[bytes, ...], set[int]]]:
    """By window length: the words of each window and the items that hold it.
    An item with fewer than ``size`` words is one window; one without words has none."""
    out: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    words = Words(pa.array([text for _, text in items], pa.string()), RULE)
    for (item, _), first, count in zip(items, words.rows, words.counts):
        own = min(size, int(count))
        for k in range(int(count) - own + 1 if own else 0):
            out[own][_words_of(words, int(first) + k, own)].add(item)
    return {n: dict(w) for n, w in out.items()}


class Scanner:
    """Finds the windows of ``benchmark_windows`` in arrays of texts."""

    def __init__(self, windows: dict[int, dict[tuple[bytes, ...], set[int]]]):
        self.sets = []
        for size, own in sorted(windows.items()):
            joined = pa.array([b" ".join(w) for w in own], pa.binary()).cast(pa.string())
            self.sets.append((size, HashIndex(Words(joined, RULE).windows(size)[0]), list(own), list(own.values())))

    def scan(self, texts: pa.Array) -> list:
        words = Words(texts, RULE)
        hit = np.zeros(len(words.hashes) + 1, np.int32)
        items: dict[int, set[int]] = defaultdict(set)
        for size, index, own, of in self.sets:
            hashes, row, begin = words.windows(size)
            number = index.find(hashes)
            for at in np.flatnonzero(number >= 0):
                first, k = int(begin[at]), int(number[at])
                if _words_of(words, first, size) == own[k]:  # a hash may agree by chance
                    hit[first] += 1
                    hit[first + size] -= 1
                    items[int(row[at])].update(of[k])
        covered = np.cumsum(hit[:-1]) > 0
        runs: list[list[dict]] = [[] for _ in range(len(texts))]
        for r in items:
            low, high, byte = int(words.rows[r]), int(words.rows[r + 1]), int(words.offsets[r])
            edges = np.flatnonzero(np.diff(covered[low:high].astype(np.int8), prepend=0, append=0))
            for a, b in edges.reshape(-1, 2).tolist():
                runs[r].append({"first_word": a, "next_word": b, "start": int(words.begins[low + a]) - byte, "end": int(words.ends[low + b - 1]) - byte})
        return [pa.array(words.counts, pa.int64()), pa.array([sorted(items.get(r, ())) for r in range(len(texts))], pa.list_(pa.int64())), pa.array(runs, pa.list_(_RUN))]


def _joined(runs: Column) -> Column:
    """Runs in text order, those that overlap or touch made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["first_word"].alias("first_word"), F.greatest(last["next_word"], run["next_word"]).alias("next_word"),
                         last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(run))
                .when(last["next_word"] >= run["first_word"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider)))
                .otherwise(F.concat(done, F.array(run))))
    return F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), add)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 13, max_items: int = 20_000) -> DataFrame:
    """Append what each document shares with the benchmark (item_id, text).

    ``n_words``; ``n_hit``, words inside any occurring window; ``item_ids``,
    the items found; ``runs``, the stretches hit, as word numbers and UTF-8
    bytes.  Null and empty texts have no words; items without words or id are
    never found; an empty benchmark leaves every document clean.  Tasks hold
    the windows of ``max_items`` items at a time: a larger benchmark is taken
    in parts, each of which scans the documents once more.
    """
    spark = ready(documents).sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    parts = max(1, -(-items.count() // max_items))
    found = documents
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        windows = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in own.toLocalIterator()], size))
        if part:
            found = found.withColumnsRenamed({"item_ids": "earlier_items", "runs": "earlier_runs"})
        found = add_columns(found, _FOUND, lambda windows=windows: Scanner(windows.value).scan)
        if part:
            found = (found.withColumns({"item_ids": F.array_sort(F.array_union("earlier_items", "item_ids")),
                                        "runs": _joined(F.concat("earlier_runs", "runs"))})
                     .drop("earlier_items", "earlier_runs"))
    return found.withColumn("n_hit", F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["next_word"] - r["first_word"]))


def is_contaminated(least_share: int = 20) -> Column:
    """Benchmark text makes up one word in ``least_share`` or more."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))


def remove_spans(found: DataFrame) -> DataFrame:
    """``text`` without the stretches that ``find_benchmark_text`` hit."""
    raw = F.encode("text", "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("runs.end"))
    begins = F.concat(F.col("runs.start"), F.array(F.octet_length("text").cast("long")))
    pieces = F.transform(F.arrays_zip(ends.alias("low"), begins.alias("high")), lambda p: F.decode(
        F.substring(raw, (p["low"] + 1).cast("int"), (p["high"] - p["low"]).cast("int")), "UTF-8"))
    return found.withColumn("text", F.when(F.size("runs") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
