"""Toxicity scores from the nearest labelled examples.

Words and word stems that the labels tell apart become TF-IDF features; all
other text shares one constant feature.  The examples lie in an inverted index
cut into blocks, with the largest weight of each feature in each block: a
search reads the most promising blocks first and leaves out those that cannot
hold a nearer example, so its result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import NOT_ALPHANUMERIC, HashIndex, WordRule, Words, add_columns, by_bytes, ready, stored

RULE = WordRule(NOT_ALPHANUMERIC, lower=True)
STEMS = (4, 5, 6, 7, 8)  # bytes
BLOCK = 64
FIRST_BLOCKS = 4  # read before the bounds are put to use


def _term_rows(texts: pa.Array, index: HashIndex | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, times) for each text's different words and stems: their hashes, or their numbers in ``index``."""
    words = Words(texts, RULE, STEMS)
    row = np.repeat(np.arange(len(texts)), words.counts)
    length = words.ends - words.begins
    rows, terms = [], []
    for size, hashes in [(0, words.hashes), *zip(STEMS, words.stems)]:
        own = np.flatnonzero(length > size)
        term = hashes[own]
        if index is not None:
            term = index.find(term)
            own, term = own[term >= 0], term[term >= 0].astype(np.uint64)
        rows.append(row[own])
        terms.append(term)
    row, term = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(term, prepend=term[:1] + np.uint64(1)) != 0))
    return row[first], term[first], np.diff(np.append(first, len(row)))


def choose_features(examples: DataFrame, max_features: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(hashes, examples with each, number of examples): the terms that the labels tell apart.

    A term counts when most examples that have it are labelled 1 and its
    chi-square is too large to be chance among as many terms as there are; the
    strongest ``max_features`` stay."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                toxic = part.column("label").to_numpy(zero_copy_only=False).astype(bool)
                row, term, _ = _term_rows(part.column("text"))
                names, place = np.unique(term, return_inverse=True)
                hit = np.bincount(place, toxic[row], len(names)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"term": names.view(np.int64), "n": np.bincount(place, minlength=len(names)), "toxic": hit})

    sizes = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    total, toxic = int(sizes[0]), int(sizes[1] or 0)
    if not 0 < toxic < total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), total
    terms = examples.mapInArrow(count, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n > 2")
    share = toxic / total
    chance = F.pow(F.col("toxic") - F.col("n") * share, F.lit(2)) / (F.col("n") * (share * (1 - share)) * (1 - F.col("n") / (total + 1)))
    best = terms.withColumn("chi", chance).where("chi > 30 AND 2 * toxic > n").orderBy(F.desc("chi"), "term").limit(max_features).select("term", "n").collect()
    return np.array([r.term for r in best], np.int64).view(np.uint64), np.array([r.n for r in best], np.int64), total


class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples; equal ones count together."""

    def __init__(self, hashes: np.ndarray, found_in: np.ndarray, total: int):
        self.terms = HashIndex(hashes)
        self.idf = np.append(np.log((1 + total) / (1 + found_in)) + 1, 1.0)  # the last: what every text has

    def vectors(self, texts: pa.Array) -> list[tuple[tuple[int, ...], tuple[float, ...]]]:
        """(features, weights) of each text."""
        row, term, times = _term_rows(texts, self.terms)
        weight = (1 + np.log(times)) * self.idf[term.astype(np.int64)]
        cuts = np.searchsorted(row, np.arange(len(texts) + 1))
        out = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = np.append(weight[low:high], self.idf[-1])
            out.append(((*term[low:high].tolist(), len(self.idf) - 1), tuple((own / np.sqrt(own @ own)).tolist())))
        return out

    def load(self, examples: list[tuple[int, int, list[int], list[float]]]) -> None:
        """Build the blocks from (doc_id, label, features, weights)."""
        groups: dict[tuple, list] = {}
        for doc_id, label, terms, weights in sorted(examples, key=lambda e: (e[2], e[3], e[0])):
            group = groups.setdefault((tuple(terms), tuple(weights)), [0, 0, doc_id])
            group[0] += 1
            group[1] += label
        self.size, self.toxic, self.example = (np.array([g[k] for g in groups.values()]) for k in range(3))
        self.prior = float(self.toxic.sum() / max(1, self.size.sum()))
        doc = np.repeat(np.arange(len(groups)), [len(t) for t, _ in groups])
        term = np.array([t for own, _ in groups for t in own], np.int64)
        weight = np.array([w for _, own in groups for w in own])
        order = np.lexsort((doc, term))
        self.doc, self.weight, term = doc[order], weight[order], term[order]
        self.blocks = -(-len(groups) // BLOCK)
        self.first = np.searchsorted(term * self.blocks + self.doc // BLOCK, np.arange(len(self.idf) * self.blocks + 1))
        self.most = np.zeros((len(self.idf), self.blocks))
        np.maximum.at(self.most, (term, self.doc // BLOCK), self.weight)

    def nearest(self, terms: tuple[int, ...], weights: tuple[float, ...], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(vectors, cosines) of the ``k`` nearest examples and all as near as the last of them."""
        terms, weights = np.array(terms), np.array(weights)
        bound = weights @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        found, cosines = self._read(terms, weights, order[:FIRST_BLOCKS])
        best = np.argsort(-cosines, kind="stable")
        enough = np.searchsorted(np.cumsum(self.size[found[best]]), k)
        least = cosines[best[enough]] if enough < len(best) else -1.0
        rest = order[FIRST_BLOCKS:]
        more, more_cosines = self._read(terms, weights, rest[bound[rest] >= least - 1e-9])
        found, cosines = np.append(found, more), np.append(cosines, more_cosines)
        best = np.argsort(-cosines, kind="stable")
        enough = min(int(np.searchsorted(np.cumsum(self.size[found[best]]), k)), len(best) - 1)
        near = cosines >= cosines[best[enough]] - 1e-9
        return found[near], cosines[near]

    def _read(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All vectors of some blocks and their cosines with a query."""
        place = (terms[:, None] * self.blocks + blocks).ravel()
        low, n = self.first[place], self.first[place + 1] - self.first[place]
        take = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        score = np.bincount(self.doc[take], self.weight[take] * np.repeat(np.repeat(weights, len(blocks)), n), len(self.size))
        docs = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        docs = docs[docs < len(self.size)]
        return docs, score[docs]

    def score(self, terms: tuple[int, ...], weights: tuple[float, ...], k: int) -> tuple[float, list[int]]:
        """(chance of label 1, doc_ids of up to three of the nearest examples)."""
        if not len(self.size):
            return 0.0, []
        found, cosines = self.nearest(terms, weights, k)
        votes = 1 / (1.02 - np.minimum(cosines, 1.0))
        chance = (votes @ self.toxic[found] + self.prior) / (votes @ self.size[found] + 1)
        return float(chance), self.example[found[np.argsort(-cosines, kind="stable")[:3]]].tolist()


def labelled_texts(documents: DataFrame, labels: DataFrame, max_examples: int = 16_384) -> DataFrame:
    """doc_id, text and label of at most ``max_examples`` labelled documents.

    They are picked from ``labels`` (doc_id, label) by a hash of doc_id before any
    text is read, so only their texts leave the table."""
    picked = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return stored(ready(documents).select("doc_id", "text").join(F.broadcast(stored(picked)), "doc_id"))


def score_toxicity(documents: DataFrame, labelled: DataFrame, k: int = 15, max_examples: int = 16_384, max_features: int = 4_096) -> DataFrame:
    """Append ``toxicity`` (0 to 1, the chance of label 1) and ``evidence``
    (doc_ids of the nearest labelled examples) to every row.

    ``labelled`` holds doc_id, text and label (0 or 1); rows with a null among
    them are left out.  At most ``max_examples`` of them, picked by a hash of
    doc_id, are learnt from.  Only the text decides a score.  Null and empty
    texts get the score of texts without telling words.  Without examples all
    scores are 0.
    """
    spark = ready(documents).sparkSession
    usable = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL")
    picked = usable.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).distinct()
    examples = usable.join(F.broadcast(picked), ["doc_id", "label"]).select("doc_id", "text", "label").checkpoint()
    index = ExampleIndex(*choose_features(examples, max_features))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                terms, weights = zip(*index.vectors(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label").cast(pa.int32()), pa.array(terms, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float64()))], names=["doc_id", "label", "terms", "weights"])

    index.load([tuple(r) for r in examples.mapInArrow(vectors, "doc_id long, label int, terms array<int>, weights array<double>").collect()])
    shared = spark.sparkContext.broadcast(index)

    def start():
        known, own = {}, shared.value

        def score(texts: pa.Array) -> list:
            if len(known) > 100_000:
                known.clear()
            out = []
            for vector in own.vectors(texts):
                if vector not in known:
                    known[vector] = own.score(*vector, k)
                out.append(known[vector])
            return [pa.array([s for s, _ in out], pa.float64()), pa.array([e for _, e in out], pa.list_(pa.int64()))]
        return score

    return add_columns(documents, "toxicity double, evidence array<long>", start)
