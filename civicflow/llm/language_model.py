"""Text likelihood under a hidden Markov language model.

Frequent words are symbols of their own; other words are symbols by their
ending, and within an ending each word keeps its corpus frequency.  The hidden
states are trained by Baum-Welch: every task sends the expected counts of its
texts, which are added up over the whole training part.  The forward
recursion, scaled at each word, gives a text's exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import WHITE_SPACE, HashIndex, WordRule, Words, by_bytes, merge_blocks, ready

RULE = WordRule(WHITE_SPACE, lower=True)
ENDINGS, ENDING_BYTES = 1024, 3
STRETCH, TOGETHER = 256, 1024
SCORED_AT_ONCE = 4 << 20
_BLOCKS = 64


def _vocabulary(texts: DataFrame) -> DataFrame:
    """(word, ending, n): each different word of ``texts`` and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                words = Words(part.column("text"), RULE, (-ENDING_BYTES,))
                names, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": names.view(np.int64), "ending": (words.stems[0][first] % np.uint64(ENDINGS)).astype(np.int32), "n": n})

    return texts.mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _least_count(sizes: list[tuple[int, int]], most: int) -> int:
    """The least count that at most ``most`` words reach, from (count, words with it)."""
    total, least = 0, 1 << 62
    for n, words in sorted(sizes, reverse=True):
        total += words
        if total > most:
            break
        least = n
    return least


@dataclass
class Symbols:
    """What every task needs to turn words into symbols."""

    known: HashIndex
    counts: np.ndarray
    symbol: np.ndarray  # of each known word; -1 for those named by their ending
    own: int  # words that are symbols themselves
    ending_log: np.ndarray  # log10 of what a word's count is divided by within its ending
    end_log: float  # log10 of the end token's count plus one

    @property
    def size(self) -> int:
        return self.own + ENDINGS + 1

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Per text: its symbols, end included, and its sums over words.  Words
        outside ``known`` are listed, to be looked up in the whole vocabulary."""
        words = Words(texts, RULE, (-ENDING_BYTES,))
        number = self.known.find(words.hashes)
        found = number >= 0
        ending = (words.stems[0] % np.uint64(ENDINGS)).astype(np.int64)
        symbol = np.where(found, self.symbol[number], -1)
        single = symbol >= 0
        log_count = np.where(found, np.log10(self.counts[number] + 1.0), 0.0)
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.rows])
        symbols = np.insert(np.where(single, symbol, self.own + ending), words.rows[1:], self.size - 1).astype(np.int32)
        rows = words.rows + np.arange(len(words.rows))
        other = np.flatnonzero(~found)
        binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((rows * 4).astype(np.int32)), pa.py_buffer(symbols)])
        return {"symbols": binary, "n_tokens": pa.array(words.counts + 1), "n_known": pa.array(sums(found) + 1),
                "log_counts": pa.array(sums(log_count) + self.end_log),
                "in_ending": pa.array(sums(np.where(single, 0.0, log_count - self.ending_log[ending]))),
                "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(other, words.rows).astype(np.int32)), pa.array(words.hashes[other].view(np.int64)))}


@dataclass
class Model:
    """start[k], inner[k] (states inside a text), move[k, k] and emit[symbol, k]."""

    start: np.ndarray
    inner: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> "Model":
        """The likeliest model for expected counts, lightly smoothed."""
        states = len(start)
        overall = emit.sum(1, keepdims=True) + 0.5
        emit = emit + 50 * overall / overall.sum()
        inner = emit.sum(0)
        share = lambda x, axis: (x / x.sum(axis, keepdims=True)).astype(np.float32)
        return cls(share(start + 1 / states, 0), share(inner, 0), share(move + 1 / states, 1), share(emit, 0))

    @classmethod
    def seeded(cls, texts: list[np.ndarray], symbols: int, states: int) -> "Model":
        """A first guess: each state leans to the words of one text, or to words drawn at random if texts are few."""
        overall = np.bincount(np.concatenate(texts), minlength=symbols) + 0.1
        emit = np.repeat(overall[:, None] / overall.sum(), states, 1)
        chosen = sorted(texts, key=len, reverse=True)[::max(1, len(texts) // (2 * states))][:states]
        for k, text in enumerate(chosen):
            emit[:, k] += np.bincount(text, minlength=symbols) / len(text)
        emit[:, len(chosen):] *= np.random.default_rng(7).uniform(0.5, 1.5, (symbols, states - len(chosen)))
        return cls.of_counts(np.ones(states), np.eye(states) * 4 * states + 1, emit * 1e4)

    def expect(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected (start, move, emit) counts.  Long texts are read in stretches of STRETCH symbols."""
        states, symbols = len(self.start), len(self.emit)
        start, move, counts = np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states))
        emit = np.vstack([self.emit, np.ones((1, states), np.float32)])  # the last row fills up short stretches
        cut = sorted(((t[k:k + STRETCH], k == 0) for t in texts for k in range(0, len(t), STRETCH)), key=lambda s: len(s[0]))
        for low in range(0, len(cut), TOGETHER):
            own = cut[low:low + TOGETHER]
            steps = max(len(s) for s, _ in own)
            seen = np.full((steps, len(own)), symbols)
            for k, (s, _) in enumerate(own):
                seen[:len(s), k] = s
            first = np.array([f for _, f in own])
            out = emit[seen]
            forward, scale = np.empty_like(out), np.empty(seen.shape, np.float32)
            state = np.where(first[:, None], self.start, self.inner)
            for t in range(steps):
                state = (state @ self.move if t else state) * out[t]
                scale[t] = state.sum(1)
                state = state / scale[t][:, None]
                forward[t] = state
            back, posterior = np.ones_like(state), np.empty_like(forward)
            for t in range(steps - 1, -1, -1):
                posterior[t] = forward[t] * back
                out[t] *= back / scale[t][:, None]
                back = out[t] @ self.move.T
            out[seen == symbols] = 0
            start += posterior[0][first].sum(0)
            move += self.move * (forward[:-1].reshape(-1, states).T @ out[1:].reshape(-1, states))
            flat = seen.ravel()
            for k in range(states):
                counts[:, k] += np.bincount(flat, posterior[:, :, k].ravel(), symbols + 1)[:-1]
        return start, move, counts

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 likelihood of each whole text, all texts side by side."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        begin = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        total, state = np.zeros(len(texts)), None
        for t, n in enumerate(active):
            out = self.emit[flat[begin[:n] + t]]
            state = (state[:n] @ self.move if t else self.start) * out
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        result = np.empty(len(texts))
        result[order] = total
        return result


def _arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.int32) for v in column]


def _warm_start(encoded: DataFrame, symbols: int, states: int, texts: int = 2_000, rounds: int = 12) -> Model:
    """A model of a few texts, where the passes over all texts begin.  Of a long text it reads one stretch."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [t for batch in batches for t in _arrays(batch.column(0))]
        if sample:
            model = Model.seeded(sample, symbols, states)
            for _ in range(rounds):
                model = Model.of_counts(*model.expect(sample))
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(4), pa.int32()), "data": [x.tobytes() for x in (model.start, model.inner, model.move, model.emit)]})

    size = 4 * 4 * STRETCH  # bytes
    begin = F.pmod(F.xxhash64("row", F.lit(1)), F.ceil(F.length("symbols") / size)) * size + 1
    few = encoded.select("row", F.substring("symbols", begin.cast("int"), F.lit(size)).alias("symbols")).orderBy(F.xxhash64("row")).limit(texts).select("symbols")
    parts = {r.part: np.frombuffer(bytes(r.data), np.float32) for r in few.coalesce(1).mapInArrow(fit, "part int, data binary").collect()}
    if not parts:
        return Model.of_counts(np.ones(states), np.ones((states, states)), np.ones((symbols, states)))
    return Model(parts[0], parts[1], parts[2].reshape(states, states), parts[3].reshape(symbols, states))


def _baum_welch(encoded: DataFrame, model: Model) -> Model:
    """One Baum-Welch pass over all of ``encoded``."""
    spark, states, symbols = encoded.sparkSession, len(model.start), len(model.emit)
    shared = spark.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            start, move, emit = shared.value.expect(_arrays(batch.column(0)))
            counts = np.vstack([start, move, emit])
            total = counts if total is None else total + counts
        if total is not None:
            parts = np.array_split(total, _BLOCKS)
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(_BLOCKS), pa.int32()), "data": [p.tobytes() for p in parts]})

    merge = lambda held, data: np.frombuffer(data) + (0 if held is None else held)
    rows = merge_blocks(encoded.select("symbols").mapInArrow(expect, "block int, data binary"), merge, lambda a: a.tobytes()).collect()
    if not rows:
        return model
    total = np.concatenate([np.frombuffer(bytes(r.data)) for r in sorted(rows)]).reshape(-1, states)
    assert len(total) == 1 + states + symbols
    return Model.of_counts(total[0], total[1:1 + states], total[1 + states:])


def score_texts(documents: DataFrame, train: Column, states: int = 16, passes: int = 2,
                own_symbols: int = 1 << 15, known_words: int = 1 << 20) -> DataFrame:
    """One row per document (doc_id, text): how likely the model finds its text.

    ``train`` marks the rows to learn from.  Returns doc_id, trained_on,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 under
    add-one word frequencies) and score (log10 under the hidden Markov model).
    Every text ends with an end token, so a null or empty one has that alone.
    Tasks hold the ``known_words`` most frequent words; others are looked up by
    a join, so every word counts.  With nothing to learn from, all words are
    unknown.  Rows with a null or repeated doc_id are scored like others.
    """
    spark = ready(documents).sparkSession
    docs = documents.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("trained_on"))
    vocabulary = _vocabulary(docs.where("trained_on").select("text")).checkpoint()
    ends = docs.where("trained_on").count()
    sizes = [(r.n, r.words) for r in vocabulary.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()]
    types, tokens = sum(w for _, w in sizes) + (ends > 0), sum(n * w for n, w in sizes) + ends
    least_known, least_own = _least_count(sizes, known_words), _least_count(sizes, own_symbols)
    known = vocabulary.where(F.col("n") >= least_known).select("word", "n").toArrow()
    counts = known.column("n").to_numpy()
    own = counts >= least_own
    mass = np.ones(ENDINGS)
    for r in vocabulary.where(F.col("n") < least_own).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[r.ending] += r.n
    symbols = Symbols(HashIndex(known.column("word").to_numpy().view(np.uint64)), np.append(counts, 0), np.append(np.where(own, np.cumsum(own) - 1, -1), -1),
                      int(own.sum()), np.log10(mass), float(np.log10(ends + 1)))
    shared = spark.sparkContext.broadcast(symbols)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                columns = {"doc_id": part.column("doc_id"), "trained_on": part.column("trained_on")} | shared.value.encode(part.column("text"))
                yield pa.RecordBatch.from_pydict(columns)

    encoded = docs.mapInArrow(encode, "doc_id long, trained_on boolean, symbols binary, n_tokens long, n_known long, log_counts double, in_ending double, others array<long>")
    encoded = encoded.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    learn = encoded.where("trained_on")
    model = _warm_start(learn, symbols.size, states)
    for _ in range(passes):
        model = _baum_welch(learn, model)
    final = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return rows.drop_columns(["symbols"]).append_column("hidden", pa.array(final.value.log10_likelihood(_arrays(rows.column("symbols")))))

        for batch in batches:
            held.append(batch)
            size += batch.column("symbols").nbytes
            if size >= 4 * SCORED_AT_ONCE:
                yield flush()
                held, size = [], 0
        if sum(b.num_rows for b in held):
            yield flush()

    columns = ["row", "doc_id", "trained_on", "n_tokens", "n_known", "log_counts", "in_ending"]
    types_of = "row long, doc_id long, trained_on boolean, n_tokens long, n_known long, log_counts double, in_ending double, hidden double"
    scored = encoded.select(*columns, "symbols").mapInArrow(score, types_of)
    rare = vocabulary.where(F.col("n") < least_known).select("word", "n")
    others = (encoded.select("row", F.explode("others").alias("word")).join(rare, "word")
              .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "trained_on", "n_tokens",
        (F.col("n_known") - (0 if ends else 1) + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("hidden") + F.col("in_ending") + more).alias("score"))
