"""Vector codes, the digest index and phrase mining against brute force.

All texts and vectors here are made up for the tests."""

import hashlib
import math
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicflow.llm import exact_dedup, phrases, queries, vector_codes
from civicflow.llm.groups import join_groups

VECTORS = "vec_id long, embedding array<float>, label int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ------------------------------------------------------------ vector codes

def coded_by_hand(rows, parts, entries, rounds, scale=1024):
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda book, v: min((far(v, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[nearest(book, cut(v)[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {i: [nearest(books[p], cut(v)[p]) for p in range(parts)] for i, v, _ in kept}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i * 3, [rng.choice([-1, 1]) * rng.random() for _ in range(8)], rng.choice([1, 2, None])) for i in range(150)]
    rows += [(1000 + i, rows[4][1], 1) for i in range(30)]  # equal vectors
    rows += [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 2), (2003, [float("inf")] + [0.0] * 7, 2), (2004, [0.0] * 8, 2), (2005, [], 1), (2006, [900.5] * 8, 1)]
    out, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), parts=4, entries=20, rounds=3)
    want, want_books = coded_by_hand([r for r in rows if r[1] != []], 4, 20, 3)
    assert {r.vec_id: (bytes(r.code), r.error) for r in out.collect()} == want
    assert [b.tolist() for b in books] == want_books


def test_vector_codes_of_odd_tables(spark):
    out, books = vector_codes.encode_vectors(spark.createDataFrame([], VECTORS))
    assert out.collect() == [] and books == []
    rows = [(1, [1.0] * 4, 5), (2, [2.0] * 4, 5), (3, [2.0] * 6, 5), (None, [1.0] * 4, 6), (2, [2.0] * 4, 5)]
    out, _ = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted((r.vec_id or 0, r.error) for r in out.collect() if r.code) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert [r.vec_id for r in out.collect() if r.code is None] == [3]  # of another length


def test_sliced_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(1)
    entries = np.repeat(rng.integers(-50, 50, (70, 3)), 2, axis=0)  # every entry twice
    far = rng.integers(-100_000, 100_000, (40, 3))
    vectors = np.concatenate([rng.integers(-60, 60, (3_000, 3)), far, entries])
    entry, distance = vector_codes.SlicedEntries(entries).nearest(vectors)
    apart = ((vectors[:, None] - entries) ** 2).sum(2)
    assert (entry == apart.argmin(1)).all() and (distance == apart.min(1)).all()


# ------------------------------------------------------------ digest index

def test_the_index_keeps_what_it_knows(spark, scratch_dir):
    docs = lambda rows: spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, digest int")
    first = [(1, "One Text"), (5, "one text"), (3, "ONE TEXT"), (2, None), (4, ""), (6, "É"), (7, "é"), (7, "é"), (None, "no id"), (None, "one text")]
    index = exact_dedup.DigestIndex(spark, scratch_dir + "/index", buckets=3)
    told = index.add(docs(first)).collect()
    assert len(told) == len(first)
    keeps = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in told)
    assert keeps == Counter([(1, 5, 4, False), (5, 5, 4, True), (3, 5, 4, False), (None, 5, 4, False), (2, 4, 2, False), (4, 4, 2, True),
                             (6, 6, 1, True), (7, 7, 2, True), (7, 7, 2, False), (None, None, 1, True)])
    assert {bytes(r.digest) for r in told if r.doc_id == 3} == {hashlib.sha256(b"one text").digest()}

    reopened = exact_dedup.DigestIndex(spark, scratch_dir + "/index", buckets=50)
    assert reopened.buckets == 3
    again = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in reopened.add(docs(first)).collect())
    assert again == keeps
    later = reopened.add(docs([(90, "one text"), (91, "new"), (92, "new")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later) == [(90, 5, False), (91, 92, False), (92, 92, True)]
    assert reopened.read().count() == 6
    assert reopened.add(docs([])).collect() == []


def test_new_digests_meet_the_index_where_it_lies(spark, scratch_dir):
    index = exact_dedup.DigestIndex(spark, scratch_dir + "/index", buckets=4)
    index.add(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    plan = index.read().hint("merge").join(index.read().hint("merge").withColumnRenamed("keep_id", "other"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_large_and_small_groups_meet_their_rows(spark):
    rows = spark.createDataFrame([(k, i) for k, n in (("a", 50), ("b", 1), (None, 9), ("c", 2)) for i in range(n)], "k string, i int")
    groups = rows.groupBy("k").count().withColumnRenamed("count", "n")
    out = join_groups(rows, groups, "k", "n", share=4).collect()
    assert Counter((r.k, r.n) for r in out) == {("a", 50): 50, ("b", 1): 1, (None, 9): 9, ("c", 2): 2}


# ------------------------------------------------------------ phrases

def phrases_by_hand(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        ranked = []
        for p, a in often.items():
            if p not in held:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(3, 2000), (5, 7), (200, 2000)])
def test_phrases_equal_brute_force(spark, least, top):
    rng = random.Random(8)
    words = ["Straße", "été", "New", "York", "new", "river", "it's", "a\x00b", "\xa0"] + [f"w{i}" for i in range(20)]
    line = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " ? "]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), line(rng.randint(1, 60))) for _ in range(80)]
    rows += [("en", "New York City"), ("en", "say say say say " * 5), ("fr", "rare words only"), ("en", None), ("de", ""), ("de", " .,\n")] + [("en", "new york is big")] * 30
    rows += [("en", line(9_000))]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(5)
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs, least=least, top=top).collect()) == phrases_by_hand(rows, least, top)


def test_full_slots_change_nothing(spark):
    rng = random.Random(4)
    rows = [("en", " ".join(f"w{int(rng.random() ** 2 * 60)}" for _ in range(50))) for _ in range(60)]
    texts = spark.createDataFrame(rows, "lang string, text string")
    wide, tiny = (sorted(map(tuple, phrases.count_phrases(texts, 3, 4, most_bits=b)[0].collect())) for b in (20, 7))
    assert wide == tiny and len(wide) > 100


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


# ------------------------------------------------------------ the jobs

def test_jobs_return_their_digests(spark, scratch_dir):
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    texts = [(1, "A b"), (2, "a B"), (3, None), (4, "a b c")]
    spark.createDataFrame([(i, t, "en") for i, t in texts], "doc_id long, text string, lang string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, [float(i)] * 4, None if i % 2 else 7) for i in range(6)], VECTORS).write.parquet(f"{base}/embeddings.parquet")
    kept = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_duplicate_texts(spark, base).collect()}
    assert kept[1] == (2, 2, False, hashlib.sha256(b"a b").hexdigest()) and kept[2][2] and kept[3] == (3, 1, True, hashlib.sha256(b"").hexdigest())
    codes = queries.compressed_vectors(spark, base).collect()
    assert {r.vec_id: r.code for r in codes} == {i: f"{i:02x}" * 4 for i in range(6)}
    assert {(r.error, r.label_error) for r in codes} == {(0, 0)}
    numbers = ",".join(str(1024 * i) for _ in range(4) for i in range(6))
    assert {r.codebooks_sha256 for r in codes} == {hashlib.sha256(numbers.encode()).hexdigest()}
    assert queries.telling_phrases(spark, base).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
