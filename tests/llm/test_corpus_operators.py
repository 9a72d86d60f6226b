"""The corpus operators against brute-force versions and exact round trips.

All texts, pages and vectors here are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import arrow_text, decontamination, language_model, minhash_dedup, packing, page_text, passage_dedup, token_counts, token_files, toxicity, vector_dedup
from civicflow.llm.tokens import encoder, tokenizer_path

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words long, score string"  # the last two clash with columns the operators add
VOCABULARY = "word_bpe_49k.json"


def made_up_rows():
    """Random sentences with exact and near copies, shared passages, repeated rows, nulls, odd characters and one long text."""
    rng = random.Random(5)
    words = ["the", "Tree", "élan,", "straße.", "river", "it's", "12", "stone", "über", "cloud"] + [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(60)
    rows = [(i, text(rng.randint(1, 120))) for i in range(60)]
    rows += [(100 + i, f"{text(20)}\n{passage} {text(9)}") for i in range(6)]
    base = text(150).split(" ")
    for i in range(25):  # near copies
        copy = list(base)
        copy[rng.randrange(150)] = f"new{i}"
        rows.append((200 + i, " ".join(copy)))
    rows += [(300 + i, rows[3][1]) for i in range(12)] + [rows[5], rows[5]]
    rows += [(400, None), (401, ""), (402, " \n\t "), (None, text(40)), (None, None), (403, "a\x00b\x1c ́c  <|endoftext|> İ. x y"), (404, text(9000)), (405, "one two")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text, lower=False):
    data = (text or "").encode()
    return WORD.findall(data.lower() if lower else data)


def components_of(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def library_ids(text):
    tokenizer = encoder(tokenizer_path(VOCABULARY)).tokenizer
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_batches_encode_as_the_library_does(rows, name):
    own = encoder(tokenizer_path(name))
    texts = pa.array([t for _, t in rows]).slice(3)  # a slice: its buffers don't start at 0
    ids, cuts = own.encode(texts)
    for k, text in enumerate(texts.to_pylist()):
        want = own.tokenizer.encode(text or "") if name.endswith(".model") else own.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[cuts[k]:cuts[k + 1]].tolist() == want
    assert own.lengths(texts).tolist() == np.diff(cuts).tolist()


def test_words_and_windows_of_bytes(rows, monkeypatch):
    texts = pa.array([t for _, t in rows])
    rule = arrow_text.WordRule(arrow_text.WHITE_SPACE, lower=True)
    whole = arrow_text.Words(texts, rule)
    assert whole.counts.tolist() == [len(words_of(t)) for _, t in rows]
    named = {}
    for word, name in zip((w for _, t in rows for w in words_of(t, True)), whole.hashes.tolist()):
        assert named.setdefault(word, name) == name
    assert len(set(named.values())) == len(named)
    monkeypatch.setattr(arrow_text, "_SEGMENT", 64)
    assert (arrow_text.Words(texts, rule).hashes == whole.hashes).all()


def test_token_counts(docs, rows, none):
    out = token_counts.count_tokens(docs, tokenizer_path(VOCABULARY), 50)
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in out.collect()) == sorted(
        (len((t or "").encode()), n := len(library_ids(t)), n > 50) for _, t in rows)
    assert token_counts.count_tokens(none, tokenizer_path(VOCABULARY), 50).count() == 0


def test_token_files_give_back_every_document(spark, docs, rows, none, scratch_dir):
    for folder in (f"{scratch_dir}/plain", f"file:{scratch_dir}/with-scheme"):
        token_files.write_token_files(docs, folder, tokenizer_path(VOCABULARY), end_id=2)
        out = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in out] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
        assert [r.start for r in out] == np.cumsum([0, *(r.n_tokens for r in out)])[:-1].tolist()
        assert Counter((r.doc_id, bytes(r.ids)) for r in out) == Counter((i, np.array([*library_ids(t), 2], "<u4").tobytes()) for i, t in rows)
    token_files.write_token_files(none, f"{scratch_dir}/none", tokenizer_path(VOCABULARY), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(0, 90_000, 7)), [0, 1 << 40, (1 << 40) + 1, 1 << 50]])
def test_elias_fano(values):
    packed, rest = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values, np.uint64)).to_bytes() + b"more")
    assert rest == b"more" and packed.values().tolist() == values
    assert [packed.select(i) for i in range(0, len(values), 101)] == values[::101]


def test_packing_places_every_id_once(docs, rows, none):
    out = packing.pack_documents(docs, tokenizer_path(VOCABULARY), end_id=1, size=256, shard=16).collect()
    windows, texts = {}, {}
    for r in out:
        assert len(r.ids) == 4 * r.length > 0
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    for pieces in windows.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces])
        assert [o for o, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    want = Counter()
    for i, t in rows:
        ids = np.array([*library_ids(t), 1], "<u4").tobytes()
        want[i, len(ids) // 4] += len(ids)
        if sum(j == i for j, _ in rows) == 1:
            assert b"".join(p for _, p in sorted(texts[i, len(ids) // 4])) == ids
    assert {k: sum(len(p) for _, p in v) for k, v in texts.items()} == dict(want)
    assert packing.pack_documents(none, tokenizer_path(VOCABULARY), end_id=1).count() == 0


def test_near_duplicates_match_brute_force(docs, rows, none):
    sets = {}
    for i, t in rows:
        w = words_of(t, True)
        if i is not None:
            sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components_of(sets, linked)
    for r in minhash_dedup.near_duplicates(docs, size=4).collect():
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert minhash_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_among_many_pages_of_one_template(spark):
    """All texts are just under four fifths alike, so they share buckets; only the two of each pair are linked."""
    rng = random.Random(8)
    template, rows = [f"t{i}" for i in range(440)], []
    for pair in range(40):
        own = [f"p{pair}x{i}" for i in range(14)]
        for i in (2 * pair, 2 * pair + 1):
            rows.append((i, " ".join(template + own + [f"d{i}x{k}" for k in range(46)])))
    rng.shuffle(rows)
    got = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_repeated_passages_match_brute_force(docs, rows, none):
    rank = lambda i: -math.inf if i is None else i
    holder = {}
    for i, t in rows:
        w = words_of(t)
        for k in range(len(w) - 12):
            holder[tuple(w[k:k + 13])] = min(rank(i), holder.get(tuple(w[k:k + 13]), math.inf))
    want = []
    for i, t in rows:
        w = words_of(t)
        gone = {k + j for k in range(len(w) - 12) if holder[tuple(w[k:k + 13])] < rank(i) for j in range(13)}
        want.append((str(i), len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone), t if not gone else None))
    got = [(str(r.doc_id), r.n_words, r.n_removed, b" ".join(words_of(r.text)), r.text if not r.n_removed else None) for r in passage_dedup.remove_repeated_passages(docs, width_bits=16).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(g[2] for g in got)
    assert passage_dedup.remove_repeated_passages(none, width_bits=16).count() == 0


def test_benchmark_text_is_found_and_cut(spark, docs, rows, none):
    items = [(1, " ".join(rows[60][1].split()[20:50])), (2, "One -- TWO!"), (3, None), (4, "?!"), (None, "the tree"), (5, "never seen anywhere at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for most in (100, 2):
        for r in decontamination.find_benchmark_text(docs, benchmark, max_items=most).collect():
            w, hit, found = split(r.text), set(), set()
            for item, text in items:
                own = split(text) if item else []
                size = min(13, len(own))
                windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
                for k in range(len(w) - size + 1 if windows else 0):
                    if tuple(w[k:k + size]) in windows:
                        hit.update(range(k, k + size))
                        found.add(item)
            assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
    cut = decontamination.remove_spans(decontamination.find_benchmark_text(docs.where("doc_id = 405"), benchmark)).first()
    assert cut.text == ""
    assert decontamination.find_benchmark_text(none, benchmark).count() == 0
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("margin", [None, 0.3])
def test_vectors_match_brute_force(spark, margin):
    rng = np.random.default_rng(1)
    heads = rng.normal(size=(8, 6))
    vectors = [(i, (heads[i % 8] + rng.normal(size=6) * 0.12).tolist()) for i in range(160)]
    vectors += [(200 + i, vectors[0][1]) for i in range(9)]
    odd = [(300, None), (301, [0.0] * 6), (302, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (303, [float("nan")] * 6), (304, []), (None, vectors[0][1]), (305, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for _, v in vectors])
    near = unit @ unit.T >= 0.95
    ids = [i for i, _ in vectors]
    want = components_of(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b])
    for r in vector_dedup.near_duplicate_vectors(frame, margin=margin, per_cell=20, block=16).collect():
        if r.vec_id in want:
            assert (r.n_links, r.component_id) == (near[ids.index(r.vec_id)].sum() - 1, want[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_few_visits_find_nearly_all_links(spark):
    rng = np.random.default_rng(6)
    heads = rng.normal(size=(12, 64))
    base = heads[np.arange(2_000) % 12] + rng.normal(size=(2_000, 64)) * 1.2
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.951, 1, (2_000, 1))
    units = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside])
    links = (units @ units.T >= 0.95).sum(1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(frame, per_cell=80).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.99 * links.sum()


def test_language_model_counts_every_word(docs, rows, none):
    train = F.col("doc_id") % 3 != 0
    counts = Counter()
    for i, t in rows:
        if i is not None and i % 3:
            counts.update([*words_of(t, True), None])
    total = sum(counts.values())
    got = language_model.score_texts(docs, train, states=3, own_symbols=20, known_words=60).collect()
    want = Counter()
    for i, t in rows:
        w = [*words_of(t, True), None]
        want[i, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    assert language_model.score_texts(none, train).count() == 0


@pytest.mark.parametrize("texts", [1, 3])
def test_first_guess_from_long_texts_has_different_states(spark, texts):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(0, 20, 3000).astype(np.int32).tobytes()) for i in range(texts)]
    model = language_model._warm_start(spark.createDataFrame(rows, "row long, symbols binary"), 20, 5, rounds=2)
    assert len(np.unique(model.emit, axis=1).T) == 5


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(2)
    model = language_model.Model.of_counts(rng.random(2), rng.random((2, 2)), rng.random((4, 2)))
    text = np.array([0, 3, 1, 2])
    chance = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]]
        for t, k in enumerate(path):
            p *= model.emit[text[t], k] * (model.move[path[t - 1], k] if t else 1)
        chance += p
    assert model.log10_likelihood([text[:1], text])[1] == pytest.approx(math.log10(chance), abs=1e-5)
    start, move, emit = model.expect([text])
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((1, 3, 4), abs=1e-4)


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    # invented insults stand for toxic words
    texts = [(i, " ".join(rng.choices(plain, k=60) + (rng.choices(["grumblor", "snarkling", "snarkled"], k=3) if i % 4 == 0 else []))) for i in range(800)]
    frame = spark.createDataFrame(texts + [(900, None), (901, ""), (None, "word1")], "doc_id long, text string")
    labelled = frame.where("doc_id < 600").withColumn("label", (F.col("doc_id") % 4 == 0).cast("int"))
    for r in toxicity.score_toxicity(frame, labelled).collect():
        assert (r.toxicity >= 0.5) == (r.doc_id is not None and r.doc_id < 800 and r.doc_id % 4 == 0)
    assert toxicity.score_toxicity(frame, labelled.limit(0)).agg(F.max("toxicity")).first()[0] == 0
    assert toxicity.score_toxicity(none, labelled).count() == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    index = toxicity.ExampleIndex(np.arange(1, 30, dtype=np.uint64) << np.uint64(40), np.full(29, 5), 100)
    examples = []
    for i in range(700):
        terms = sorted(rng.choice(29, rng.integers(1, 6), replace=False).tolist()) + [29]
        weights = rng.random(len(terms))
        examples.append((i, i % 2, terms, (weights / np.linalg.norm(weights)).tolist()))
    index.load(examples)
    dense = np.zeros((700, 30))
    for i, _, terms, weights in examples:
        dense[i, terms] = weights
    for i in range(0, 700, 50):
        _, cosines = index.nearest(tuple(examples[i][2]), tuple(examples[i][3]), 10)
        assert np.allclose(np.sort(cosines)[::-1][:10], np.sort(dense @ dense[i])[::-1][:10])


def test_page_text(spark):
    page = lambda body: f"<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a>menu</a></nav>{body}<footer>&copy; us</footer></body></html>"
    pages = [(1, "http://a.example/1", page("<div class='ad'>buy</div><article><h1>Title</h1><p><b>One &amp; two<br><p>three\n four</p><section class='comments'><p>me too</p></section></article>")),
             (2, "http://a.example/2", None), (3, None, ""), (None, "x", "<p>unclosed <b>text")]
    # a host without article elements: its notice stands on every page
    pages += [(10 + i, f"http://b.example/{i}", page(f"<div><p>Same notice</p></div><div><div>Story {i} begins {'so ' * 20}{i}</div></div>")) for i in range(8)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title\nOne & two\nthree four" and got[2] == got[3] == "" and got[None] == "unclosed text"
    assert all(got[10 + i] == f"Story {i} begins {'so ' * 20}{i}" for i in range(8))


def test_pages_without_article_keep_all_varying_text(spark):
    """Most text is in a list; heading and paragraphs lie outside it.  Every third page has another layout."""
    first = lambda i: f"<body><div><h1>Head {i}</h1><p>Our motto</p><div><p>Start {i}</p></div><ul><li>{f'item {i} ' * 30}</li></ul></div></body>"
    second = lambda i: f"<body><table><tr><th>Old pages</th><td>Cell {i}</td></tr></table><pre>Code {i}</pre></body>"
    pages = [(i, f"http://c.example/{i}", second(i) if i % 3 == 0 else first(i)) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), learn_from=64).collect()}
    for i in range(12):
        assert got[i] == (f"Cell {i}\nCode {i}" if i % 3 == 0 else f"Head {i}\nStart {i}\n{('item %d ' % i * 30).strip()}")


def test_text_after_the_last_tag_is_kept():
    assert [b.text for b in page_text.page_blocks("<p>if a < b then c <3 d")] == ["if a < b then c <3 d"]
    assert [b.text for b in page_text.page_blocks("<p>one < two <a href='x")] == ["one < two"]


@pytest.mark.parametrize("page, text", [
    ('<article><p class="a"">First part.</p><p>Second.</p></article>', "First part.\nSecond."),
    ("<article><p title=John's>One.</p><p>Two.</p><p>It's three.</p></article>", "One.\nTwo.\nIt's three."),
    ('<article><p class="share-price">12 up</p><p class="menu-recipe">Boil.</p><p class="share-buttons">Tell all</p><p data-hidden=1>Seen</p></article>', "12 up\nBoil.\nSeen"),
    ("<div><p>The story is long.</p><p>It goes on.</p></div><article><p>Read too</p></article>", "The story is long.\nIt goes on."),
    ("<div>by us</div><main><h1>Head</h1><article>Story</article></main>", "Head\nStory"),
    ("<!--><p>a<!-- x --!>b</ c>d<p title=\"1>2\">e<p a='never closed>f", "abd\ne\nf"),
    ("<div class='siteFooter'>us</div><div class='comment-list'>me too</div><p hidden>no</p><p class=ad-300x250>buy</p><style-guide>kept</style-guide>", "kept"),
])
def test_pages_are_read_as_browsers_do(page, text):
    assert page_text.main_text(page, frozenset()) == text


def test_template_lines_inside_articles_go(spark):
    """Columns named as working columns stay; copies of one story do not make it a template."""
    story = lambda i: f"<article><h1>Head {i}</h1><p>Story {i} {'so ' * 30}</p><p>More {i}</p><p>Write to our desk.</p></article>"
    pages = [(i, f"http://d.example/{i}", story(i), "h", "c") for i in range(40)]
    pages += [(100 + i, f"http://e.example/{i}", f"<script>{i}</script>{story(7)}", "h", "c") for i in range(40)]
    got = {r.page_id: (r.text, r.host, r.constant) for r in page_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, host string, constant string")).collect()}
    whole = lambda i: f"Head {i}\nStory {i} {('so ' * 30).strip()}\nMore {i}"
    assert got == {i: (whole(i), "h", "c") for i in range(40)} | {100 + i: (f"{whole(7)}\nWrite to our desk.", "h", "c") for i in range(40)}


def test_a_passage_of_many_documents_is_found_among_rare_ones(spark):
    """More than one in ten of all repeated windows is broadcast here, the rest is shuffled."""
    rows = [(r, h, 0, r, 1, 7) for h, ranks in {1: range(20), 2: (3, 4), 3: (5, 5), 4: (6,), 5: (9, 8)}.items() for r in ranks]
    found = spark.createDataFrame(rows, "_rank long, hash long, check int, first_word long, _text_key long, _text_check int")
    got = sorted((r.hash, r._rank) for r in passage_dedup._later_windows(found, share=10).collect())
    assert got == [(1, r) for r in range(1, 20)] + [(2, 4), (5, 9)]


def test_merging_holds_one_block_at_a_time(spark):
    begun = []

    def merge(held, data):
        if held is None:
            begun.append(held)
        return (0 if held is None else held) + len(data)

    def finish(held):
        open_blocks = len(begun)
        begun.pop()
        return f"{held} {open_blocks}".encode()

    parts = spark.createDataFrame([(i % 20, bytes(i % 3 + 1)) for i in range(300)], "block int, data binary").repartition(5)
    got = {r.block: bytes(r.data).decode() for r in arrow_text.merge_blocks(parts, merge, finish).collect()}
    assert got == {b: f"{sum(i % 3 + 1 for i in range(b, 300, 20))} 1" for b in range(20)}
