"""Main text of web pages by wrapper induction.

Pages of a host share a template.  The block trees of some pages of each host
are aligned by simple tree matching, each layout for itself: places whose text
stays the same belong to the template, places whose text varies are slots.  A
host's wrapper names its constant texts, which go from all its pages, inside
articles too.  Menus, footers, forms and the like are left out by what they are
marked as, and the part of the page with most of the remaining text is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicflow.llm.arrow_text import ready, stored

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
#: Elements that never hold main text.
LEFT_OUT = frozenset("aside audio button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title video".split())
#: Words that, in a class, id or role, mark page furniture or comments.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside them.  Any other word, as in share-price, names content.
BESIDE = frozenset("area article articles bar block bottom box button buttons center column container content entry form global group header icon icons inline inner item items left link links list main module outer page panel post posts primary right row secondary section site slot stories text title top unit wrap wrapper zone".split())

# An attribute as browsers read it: a quote counts only right after the equals sign.
_ATTRIBUTE = r"""(=[^\s/>=]*+|[^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>|<(?:[!?]|/(?![a-z]))[^>]*+>", re.S | re.I | re.A)
_ATTRIBUTES = re.compile(rf"[\s/]*+{_ATTRIBUTE}", re.A)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I | re.A) for name in RAW}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP = re.compile(r"<[a-zA-Z/!?]")


class Block:
    """A stretch of text: where it lies, whether that place is left out, the article
    or main element around it ("" if none), and its words."""

    __slots__ = ("path", "furniture", "article", "text")

    def __init__(self, path: str, furniture: bool, article: str, text: str):
        self.path, self.furniture, self.article, self.text = path, furniture, article, text


def _marks_furniture(name: str) -> bool:
    """Whether every word of a class name, id or role is known and one marks furniture."""
    words = {w.lower() for w in _WORD.findall(name) if len(w) > 1}
    return not MARKS.isdisjoint(words) and words <= MARKS | BESIDE


def _furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in LEFT_OUT:
        return not (name == "header" and in_article)
    for key, value in _ATTRIBUTES.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return True
        if key in ("class", "id", "role") and name not in ("body", "html", "article", "main") and any(map(_marks_furniture, value.split())):
            return True
    return False


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.  Missing end tags are put right as browsers do: a
    paragraph or list item ends where the next block starts, and an end tag closes what is open inside it."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, str]] = [("", "", False, "")]  # name, path, furniture, article
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                _, path, furniture, article = stack[-1]
                blocks.append(Block(path, furniture, article, text))

    at = 0
    while found := _TOKEN.search(page, at):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3)
        if name is None:
            continue
        name = name.lower()
        if name in RAW:
            if not closing:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
            continue
        block = name in BLOCKS
        if closing:
            if block:
                end_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    if not block and any(s[0] in BLOCKS for s in stack[depth + 1:]):
                        break
                    if parts and stack[depth][2] != stack[depth - 1][2]:
                        end_block()
                    del stack[depth:]
                    break
            continue
        if block:
            end_block()
            closes = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(name, ("p",))
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in closes:
                    del stack[depth:]
                    break
                if stack[depth][0] in BLOCKS:
                    break
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            continue
        _, path, furniture, article = stack[-1]
        own = furniture or _furniture(name, attributes, bool(article))
        if own != furniture and parts:
            end_block()
        stack.append((name, f"{path}/{name}" if block else path, own, article or (name if name in ("article", "main") else "")))
    cut_off = _MARKUP.search(page, at)  # a tag that never ends; any other "<" is text
    parts.append(page[at:cut_off.start() if cut_off else len(page)])
    end_block()
    return blocks


def block_tree(blocks: list[Block]) -> tuple:
    """(name, children, texts) of the places that hold text outside furniture; equal neighbours are one place."""
    root: tuple = ("", [], [])
    for block in blocks:
        if block.furniture:
            continue
        node = root
        for name in block.path.split("/")[1:]:
            if not node[1] or node[1][-1][0] != name:
                node[1].append((name, [], []))
            node = node[1][-1]
        node[2].append(block.text)
    return root


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[tuple, tuple]]]:
    """Simple tree matching: (size, pairs) of the largest common top-down tree that keeps the order of siblings."""
    if a[0] != b[0]:
        return 0, []
    rows = [[(0, [])] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            size, pairs = match_trees(x, y)
            with_both = (rows[i - 1][j - 1][0] + size, [*rows[i - 1][j - 1][1], *pairs])
            rows[i][j] = max(rows[i - 1][j], rows[i][j - 1], with_both, key=lambda r: r[0])
    size, pairs = rows[-1][-1]
    return size + 1, [(a, b), *pairs]


def _paths(node: tuple, path: str = "") -> Iterator[tuple[tuple, str]]:
    yield node, path
    for child in node[1]:
        yield from _paths(child, f"{path}/{child[0]}")


def _layouts(trees: list[tuple]) -> list[list[tuple]]:
    """The trees in groups; those of a group have three quarters of their places in common with its first."""
    groups: list[list[tuple]] = []
    size = lambda tree: sum(1 for _ in _paths(tree))
    for tree in trees:
        for group in groups:
            if 8 * match_trees(group[0], tree)[0] >= 3 * (size(group[0]) + size(tree)):
                group.append(tree)
                break
        else:
            groups.append([tree])
    return groups


def _different(trees: list[tuple]) -> list[tuple]:
    """The trees without those that have half of their text in common with an earlier one: copies of a story tell nothing about the template."""
    found: list[tuple[tuple, set[str]]] = []
    for tree in trees:
        texts = {t for node, _ in _paths(tree) for t in node[2]}
        size = sum(map(len, texts))
        if size and all(2 * sum(map(len, texts & others)) < size for _, others in found):
            found.append((tree, texts))
    return [tree for tree, _ in found]


def induce_wrapper(pages: list[str], least: int = 3, least_among_others: int = 6) -> list[str]:
    """The constant texts of a host's pages, each with its place.

    Each page is aligned with the one before it in its layout.  A text is constant
    when it stands at its place in all different pages of a layout, of which there
    must be ``least``, or ``least_among_others`` where the place holds more texts, as
    the paragraphs of a story do."""
    found = []
    for layout in _layouts([block_tree(page_blocks(p)) for p in dict.fromkeys(pages)]):
        trees = _different(layout)
        alone: Counter = Counter()
        among: Counter = Counter()
        for a, b in zip(trees, trees[1:]):
            places = {id(node): path for node, path in _paths(b)}
            for x, y in match_trees(a, b)[1]:
                same = {f"{places[id(y)]}\n{t}" for t in set(x[2]) & set(y[2])}
                among.update(same)
                if len(set(x[2])) == len(set(y[2])) == 1:
                    alone.update(same)
        for counts, pages_needed in ((alone, least), (among, least_among_others)):
            found += [t for t, n in counts.items() if len(trees) >= pages_needed and n == len(trees) - 1]
    return sorted(set(found))


def main_text(page: str, constant: frozenset[str]) -> str:
    """The page's main blocks, one a line.

    A main element is the main part; so are the articles, if they hold at least half
    of the text.  With less they are cards beside a story, which is then all the rest."""
    blocks = [b for b in page_blocks(page) if not b.furniture and f"{b.path}\n{b.text}" not in constant]
    part = [b for b in blocks if b.article == "main"]
    if not part:
        inside = sum(len(b.text) for b in blocks if b.article)
        in_articles = 2 * inside >= sum(len(b.text) for b in blocks)
        part = [b for b in blocks if bool(b.article) == (in_articles and inside > 0)]
    return "\n".join(b.text for b in part)


def extract_main_text(pages: DataFrame, learn_from: int = 12) -> DataFrame:
    """``pages`` with ``text`` appended: the main text of ``html``, empty if there is none.

    Each host's wrapper is learnt from ``learn_from`` of its pages, picked by a
    hash, and applied to all of them.  A null or unreadable url counts as a host
    of its own; null pages have an empty text; repeated pages are read alike.
    """
    ready(pages)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rank = F.xxhash64("url", "html")
    few = (pages.where("html IS NOT NULL").groupBy(host.alias("host"), F.pmod(rank, F.lit(learn_from)).alias("turn")).agg(F.min_by("html", rank).alias("page"))
           .groupBy("host").agg(F.array_sort(F.collect_list("page")).alias("pages")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            constant = [induce_wrapper(p.as_py()) for p in batch.column("pages")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(constant, pa.list_(pa.string()))], names=["host", "constant"])

    wrappers = stored(few.mapInArrow(learn, "host string, constant array<string>").where("size(constant) > 0"))
    kept = [f for f in pages.schema if f.name.lower() != "text"]
    schema = StructType([*kept, StructField("text", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(constant or ())) for page, constant in zip(batch.column("row").field("html").to_pylist(), batch.column("constant").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.column("row").flatten(), pa.array(texts, pa.string())], names=schema.names)

    rows = pages.select(F.struct(*(f.name for f in kept)).alias("row"), host.alias("host"))
    return rows.join(wrappers, "host", "left").mapInArrow(read, schema)
