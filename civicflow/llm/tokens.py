"""Token ids of text columns, by a public tokenizer's own library.

A tokenizer that drops white space encodes each word by itself, so a batch
encodes each of its different words once and puts the ids together again.
Other tokenizers encode whole texts; long ones are cut where no token can
span the cut.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicflow.llm.arrow_text import text_buffer

KEPT_WORDS = 1_000_000
LONG_TEXT = 1 << 16
_SAFE_CUT = re.compile("(?<=[a-z]) (?=[a-z])")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Byte-level vocabularies write bytes that don't print as the letters from U+0100 on, in order.
_BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(0, 33), *range(127, 161), 173])}
_open: dict[str, "TextEncoder"] = {}


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "TextEncoder":
    """The encoder of a file; a Python worker opens each file once."""
    if path not in _open:
        _open[path] = PieceEncoder(path) if path.endswith(".model") else (
            WordEncoder(path) if _drops_white_space(path) else TextEncoder(path))
    return _open[path]


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _drops_white_space(path: str) -> bool:
    tokenizer = _load(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" the\n\t cat, ") == ids("the") + ids("cat,") and ids(" \n") == []


class TextEncoder:
    """``encode(texts)``: (all ids, row offsets)."""

    cut_keeps_space = True

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.largest_id = max(self.tokenizer.get_vocab().values())

    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, text: str) -> list[str]:
        """A long text in parts of about LONG_TEXT characters, cut between two plain words."""
        out, low = [], 0
        while len(text) - low > LONG_TEXT and (cut := _SAFE_CUT.search(text, low + LONG_TEXT)):
            out.append(text[low:cut.start()])
            low = cut.start() if self.cut_keeps_space else cut.end()
        return [*out, text[low:]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self.pieces(t or "") for t in texts.to_pylist()]
        ids = self.encode_strings([p for own in pieces for p in own])
        lengths = np.array([len(i) for i in ids], np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        rows = np.concatenate([[0], np.cumsum([len(own) for own in pieces])]).astype(np.int64)
        flat = np.fromiter((i for own in ids for i in own), np.uint32, int(ends[-1]))
        return flat, ends[rows]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self.encode(texts)[1])


class PieceEncoder(TextEncoder):
    """A sentencepiece model; it puts the space before a word back itself."""

    cut_keeps_space = False

    def __init__(self, path: str):
        import sentencepiece
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        self.largest_id = self.tokenizer.get_piece_size() - 1

    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class WordEncoder(TextEncoder):
    """Encodes each different word once.  Ids of up to KEPT_WORDS words stay
    in the worker's memory; then the store starts anew."""

    def __init__(self, path: str):
        super().__init__(path)
        self.marks = sorted({t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()})
        self.ignores_case = self.encode_strings(["THE Cat"]) == self.encode_strings(["the cat"])
        self.model = self.tokenizer.model
        words = ["nightingale", "élève", "straße", "и"]  # the short way must give what the library gives
        if [self._tokenize(w) for w in words] != self.encode_strings(words):
            self.model = None
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = [np.zeros(0, np.uint32)]
        self.sizes: list[int] = []

    def _tokenize(self, word: str) -> list[int]:
        """Ids of a plain word, which reaches a byte-level model letter by letter."""
        return [t.id for t in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS))]

    def _learn(self, words: list[str]) -> None:
        plain = [self.model is not None and w.isalpha() and w == w.lower() and (w.isascii() or unicodedata.is_normalized("NFC", w)) for w in words]
        rest = iter(self.encode_strings([w for w, p in zip(words, plain) if not p]))
        ids = [self._tokenize(w) if p else next(rest) for w, p in zip(words, plain)]
        for word, own in zip(words, ids):
            self.number[word] = len(self.sizes)
            self.sizes.append(len(own))
        self.ids.append(np.fromiter((i for own in ids for i in own), np.uint32))

    def _numbers(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of each word's two parts: a full stop or comma after a
        letter is a token of its own, so the word before it is looked up bare."""
        if len(self.sizes) > KEPT_WORDS:
            self.forget()
        bare = [w[:-1] if w[-1:] in (",", ".") and w[-2:-1].lower().isalpha() else w for w in words]
        tail = [w[len(b):] for w, b in zip(words, bare)]
        known = self.number
        if new := sorted({w for w in bare if w not in known} | {w for w in set(tail) if w not in known}):
            self._learn(new)
        return np.fromiter((known[w] for w in bare), np.int64, len(words)), np.fromiter((known[w] for w in tail), np.int64, len(words))

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word part, row offsets in them)."""
        data, offsets = text_buffer(texts)
        data = _LOWER[data] if self.ignores_case else data
        words = pc.split_pattern(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), " ")
        rows = words.offsets.to_numpy()
        rows = rows - rows[0]
        coded = words.flatten().dictionary_encode()
        bare, tail = self._numbers(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        return np.stack([bare[codes], tail[codes]], 1).ravel(), 2 * rows

    def _special(self, texts: pa.Array) -> np.ndarray:
        """Rows that name a special token; these go to the library whole."""
        found = np.zeros(len(texts), bool)
        for mark in self.marks:
            found |= pc.match_substring(texts.fill_null(""), mark, ignore_case=True).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        parts, rows = self._split(texts)
        ends = np.concatenate([[0], np.cumsum(np.array(self.sizes, np.int64)[parts])])
        lengths = ends[rows[1:]] - ends[rows[:-1]]
        if len(special := self._special(texts)):
            lengths[special] = np.diff(super().encode(texts.take(pa.array(special)))[1])
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(special := self._special(texts)):
            return self._encode_mixed(texts, special)
        parts, rows = self._split(texts)
        self.ids = [np.concatenate(self.ids)]
        sizes = np.array(self.sizes, np.int64)
        starts = (np.cumsum(sizes) - sizes)[parts]
        sizes = sizes[parts]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return self.ids[0][take], ends[rows]

    def _encode_mixed(self, texts: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = np.zeros(len(texts), bool)
        whole[special] = True
        runs = np.flatnonzero(np.diff(whole, prepend=~whole[:1]))
        ids, sizes = [], []
        for low, high in zip(runs, [*runs[1:], len(texts)]):
            part = texts.slice(low, high - low)
            own, rows = TextEncoder.encode(self, part) if whole[low] else self.encode(part)
            ids.append(own)
            sizes.append(np.diff(rows))
        return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
