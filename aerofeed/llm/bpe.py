"""Byte-pair encoding as a streaming transducer, and incremental decoding.

A text's encoding ends, for every prefix, in one token, and without that token it is the
encoding of a shorter prefix.  A token can follow another if no merge would have joined them
across their border.  The encoder reads one symbol at a time and keeps the last tokens of as
many prefixes as the longest token has symbols: this is all that later symbols can build on.
What these prefixes have in common is final and goes out, so memory does not grow with a
word's length.
"""

from __future__ import annotations

import codecs
import json
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aerofeed.llm.columns import append_columns

RESULTS = "ids array<int>"

#: Distinct words whose tokens a task remembers in each of two generations.
REMEMBERED = 100_000

#: Pairs of neighbouring tokens that a task remembers.
PAIRS = 1_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Merges:
    """A merge list: which tokens exist, and which may stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str):
        self.vocab, self.suffix = vocab, suffix
        self.rank = {tuple(pair): k for k, pair in enumerate(merges)}
        self._trees: dict[str, tuple | None] = {}
        #: Symbols in the longest token, and so how far back a later symbol can reach.
        self.reach = max((len(self.symbols(t)) for t in vocab), default=1)
        #: For each token that merging can end with, the tokens looked at so far that may or may not
        #: stand before it; "" is a word's start.
        self.fitting: dict[str, dict[str, bool]] = {t: {} for t in vocab if self.tree(t) is not None}
        self._pairs = 0

    def symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            body = token[:-len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def tree(self, token: str) -> tuple | None:
        """How merging builds a token: (rank, left, right), () for one symbol, None if it never does."""
        if token not in self._trees:
            parts = self.symbols(token)
            while len(parts) > 1:
                rank, at = min((self.rank.get(pair, math.inf), k) for k, pair in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                last = (rank, parts[at], parts[at + 1])
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._trees[token] = None if len(parts) > 1 else last if len(self.symbols(token)) > 1 else ()
        return self._trees[token]

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, float]]:
        """The tokens that stood at one edge while ``token`` was built, and the merge that ended each."""
        ended = math.inf
        while True:
            yield token, ended
            if not (tree := self.tree(token)):
                return
            ended, token = tree[0], tree[side]

    def fits(self, left: str, right: str) -> bool:
        """Whether both can be neighbours: no merge across their border came before those inside them."""
        known = self.fitting[right]
        if left not in known:
            self._pairs += 1
            if self._pairs > PAIRS:
                self._pairs = 1
                for pairs in self.fitting.values():
                    pairs.clear()
            # Of equal merges the leftmost comes first.
            known[left] = not left or not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_ended and rank <= b_ended
                for a, a_ended in self._edge(left, 2) for b, b_ended in self._edge(right, 1))
        return known[left]


def transduce(merges: Merges, symbols: Iterable[str]) -> Iterator[str]:
    """Yield a word's tokens, each as soon as no later symbol can change it."""
    window: list[str] = []  # symbols since the last token that went out
    ends: list[str] = [""]  # the last token of each prefix of the window; at first the one that went out
    sizes: list[int] = [0]  # symbols in these tokens
    fitting, reach = merges.fitting.get, merges.reach
    for symbol in symbols:
        at, token = len(window), symbol
        window.append(symbol)
        while True:
            known = fitting(token)
            if known is not None:
                before = ends[at]
                fits = known.get(before)
                if fits or (fits is None and merges.fits(before, token)):
                    break
            at -= 1
            if at < 0 or len(window) - at > reach:
                raise ValueError(f"no token for {symbol!r}")
            token = window[at] + token
        ends.append(token)
        sizes.append(len(window) - at)
        if len(window) >= 4 * reach:
            done = _common(sizes, len(window) - reach)
            yield from _tokens(ends, sizes, done)
            window, ends, sizes = window[done:], ends[done:], sizes[done:]
    yield from _tokens(ends, sizes, len(window))


def _cuts(sizes: list[int], at: int) -> list[int]:
    """Where tokens end in the encoding of the first ``at`` symbols, from the last."""
    cuts = []
    while at > 0:
        cuts.append(at)
        at -= sizes[at]
    return cuts


def _tokens(ends: list[str], sizes: list[int], at: int) -> list[str]:
    return [ends[c] for c in reversed(_cuts(sizes, at))]


def _common(sizes: list[int], first: int) -> int:
    """The last cut that the encodings of all prefixes from ``first`` on share; 0 if there is none."""
    shared = set(_cuts(sizes, first))
    for at in range(first + 1, len(sizes)):
        shared &= set(_cuts(sizes, at))
    return max(shared, default=0)


class WordTokenizer:
    """A tokenizer file of the ``tokenizers`` library whose words never span white space.

    Normalisation and splitting into words are the library's; words are encoded here.  Files
    with a model other than BPE, or with a decoder, are refused.
    """

    def __init__(self, path: str | os.PathLike):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        split = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if model["type"] != "BPE" or config["decoder"] or not split.get("invert"):
            raise ValueError(f"{path}: not a BPE tokenizer that drops white space")
        self.merges = Merges(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.ids = self.merges.vocab | self.special
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # Words are cut without the model, so the library need not hold a second one.
        config["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        library = Tokenizer.from_str(json.dumps({**config, "added_tokens": [], "post_processor": None}))
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._letters = byte_letters()
        self._units: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # the generation before, whose words in use move on to the new one

    def _pieces(self, text: str) -> list[str]:
        """A text's words in byte letters."""
        body = text.rstrip(".,!?")
        if body.isalpha() and max(body) < "\u0100":  # most words: letters, then a mark or more
            word = "".join([self._letters[b] for b in body.lower().encode()])
            return [word, text[len(body):]] if len(body) < len(text) else [word]
        return [word for word, _ in self._split(self._normalize(text))]

    def _unit(self, unit: str) -> bytes:
        """The ids of what stands between white space."""
        if len(self._units) >= REMEMBERED:
            self._older, self._units = self._units, {}
        if made := self._older.get(unit):
            self._units[unit] = made
            return made
        tokens = []
        for part in self._specials.split(unit):
            if part in self.special:
                tokens.append(part)
            elif part:
                for word in self._pieces(part):
                    tokens.extend(transduce(self.merges, [*word[:-1], word[-1] + self.merges.suffix]))
        made = self._units[unit] = array("i", [self.ids[token] for token in tokens]).tobytes()
        return made

    def encode(self, text: str) -> np.ndarray:
        known = self._units.get
        return np.frombuffer(b"".join([known(u) or self._unit(u) for u in _spaced(text)]), np.int32)


# str.split also splits at these control characters, which are no white space to a tokenizer.
_ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# Marks in a row are one word; a lone full stop or comma is a word of its own.  Letters beyond
# Latin-1 may end in a mark once they are normalised.
_MARKS_IN_A_ROW = re.compile(r"[.,](?:[^\w\s]|_)|(?:[^\w\s]|[_\u0100-\U0010ffff])[.,]")


def _spaced(text: str) -> list[str]:
    """Cut a text where no word can span, and so that the same pieces come often."""
    if _ODD_SEPARATORS.search(text):
        return _SPACE.split(text)
    if not _MARKS_IN_A_ROW.search(text):
        text = text.replace(".", " . ").replace(",", " , ")
    return text.split()


class Decoder:
    """Turn ids into text piece by piece: ``feed`` returns what is certain so far, ``end`` the rest.

    With ``readable``, byte letters become bytes, bytes become text as soon as a character is
    complete, and a word's end becomes a space.  Without, tokens stay as they are with a space
    between them; this is how the ``tokenizers`` library decodes a file that names no decoder.
    """

    def __init__(self, tokens: dict[int, str], suffix: str = "", readable: bool = False):
        self._gap, self._bytes, self._pieces = "", None, tokens
        if readable:
            letters = {letter: b for b, letter in enumerate(byte_letters())}
            self._bytes = codecs.getincrementaldecoder("utf-8")("replace")
            self._pieces = {k: bytes(letters[c] for c in t.removesuffix(suffix)) + b" " * (t != t.removesuffix(suffix))
                            for k, t in tokens.items()}

    def feed(self, ids: Iterable[int]) -> str:
        pieces = [self._pieces[i] for i in ids]
        if self._bytes:
            return self._bytes.decode(b"".join(pieces))
        text = self._gap * bool(pieces) + " ".join(pieces)
        self._gap = " " if pieces else self._gap
        return text

    def end(self) -> str:
        return self._bytes.decode(b"", final=True) if self._bytes else ""


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """Add the token ``ids`` to each row, and with ``decode`` the text ``decoded`` from them.

    ``tokenizer_path`` must be readable by every executor.  ``decoded`` holds the tokens
    joined by a space; ``Decoder`` can also give readable text.  A null text counts as empty and has no ids.
    Columns named like a result are replaced.
    """

    def start():
        tokenizer = _loaded(str(tokenizer_path))
        tokens = {i: token for token, i in tokenizer.ids.items()} if decode else {}

        def run(texts: list[str | None]) -> list:
            made = [tokenizer.encode(t or "") for t in texts]
            ends = np.cumsum([0, *map(len, made)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(made)))
            return [ids, [Decoder(tokens).feed(m.tolist()) for m in made]] if decode else [ids]
        return run

    return append_columns(docs, text_col, RESULTS + ", decoded string" * decode, start)


_LOADED: dict[str, WordTokenizer] = {}


def _loaded(path: str) -> WordTokenizer:
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
