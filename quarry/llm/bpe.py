"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a byte-level BPE model are compiled into a deterministic automaton over
tokens that accepts exactly the token sequences which merging would produce.  Encoding a
word is then a walk through the automaton whose tokens spell the word; decoding emits the
labels of the arcs taken.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import Memo, keep_latest, strings

# How byte-level models split text into words before any merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACES = re.compile(r" \s* ")

# States of the byte-by-byte walk that a worker keeps before it starts anew.
MOST_STATES = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a model file: printable bytes stand for
    themselves, the others are numbered from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of a merge list; its states are "the last token was x".

    It starts with an arc for every byte from every state.  Each merge ``a b -> c`` then
    adds its gadget, in order of rank:

    - an arc ``c`` from every state that has an arc ``a``, to a new state that has the arcs
      which the state after ``b`` has at that time;
    - and the state after ``a`` loses its arc ``b``, since merging never leaves that pair.

    (For ``a a -> c`` the state after ``a`` also gets no arc ``c``: merging goes from left
    to right.)  The whole table would have a cell for each pair of tokens, billions of
    them, so a gadget stores whom its arcs are copied from, and cells are filled when they
    are first used.
    """

    def __init__(self, pieces: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.labels = {i: p for p, i in pieces.items()}
        self.made = {i: -1 for p, i in pieces.items() if len(p) == 1}   # rank of a token's merge
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}                      # removed arcs, by rank
        self.table = Memo(lambda pair: self._arc_at(*pair, len(self.made)))
        self.tokens = {p: i for p, i in pieces.items() if len(p) == 1}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, pieces[a], pieces[b], pieces[a + b])
            if a in self.tokens and b in self.tokens and self._arc_at(pieces[a], pieces[b], rank):
                self.tokens[a + b] = pieces[a + b]
        self.sizes = {i: len(p) for p, i in self.tokens.items()}
        self.beginnings = {b"", *(p[:k] for p in self.tokens for k in range(1, len(p)))}
        self._forget_steps()

    def _forget_steps(self) -> None:
        """A state is what may still grow into a token, with the last token before each of its
        bytes and at its end.  States and the steps between them are added when first used."""
        self.states, self.last = [(b"", (-1,))], [-1]
        self.numbers = {self.states[0]: 0}
        self.steps = Memo(self._step, 1 << 62)

    def _add_gadget(self, rank: int, a: int, b: int, c: int) -> None:
        if c in self.made:
            raise ValueError("two merges make the same token")
        self.made[c], self.parts[c], self.cut[a, b] = rank, (a, b), rank

    def _arc_at(self, x: int, y: int, rank: int) -> bool:
        """Whether the state after ``x`` had an arc ``y`` just before merge ``rank``."""
        while self.cut.get((x, y), rank) >= rank:
            if self.made[x] < 0 and self.made[y] < 0:
                return True
            if self.made[y] >= self.made[x]:
                if self.parts[y] == (x, x):
                    return False
                rank, y = self.made[y], self.parts[y][0]
            else:
                rank, x = self.made[x], self.parts[x][1]
        return False

    def _step(self, at: int) -> int:
        """The state after one more byte, as its number times 256; ``at`` is that of the state
        before plus the byte.

        Each string has just one right tokenization, whose beginnings are right too.  So just
        one token can end here: one with an arc from the last token before it."""
        start, lasts = self.states[at >> 8]
        start += bytes([at & 0xFF])
        last = next(t for k, before in enumerate(lasts)
                    if (t := self.tokens.get(start[k:])) is not None and (before < 0 or self.table[before, t]))
        lasts += last,
        k = next(k for k in range(len(start) + 1) if start[k:] in self.beginnings)
        state = start[k:], lasts[k:]
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.last.append(last)
        return self.numbers[state] << 8

    def encode(self, word: bytes) -> list[int]:
        """The tokens of ``word``: one walk over its bytes by the table of steps, then back along
        the tokens that ended where the next one begins."""
        if len(self.states) > MOST_STATES:
            self._forget_steps()
        state, steps = 0, self.steps
        states = [state := steps[state | byte] for byte in word]
        path, at = [], len(word)
        while at:
            token = self.last[states[at - 1] >> 8]
            path.append(token)
            at -= self.sizes[token]
        return path[::-1]


class BytePairCodec:
    """Encodes and decodes whole texts by a model file's JSON."""

    def __init__(self, model: str):
        spec = json.loads(model)
        letters = byte_letters()
        spell = lambda piece: bytes(letters[c] for c in piece)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = TokenAutomaton({spell(p): i for p, i in spec["model"]["vocab"].items()},
                                        [(spell(a), spell(b)) for a, b in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(WORD_PATTERN)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.word_ids = Memo(self._pack_word)
        self.stretch_ids = Memo(self._pack_stretch)   # from one space to the next
        labels = self.automaton.labels | {i: t.encode() for t, i in self.special.items()}
        self.lengths = np.zeros(max(labels) + 1, np.int64)
        self.lengths[list(labels)] = [*map(len, labels.values())]
        self.starts = np.zeros(len(self.lengths), np.int64)
        self.starts[list(labels)] = np.cumsum([0, *map(len, labels.values())])[:-1]
        self.letters = np.frombuffer(b"".join(labels.values()), np.uint8)

    def _pack_word(self, word: str) -> bytes:
        return array("i", self.automaton.encode(word.encode())).tobytes()

    def _pack_stretch(self, stretch: str) -> bytes:
        plain = stretch.isascii() and stretch.isalpha()   # a single word
        return self._pack_word(" " + stretch) if plain else self._pack(" " + stretch)

    def _pack(self, text: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(text)))

    def _plain(self, text: str) -> bytes:
        """The packed ids of a text without special tokens.  Words end before a space, so
        the stretches between spaces can be encoded apart, unless white space reaches from
        one space to another."""
        if SPACES.search(text):
            return self._pack(text)
        first, *rest = text.split(" ")
        return self._pack(first) + b"".join(map(self.stretch_ids.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        if any(m in text for m in self.special):
            packed = b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self._plain(p)
                              for p in self.marks.split(text))
        else:
            packed = self._plain(text)
        return np.frombuffer(packed, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of ``ids``, one after the other."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.letters[at].tobytes().decode("utf-8", "replace")


def _codec_of(docs: DataFrame, model_path: str) -> Callable[[], BytePairCodec]:
    """Gives tasks the codec of a model file, which the driver reads."""
    with open(model_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: keep_latest(BytePairCodec, model.value)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text of ``docs (doc_id, text)``.

    ``model_path`` names the JSON file of a byte-level BPE model, read by the driver.
    Special tokens written out in a text become their ids.  A null or empty text has no
    ids.  Rows are handled one by one, so repeated rows and ids are kept as they are;
    other columns are left out."""
    codec = _codec_of(docs, model_path)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _lists([*map(codec().encode, strings(texts))])

    return docs.select("doc_id", ids_of("text").alias("ids"))


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens (doc_id, ids)`` with a column ``decoded``: the text that the ids stand for.
    Bytes that are no UTF-8 become U+FFFD; null ids give an empty text."""
    codec = _codec_of(tokens, model_path)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        own = codec()
        return pa.array([own.decode(i.values.to_numpy() if i.is_valid else np.empty(0, np.int32)) for i in ids], pa.string())

    return tokens.select("doc_id", "ids", text_of("ids").alias("decoded"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: what :func:`encode` and then :func:`decode` give, with each text
    encoded once.  Chained, Spark may run the encoding again for each column that needs it."""
    codec = _codec_of(docs, model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        own = codec()
        ids = [*map(own.encode, strings(texts))]
        return pa.StructArray.from_arrays([_lists(ids), pa.array(map(own.decode, ids), pa.string())], ["ids", "decoded"])

    # A generator runs once for each row, whatever is selected from it.
    return docs.select("doc_id", F.inline(F.array(both("text"))))
