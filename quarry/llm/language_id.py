"""Language identification with unigram models over every segmentation of a word.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass, so no
single cut has to be right.
"""

from __future__ import annotations

import base64
import pickle
from collections import Counter
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import WordRows, keep_latest, labelled_texts, strings

UNKNOWN = "und"
MAX_DOCS = 2500         # labelled documents to learn from in each language
MAX_CHARS = 20_000      # of longer ones, passages of this length in all are learned from
PASSAGES = 10
MAX_WORDS = 20_000      # distinct words to learn from in each language, the most frequent ones
ROUNDS = 4
LEARN_LETTERS = 48      # how much of a longer word is learned from; words are scored whole
PART_LETTERS = 50_000   # letters, with padding, that are scored at once


def letter_runs(text: str) -> list[str]:
    """The words of a text, lower-cased: all that stands between characters of other kinds."""
    text = text.lower()
    return [text] if text.isalpha() else "".join(c if c.isalpha() else " " for c in text).split()


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (a piece in base 64 and its rank on each line), and all
    single bytes, so that every word can be cut."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]) for line in f if line.strip()}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class UnigramModel:
    """Probabilities of pieces in each language; ``fit`` learns them."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages = languages
        self.p = np.full((len(pieces), len(languages)), 1 / len(pieces))
        # A tree of the pieces' beginnings: node 0 is the root, and the step from a node by
        # a byte is found in ``steps``, sorted, at the place of the node that it leads to.
        nodes = {b"": 0} | {q: i for i, q in enumerate(sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}), 1)}
        steps = np.array([nodes[q[:-1]] * 256 + q[-1] for q in nodes if q], np.int64)
        order = np.argsort(steps)
        self.steps, self.leads_to = steps[order], order + 1
        self.piece_at = np.full(len(nodes), -1, np.int64)
        self.piece_at[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def arcs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
        """Every place where a piece fits into a word, as rows ``(end, word, start, piece)``
        sorted by end; the length of each word in bytes; and of the longest."""
        texts = [b" " + w.encode() for w in words]
        sizes = np.array([*map(len, texts)], np.int64)
        line = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        begin, left = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(np.cumsum(sizes), sizes)
        at, node, found, length = np.arange(len(line)), np.zeros(len(line), np.int64), [], 0
        while len(at):
            step = node * 256 + line[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            fits = self.steps[place] == step
            at, node, length = at[fits], self.leads_to[place[fits]], length + 1
            whole = self.piece_at[node] >= 0
            start = at[whole] - begin[at[whole]]
            found.append(np.stack([start + length, word[at[whole]], start, self.piece_at[node[whole]]], axis=1))
            inside = at + length < left[at]
            at, node = at[inside], node[inside]
        arcs = np.concatenate([*found, np.empty((0, 4), np.int64)])
        return arcs[np.argsort(arcs[:, 0], kind="stable")], sizes, int(sizes.max(initial=0))

    def forward(self, arcs: np.ndarray, n_words: int, longest: int) -> np.ndarray:
        """``[word, i, language]``: the logarithm of the summed probability of all
        segmentations of a word's first ``i`` bytes.

        Sums are taken relative to the position before, since the probability of a long
        word in a script new to a language is too small for a float."""
        alpha = np.zeros((n_words, longest + 1, len(self.languages)))
        turns = np.searchsorted(arcs[:, 0], np.arange(longest + 2))
        for end in range(1, longest + 1):
            _, word, start, piece = arcs[turns[end]:turns[end + 1]].T
            gain = np.exp(alpha[word, start] - alpha[word, end - 1]) * self.p[piece]
            for k in range(gain.shape[1]):
                total = np.bincount(word, gain[:, k], n_words)
                alpha[:, end, k] = alpha[:, end - 1, k] + np.log(np.where(total > 0, total, 1))     # 0: the word has ended
        return alpha

    def fit(self, language: int, words: list[str], counts: np.ndarray) -> np.ndarray:
        """The pieces' probabilities in a language, by expectation-maximisation over all
        segmentations of its words."""
        one = copy(self)
        one.languages, one.p = [self.languages[language]], self.p[:, [language]].copy()
        arcs, sizes, longest = one.arcs(words)
        end, word, start, piece = arcs.T
        back = np.searchsorted(-start[order := np.argsort(-start, kind="stable")], -np.arange(longest, -2, -1))
        for _ in range(ROUNDS):
            alpha = one.forward(arcs, len(words), longest)[:, :, 0]
            beta = np.zeros_like(alpha)         # the same for what follows a position
            for i, lo, hi in zip(range(longest, -1, -1), back, back[1:]):
                own = order[lo:hi]
                if len(own):
                    gain = np.exp(beta[word[own], end[own]] - beta[word[own], i + 1]) * one.p[piece[own], 0]
                    total = np.bincount(word[own], gain, len(words))
                    beta[:, i] = np.where(total > 0, beta[:, min(i + 1, longest)] + np.log(np.where(total > 0, total, 1)), 0)
            whole = alpha[np.arange(len(words)), sizes]
            share = np.exp(alpha[word, start] + beta[word, end] - whole[word]) * one.p[piece, 0]
            used = np.bincount(piece, share * counts[word], len(one.p)) + 0.01
            one.p[:, 0] = used / used.sum()
        return one.p[:, 0]

    def word_rows(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in every language, and the number of its letters."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        order = np.argsort([-len(w) for w in words], kind="stable")     # words of like length together
        while len(order):
            now, order = np.split(order, [max(1, PART_LETTERS // len(words[order[0]]))])
            part = [words[i] for i in now]
            arcs, sizes, longest = self.arcs(part)
            total = self.forward(arcs, len(part), longest)[np.arange(len(part)), sizes]
            out[now] = np.insert(total, total.shape[1], [*map(len, part)], axis=1)
        return out

    def best(self, rows: np.ndarray) -> tuple[str, float]:
        """The likeliest language of a text and its share of the probability."""
        total = rows.sum(axis=0, dtype=float)
        if not len(rows) or not total[-1] or not self.languages:
            return UNKNOWN, 0.0
        share = np.exp(total[:-1] - total[:-1].max())
        return self.languages[int(share.argmax())], float(share.max() / share.sum())


def fit(texts: list[str], languages: list[str], pieces: list[bytes]) -> UnigramModel:
    """Learns from texts whose language is known.  Ties between languages go to the first in
    alphabetical order."""
    model = UnigramModel(pieces, sorted(set(languages)))
    for k, language in enumerate(model.languages):
        seen = Counter(w[:LEARN_LETTERS] for t, l in zip(texts, languages) if l == language
                       for w in letter_runs(t))
        words = sorted(seen, key=lambda w: (-seen[w], w))[:MAX_WORDS]
        if words:
            model.p[:, k] = model.fit(k, words, np.array([seen[w] for w in words], float))
    return model


class TokenRows(WordRows):
    """For tokens between white space, the sums of the figures of the words in them."""

    def __init__(self, model: UnigramModel):
        self.words, self.width = WordRows(model.word_rows), len(model.languages) + 1
        super().__init__(self.sums)

    def sums(self, tokens: list[str]) -> np.ndarray:
        words, owner = [], []
        for k, token in enumerate(tokens):
            own = letter_runs(token)
            words += own
            owner += [k] * len(own)
        out = np.zeros((len(tokens), self.width), np.float32)
        np.add.at(out, np.array(owner, np.int64), next(self.words.of([words])))
        return out


def _scorer(model: bytes) -> tuple[UnigramModel, TokenRows]:
    own = pickle.loads(model)
    return own, TokenRows(own)


def passages(text: str, chars: int) -> F.Column:
    """A column of texts in which those of over ``chars`` characters are replaced by passages
    from all over them, from the beginning to the end, which have that length together."""
    size = chars // PASSAGES - 1
    parts = [F.substring(text, (F.lit(1) + F.floor((F.length(text) - size) * (i / (PASSAGES - 1)))).cast("int"), F.lit(size))
             for i in range(PASSAGES)]
    return F.when(F.length(text) <= chars, F.col(text)).otherwise(F.concat_ws(" ", *parts))


def identify_languages(docs: DataFrame, labelled: DataFrame, vocabulary_path: str,
                       max_docs: int = MAX_DOCS) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs (doc_id, text)``.

    Learns from at most ``max_docs`` rows of ``labelled (doc_id, text, lang)`` for each known
    ``lang`` (of long texts, from passages), and takes all languages to be equally likely
    beforehand; ``vocabulary_path`` names a rank file of byte-level pieces.  ``score`` is the
    predicted language's share of the probability of the whole text.  A text that is null
    or has no letter gets the language ``und`` and score 0, and so does every text if
    nothing is labelled.  Other columns are ignored, repeated rows each get their own."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "lang", passages("text", MAX_CHARS).alias("text"))
    rows = labelled_texts(known, known.select("doc_id", F.col("lang").alias("label")), max_docs, MAX_CHARS)
    model = fit([r.text for r in rows], [r.label for r in rows], read_pieces(vocabulary_path))
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.arrow_udf("lang_pred:string, score:double")
    def predict(texts: pa.Array) -> pa.Array:
        own, words = keep_latest(_scorer, packed.value)
        found = [own.best(r) for r in words.of(map(str.split, strings(texts)))]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
