"""Toxic documents, by a string-kernel support vector machine over words.

Two words are alike as far as they share subsequences of three characters, which may have
gaps.  So an insult is recognised with characters inserted, left out or set apart, and
with endings that no training text had.  Words are judged one by one: threats and insults
made of words that are harmless alone are not recognised.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import WordRows, keep_latest, labelled_texts, strings

SPAN = 5                # characters that a subsequence may stretch over
DECAY = 0.5             # weight for each character of that stretch
CODES = 101             # characters are told apart by their code point modulo this prime
LANDMARKS = 256
SHARPNESS = 5.0         # how fast likeness fades with distance
PENALTY = 1.0
# What a document's figures count for where few labels tell: one clear insult in a short
# text makes it toxic, one chance likeness among thousands of words does not.
PRIOR = np.array([3.0, 4.0, 3.0, -12.0])
HARMLESS = 0.0          # margins below count as this
MAX_DOCS = 6000         # labelled documents of either kind to learn from
MAX_CHARS = 20_000      # and how long they may be
MAX_WORDS = 60_000      # distinct words to train on, the most frequent ones

GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
# Single characters set apart by one sign each, as in "b a d" or "b.a.d".
SPACED = re.compile(r"\b\w[ .*_-](?:\w[ .*_-]){2,}\w\b")


def words_of(text: str) -> list[str]:
    """Lower-cased words with their punctuation; spaced-out letters form one word."""
    text = text.lower()
    return (SPACED.sub(lambda m: m[0][::2], text) if SPACED.search(text) else text).split()


def letters_of(word: str) -> str:
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped subsequences of every word: owner, code and weight of each.  Only letters
    and digits count, with a mark at either end of the word.  Weights are scaled to a
    length of about 1 for each word."""
    bare = [*map(letters_of, words)]
    pad = " " * SPAN
    text = "".join(f"\x01{w}\x02{pad}" for w in bare)
    line = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int32)
    inside, line = line != 32, line % CODES
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 + SPAN for w in bare])
    parts = []
    for a, b in GAPS:           # the padding keeps subsequences within their word
        at = np.flatnonzero(inside[:-b] & inside[a:len(line) - b + a] & inside[b:])
        parts.append((owner[at], (line[at] * CODES + line[at + a]) * CODES + line[at + b], np.full(len(at), DECAY ** b)))
    owner, code, weight = (np.concatenate(p) for p in zip(*parts))
    length = np.sqrt(np.maximum(np.bincount(owner, weight ** 2, len(words)), 1e-9))
    return owner, code, weight / length[owner]


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hinge: bool, ridge: np.ndarray,
            prior: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) or of a logistic
    regression for labels ``y`` of 0 and 1, drawn to ``prior`` as strongly as ``ridge`` says."""
    sign, theta = 2 * y - 1, prior.copy()
    for _ in range(50):
        curvature, gradient = np.diag(ridge), ridge * (theta - prior)
        for lo in range(0, len(x), 4000):       # in parts, which keeps the driver small
            part, own, w = x[lo:lo + 4000].astype(float), sign[lo:lo + 4000], weight[lo:lo + 4000]
            margin = part @ theta
            if hinge:
                slack = np.maximum(1 - own * margin, 0)
                slope, curve = -2 * w * own * slack, 2 * w * (slack > 0)
            else:
                p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
                slope, curve = w * (p - (own + 1) / 2), w * np.maximum(p * (1 - p), 1e-6)
            curvature += (part * curve[:, None]).T @ part
            gradient += part.T @ slope
        step = np.linalg.solve(curvature, gradient)
        theta = theta - step * min(1, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return theta


class ToxicityModel:
    """Scores words and documents; made by :func:`fit`.

    A word's likeness to each landmark, sharpened so that chance matches fade, times
    ``theta`` is its margin."""

    def __init__(self, marks: list[str]):
        owner, code, weight = subsequences(marks)
        order = np.argsort(code, kind="stable")
        self.mark, self.weight, self.n_marks = owner[order], weight[order], len(marks)
        self.count = np.bincount(code, minlength=CODES ** 3)     # of each subsequence in the landmarks
        self.start = np.cumsum(self.count) - self.count
        self.theta, self.calibration = np.zeros(len(marks) + 1), np.zeros(4)

    def likeness(self, words: list[str]) -> np.ndarray:
        """The kernel of every word with every landmark."""
        owner, code, weight = subsequences(words)
        n = self.count[code]
        at = np.repeat(self.start[code] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell = np.repeat(owner, n) * self.n_marks + self.mark[at]
        same = np.bincount(cell, np.repeat(weight, n) * self.weight[at], len(words) * self.n_marks)
        return np.exp(SHARPNESS * (same.reshape(len(words), self.n_marks) - 1))

    def margins(self, words: list[str]) -> np.ndarray:
        """The margin of every word, or ``HARMLESS`` if it is lower than that."""
        parts = [self.likeness(words[lo:lo + 2000]) @ self.theta[:-1] for lo in range(0, len(words), 2000)]
        return np.maximum(np.concatenate([*parts, np.empty(0)]) + self.theta[-1], HARMLESS).astype(np.float32)

    def features(self, margins: np.ndarray) -> np.ndarray:
        """A document's figures: its highest margin, how many words are on the toxic side,
        their share, and 1."""
        if not len(margins):
            return np.array([HARMLESS, 0.0, np.log(1e-3) + 7, 1.0])
        bad = np.minimum(margins - HARMLESS, 1).sum()
        return np.array([min(margins.max(), 1), np.log1p(bad), np.log(1e-3 + bad / len(margins)) + 7, 1.0])

    def score(self, margins: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(margins) @ self.calibration, -30, 30))))


def fit(texts: list[str], toxic: list[int], weights: list[float] | None = None) -> ToxicityModel:
    """Learns from whole documents marked 0 or 1.

    Words inherit the mark of their document, and each one counts as often as it
    stands in marked documents of either kind.  Landmarks are the words that toxic
    documents have most in excess, and the commonest others.  Two thirds of the documents
    train the machine; the rest turn the margins of a document's words into a probability.
    ``weights`` say how many documents each text stands for (by default all the same).
    Marks of one kind only give every document the probability that fits them."""
    labels = np.array(toxic, float)
    if not len(labels) or labels.min() == labels.max():
        sure = 5.0 if len(labels) and labels[0] else -5.0
        model = ToxicityModel([""])
        model.calibration = np.array([0, 0, 0, sure])
        return model
    weight = np.ones(len(labels)) if weights is None else np.array(weights) * len(labels) / sum(weights)
    learn = np.where(labels, labels.cumsum(), (1 - labels).cumsum()) % 3 > 0      # two thirds of either kind
    seen = [Counter(), Counter()]
    for i in np.flatnonzero(learn):
        seen[int(labels[i])].update({*map(letters_of, words_of(texts[i]))} - {""})
    rate = labels[learn].sum() / max(1, (1 - labels[learn]).sum())
    excess = sorted(seen[1], key=lambda w: (2 * rate * seen[0][w] - seen[1][w], w))[:2 * LANDMARKS // 3]
    marks = list(dict.fromkeys(excess + sorted(seen[0], key=lambda w: (-seen[0][w], w))[:LANDMARKS // 3]))

    model = ToxicityModel(marks)
    values, vectors = np.linalg.eigh(model.likeness(marks))
    nystrom = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])

    words = sorted(seen[0].keys() | seen[1].keys(), key=lambda w: (-seen[0][w] - seen[1][w], w))[:MAX_WORDS]
    # Words that only toxic documents use are also shown with a character put in.
    bent = [(w[:i] + "x" + w[i:], seen[1][w]) for w in excess if seen[1][w] > 2 and not seen[0][w]
            for i in range(2, len(w) - 1)]
    shown = words + [w for w, _ in bent]
    x = np.concatenate([(model.likeness(shown[lo:lo + 2000]) @ nystrom).astype(np.float32) for lo in range(0, len(shown), 2000)])
    x = np.insert(x, x.shape[1], 1, axis=1)
    clean, bad = (np.array([seen[k][w] for w in words], float) for k in (0, 1))
    bad = np.append(bad, [n / 4 for _, n in bent])
    # Where the texts hold too many toxic ones, harmless uses of a word count for more: as
    # in all documents, but never as if less than a tenth were toxic.
    clean *= max(1, min(weight[labels == 0].mean() / weight[labels == 1].mean(), 9 * rate))
    rows = np.concatenate([np.flatnonzero(clean), np.flatnonzero(bad)])
    y = np.repeat([0.0, 1.0], [np.count_nonzero(clean), np.count_nonzero(bad)])
    counts = np.concatenate([clean[clean > 0], bad[bad > 0]])
    theta = _newton(x[rows], y, counts, True, np.append(np.full(x.shape[1] - 1, PENALTY), 1e-6), np.zeros(x.shape[1]))
    model.theta = np.append(nystrom @ theta[:-1], theta[-1])
    held = np.flatnonzero(~learn)
    table = WordRows(model.margins)
    z = np.array([model.features(next(table.of([words_of(texts[i])]))) for i in held])
    model.calibration = _newton(z, labels[held], weight[held], False, np.full(4, 0.3), PRIOR)
    return model


def _scorer(model: bytes) -> tuple[ToxicityModel, WordRows]:
    own = pickle.loads(model)
    bare = WordRows(own.margins)
    return own, WordRows(lambda words: next(bare.of([[*map(letters_of, words)]])))


def toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> F.Column:
    """A column for ``docs (doc_id, text)`` with each text's probability of being toxic.

    Learns from at most ``max_docs`` documents of either kind in ``labels (doc_id, toxic)``,
    which holds 0, 1 or null (skipped).  Null and empty texts have no words and get the
    probability that fits a document without insults."""
    rows = labelled_texts(docs, labels.where("toxic in (0, 1)").selectExpr("doc_id", "toxic as label"), max_docs, MAX_CHARS)
    model = fit([r.text for r in rows], [r.label for r in rows], [r.weight for r in rows])
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, words = keep_latest(_scorer, packed.value)
        return pa.array([own.score(r) for r in words.of(map(words_of, strings(texts)))], pa.float64())

    return score("text")


def score_documents(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; see :func:`toxicity`.  Repeated rows
    each get their own, other columns are ignored."""
    return docs.select("doc_id", toxicity(docs, labels, max_docs).alias("score"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(docs, labels) < threshold)
