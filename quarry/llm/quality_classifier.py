"""Document quality on a graded scale, by ordinal regression over hashed text.

One set of weights places a document on a line, and ordered thresholds cut the line into
grades.  The grades share what they have in common, so rare ones need few ratings.
"""

from __future__ import annotations

import pickle
import re
import zlib
from itertools import tee
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import Memo, WordRows, keep_latest, labelled_texts, strings

BUCKETS = 4096
MAX_DOCS = 3000         # rated documents to learn from for each grade
MAX_CHARS = 20_000      # and how long they may be
STEPS = 400
SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "a"), (re.compile(r"\d+"), "0"))


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


def buckets_of(word: str) -> tuple[int, int]:
    """Where a word counts: by itself, and by its shape, as ``A!`` for ``STOP!!``."""
    shape = word
    for pattern, sign in SHAPES:
        shape = pattern.sub(sign, shape)
    return _bucket(word.lower()), _bucket("shape " + re.sub(r"(.)\1+", r"\1", shape))


def vector(words: list[str], buckets: Memo) -> np.ndarray:
    """The share of each bucket in a text, and of words that repeat the word before."""
    out = np.zeros(BUCKETS, np.float32)
    if words:
        np.add.at(out, np.array([*map(buckets.__getitem__, words)]).ravel(), 1 / len(words))
        out[_bucket("repeat of the word before")] += sum(map(eq, words, words[1:])) / len(words)
    return out


class OrdinalModel:
    """``P(grade > k)`` is the logistic function of ``weights * x - thresholds[k]``."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def rows(self, words: list[str]) -> np.ndarray:
        """What each word adds to its text's place on the line."""
        at = np.array([buckets_of(w) for w in words], np.int64).reshape(-1, 2)
        return self.weights[at].sum(axis=1).astype(np.float32)

    def place(self, words: list[str], rows: np.ndarray) -> float:
        if not words:
            return 0.0
        repeats = sum(map(eq, words, words[1:])) * self.weights[_bucket("repeat of the word before")]
        return float(rows.sum(dtype=float) + repeats) / len(words)

    def above(self, places: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each place and threshold."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(places, float)[:, None] - self.thresholds, -30, 30)))


def fit(texts: list[str], grades: list[int], weights: list[float] | None = None) -> OrdinalModel:
    """Learns from rated texts, grades counting from 0, by gradient steps on the likelihood.

    ``weights`` say how many documents each text stands for (by default all the same).
    Thresholds stay in order since each is the one before plus a positive step.  Without
    ratings every grade is taken to be 0 of 2."""
    top = max(max(grades, default=1), 1)
    buckets = Memo(buckets_of)
    x = np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(texts):
        x[i] = vector(text.split(), buckets)
    y = np.array(grades, int)
    weight = np.ones(len(y)) if weights is None else np.array(weights) * len(y) / max(sum(weights), 1e-9)
    share = [(weight[y > k].sum() + 1) / (len(y) + 2) for k in range(top)]
    start = np.maximum.accumulate([np.log((1 - s) / s) + 1e-3 * k for k, s in enumerate(share)])
    theta = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, spread = np.zeros(len(theta)), np.zeros(len(theta))
    for step in range(1, STEPS + 1 if len(y) else 1):
        cuts = np.concatenate([[-np.inf], theta[BUCKETS] + np.cumsum([0, *np.exp(theta[BUCKETS + 1:])]), [np.inf]])
        place = x @ theta[:BUCKETS].astype(np.float32)
        low, high = (1 / (1 + np.exp(-np.clip(cuts[y + i] - place, -30, 30))) for i in (0, 1))
        low, high = np.where(y == 0, 0, low), np.where(y == top, 1, high)
        chance = np.maximum(high - low, 1e-9)
        slopes = np.stack([low * (1 - low), high * (1 - high)]) * weight / chance      # by the lower and upper cut
        gradient = np.zeros(len(theta))
        gradient[:BUCKETS] = (slopes[1] - slopes[0]).astype(np.float32) @ x / len(y) + 1e-5 * theta[:BUCKETS]
        by_cut = (np.bincount(y, slopes[0], top + 1)[1:] - np.bincount(y, slopes[1], top + 1)[:-1]) / len(y)
        gradient[BUCKETS] = by_cut.sum()
        gradient[BUCKETS + 1:] = by_cut[::-1].cumsum()[::-1][1:] * np.exp(theta[BUCKETS + 1:])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(theta[:BUCKETS], theta[BUCKETS] + np.cumsum([0, *np.exp(theta[BUCKETS + 1:])]))


def _scorer(model: bytes) -> tuple[OrdinalModel, WordRows]:
    own = pickle.loads(model)
    return own, WordRows(own.rows)


def grade_documents(docs: DataFrame, ratings: DataFrame, good_grade: int = 1, max_docs: int = MAX_DOCS) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability)`` for every row of ``docs (doc_id, text)``.

    Learns from at most ``max_docs`` documents of each grade in ``ratings (doc_id, grade)``,
    with grades from 0 up (null: not rated).  ``tail_probability`` is that of ``good_grade`` or
    better.  Null and empty texts stand at 0 on the line, where no word speaks for or
    against them.  Other columns are ignored, repeated rows each get their own."""
    rows = labelled_texts(docs, ratings.where("grade >= 0").selectExpr("doc_id", "grade as label"), max_docs, MAX_CHARS)
    model = fit([r.text for r in rows], [r.label for r in rows], [r.weight for r in rows])
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    @F.arrow_udf("expected_grade:double, tail_probability:double")
    def grade(texts: pa.Array) -> pa.Array:
        own, words = keep_latest(_scorer, packed.value)
        split, again = tee(map(str.split, strings(texts)))
        above = own.above([own.place(w, r) for w, r in zip(split, words.of(again))])
        tail = above[:, good_grade - 1] if 0 < good_grade <= above.shape[1] else np.full(len(above), float(good_grade <= 0))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(tail)], ["expected_grade", "tail_probability"])

    return docs.select("doc_id", grade("text").alias("graded")).select("doc_id", "graded.*")
