"""Quality rules for documents, as a cascade that stops at the first rule which rejects."""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import utf8

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
SAMPLE_DOCS = 2000


class Document:
    """One text with the figures that rules ask for, each worked out when first needed."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        """Characters in words; of a character's UTF-8 bytes one is no continuation byte."""
        letters = np.frombuffer(self.text.translate(None, SPACE), np.uint8)
        return int(np.count_nonzero(letters & 0xC0 != 0x80))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of three that stand in the text twice or more, the first included."""
        n = len(self.words)
        if n < 4:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.fromiter(map(seen.setdefault, self.words, count()), np.int64, n)
        pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
        _, run, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
        twice = times[run] > 1
        hit = np.zeros(n, bool)
        for i in range(3):
            hit[i:n - 2 + i] |= twice
        return int(np.count_nonzero(hit))

    @cached_property
    def base_failed(self) -> bool:
        return len(self.words) < 50 or 100 * self.n_repeat_words > 50 * len(self.words)


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a document breaks the rule; it never depends on other rules."""

    name: str
    rejects: Callable[[Document], bool]


_CAPITALS = re.compile(rb"[A-Z]+")
_SMALL = re.compile(rb"[a-z]+")


def _letters(pattern: re.Pattern, text: bytes) -> int:
    return sum(map(len, pattern.findall(text)))


RULES = (
    Rule("a symbol for every fifth word or more", lambda d: 5 * d.n_symbols >= len(d.words)),
    Rule("over half of the lines repeat earlier ones", lambda d: 2 * d.n_dup_lines > len(d.lines)),
    Rule("words of under 2 or over 15 characters on average",
         lambda d: not 2 * len(d.words) <= d.word_chars <= 15 * len(d.words)),
    Rule("over 40% of the letters are capitals",
         lambda d: 6 * _letters(_CAPITALS, d.text) > 4 * _letters(_SMALL, d.text)),
    Rule("an exclamation mark for every fifth word or more", lambda d: 5 * d.text.count(b"!") >= len(d.words)),
    Rule("one word makes up over 30% of the text",
         lambda d: 10 * max(Counter(d.words).values(), default=0) > 3 * len(d.words)),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[int]:
    """The positions of ``rules`` in the order that rejects most for the time spent.

    Every rule is run on about ``sample_docs`` documents, in the tasks that hold them, to
    measure its seconds and its rejections.  The order changes how long the cascade takes,
    never what it decides."""

    def measure(batches):
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for i, rule in enumerate(rules):
                    doc = Document(text)
                    doc.words, doc.lines
                    began = time.perf_counter()
                    rejected[i] += bool(rule.rejects(doc))
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(spent), pa.array(rejected)],
                                         ["rule", "spent", "rejected"])

    figures = (docs.select("text").limit(sample_docs).mapInArrow(measure, "rule long, spent double, rejected long")
               .groupBy("rule").agg((F.sum("rejected") / (F.sum("spent") + 1e-9)).alias("gain")).collect())
    gain = {r.rule: r.gain for r in figures}
    return sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))


FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> F.Column:
    """A column for ``docs`` with each text's figures and verdict, a struct of ``FIGURES``.

    A text fails at once with under 50 words or when over half of its words stand in
    repeated runs of three.  The others go through ``rules``, in the order that
    :func:`order_rules` finds on a sample, up to the first that rejects; ``kept`` is true
    if none does.  Null and empty texts have no words and fail."""
    order = order_rules(docs, rules, sample_docs)

    @F.arrow_udf(FIGURES)
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            d = Document(text)
            kept = not d.base_failed and not any(rules[i].rejects(d) for i in order)
            rows.append((len(d.words), d.word_chars, d.n_symbols, d.n_dup_lines, d.n_repeat_words, d.base_failed, kept))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [f.split()[0] for f in FIGURES.split(", ")])

    return judge("text")


def document_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the columns of ``FIGURES`` for every row of ``docs (doc_id, text)``;
    other columns are ignored, repeated rows each get their own."""
    return docs.select("doc_id", apply_rules(docs, rules).alias("quality")).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    return docs.where(apply_rules(docs, rules)["kept"])
