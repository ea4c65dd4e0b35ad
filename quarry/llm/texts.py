"""Helpers shared by the text operators: Arrow columns as bytes, memory of words met, and
samples of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Entries in one generation of a Memo; a Python worker keeps two at most.
MEMO_SIZE = 100_000


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, remembered for the keys used most recently.

    Words repeat within a corpus, so most need their costly treatment only once.  A full
    memo keeps one older generation; forgetting costs time and changes no result."""

    def __init__(self, compute: Callable[[Hashable], object], size: int = MEMO_SIZE):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: Hashable) -> object:
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_latest: dict = {}


def keep_latest(make: Callable, *args: Hashable) -> object:
    """``make(*args)``, remembered until something else is asked for.

    A Python worker serves one operator after another.  What it keeps between batches is
    remembered here, so that it holds only the latest operator's model and words."""
    if (make, args) not in _latest:
        _latest.clear()
        _latest[make, args] = make(*args)
    return _latest[make, args]


def strings(texts: pa.Array) -> Iterator[str]:
    """Every text, one at a time; null gives an empty one."""
    return (t.as_py() or "" for t in texts)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text, one at a time; null gives no bytes."""
    return (t.as_py() or b"" for t in texts.cast(pa.binary()))


class WordRows(dict):
    """Packed rows of figures for words, worked out for many new words at once.

    ``compute(words)`` gives the rows of new words.  Rows are remembered as in a
    :class:`Memo`, with one generation."""

    def __init__(self, compute: Callable[[list], np.ndarray], size: int = 2 * MEMO_SIZE):
        super().__init__()
        self.compute, self.size = compute, size

    def of(self, documents: Iterable[list], group_words: int = 50_000) -> Iterator[np.ndarray]:
        """One array of rows for each list of words.  Documents are taken as they are needed,
        until a group has ``group_words``."""
        group, n = [], 0
        for words in documents:
            group.append(words)
            n += len(words)
            if n >= group_words:
                yield from self._of_group(group)
                group, n = [], 0
        yield from self._of_group(group)

    def _of_group(self, group: list[list]) -> Iterator[np.ndarray]:
        new = set().union(*group).difference(self)
        if len(self) + len(new) > self.size:
            self.clear()
            new = set().union(*group)
        if new:
            words = sorted(new)
            rows = self.compute(words)
            self.shape, self.dtype = rows.shape[1:], rows.dtype
            self.update(zip(words, map(bytes, np.ascontiguousarray(rows))))
        for words in group:
            packed = b"".join(map(self.__getitem__, words))
            yield np.frombuffer(packed, self.dtype).reshape(-1, *self.shape) if words else self.empty()

    def empty(self) -> np.ndarray:
        return self.compute([])


def labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int) -> list:
    """``(text, label, weight)`` of at most ``max_docs`` rows of ``docs`` for each value of
    ``label`` in ``labels (doc_id, label)``: a bounded sample to fit a model on, in which
    rare labels keep their documents.  ``weight`` is how many labelled documents of its
    kind a row stands for.

    The documents are chosen by a hash of their id, among those of up to ``max_chars``
    characters, and are the same ones in every run."""
    lengths = docs.select("doc_id").where((F.length("text") <= max_chars) & (F.length("text") > 0))
    known = labels.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).join(lengths, "doc_id", "left_semi")
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    # Only about twice as many ids as needed have a hash this low, so few are left to rank.
    order = F.xxhash64("doc_id")
    low = (order / 2.0 ** 64 + 0.5) * F.col("size") < 2 * max_docs + 100
    rank = F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id"))
    chosen = (known.join(F.broadcast(sizes), "label").where(low).withColumn("rank", rank).where(F.col("rank") <= max_docs)
              .select("doc_id", "label", (F.col("size") / F.least("size", F.lit(max_docs))).alias("weight")))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text")
    return rows.drop("doc_id").collect()
