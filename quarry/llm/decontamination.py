"""Benchmark decontamination: passages of benchmark items that occur in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import keep_latest, utf8

SHINGLE_WORDS = 3
# Benchmark words (one for each word of each window) that tasks keep in memory at a time,
# about 40 bytes each.  A larger benchmark is searched for in several passes.
BLOCK_WORDS = 5_000_000

# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
_LETTERS = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


class WindowIndex:
    """The windows of some benchmark items, with the shingles by which they are found.

    A window is ``window`` consecutive words of an item, or all words of a shorter item.
    It can only occur where all its shingles (``SHINGLE_WORDS`` consecutive words) occur,
    so a single one, the rarest in the corpus, is enough to find every candidate."""

    def __init__(self, items: Iterable[tuple[object, bytes]], window: int):
        owners: dict[tuple[bytes, ...], set] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(min(len(words), 1), len(words) - window + 1)):
                owners[tuple(words[i:i + window])].add(item)
        self.ids = {w: i for i, w in enumerate(sorted({w for key in owners for w in key}))}
        self.items = [sorted(o for o in own if o is not None) for own in owners.values()]
        self.sizes = np.array([*map(len, owners)], np.int64)
        self.words = np.full((len(owners), window), -1, np.int64)
        for i, key in enumerate(owners):
            self.words[i, :len(key)] = [self.ids[w] for w in key]
        # All shingles of all windows: the window, where in it, and the shingle's number.
        # Windows too short for a whole shingle are one shingle of their own length.
        self.lengths = np.minimum(self.sizes, SHINGLE_WORDS)
        counts = self.sizes - self.lengths + 1
        self.owner = np.repeat(np.arange(len(owners)), counts)
        self.offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = np.zeros(len(self.owner), np.int64)
        for n in range(1, SHINGLE_WORDS + 1):
            own = np.flatnonzero(self.lengths[self.owner] == n)
            rows = self.words[self.owner[own][:, None], self.offset[own][:, None] + np.arange(n)]
            keys[own] = self._numbers(rows.T)
        self.shingles, self.shingle = np.unique(keys, return_inverse=True)

    def _numbers(self, columns: np.ndarray) -> np.ndarray:
        """One number for the shingle that stands in each row of ``columns``; -1 where a
        word is none of the benchmark's.  Shingles of different lengths never share one."""
        out = np.zeros(len(columns[0]), np.int64)
        for c in columns:
            out = out * (len(self.ids) + 1) + c + 1
        return np.where(np.min(columns, axis=0) < 0, -1, out)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The benchmark's number for each word, -1 for other words."""
        return np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))

    def occurrences(self, ids: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in a document which of the sorted ``shingles`` stand."""
        at, found = [], []
        for n in np.unique(self.lengths):
            if len(ids) >= n:
                keys = self._numbers([ids[i:len(ids) - n + 1 + i] for i in range(n)])
                known = np.flatnonzero(keys >= 0)
                spot = np.minimum(np.searchsorted(shingles, keys[known]), len(shingles) - 1)
                match = shingles[spot] == keys[known]
                at.append(known[match])
                found.append(spot[match])
        empty = [np.empty(0, np.int64)]
        return np.concatenate(at + empty), np.concatenate(found + empty)

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keeps each window's rarest shingle, by the corpus' counts, as its only key."""
        order = np.lexsort((self.offset, counts[self.shingle], self.owner))
        first = order[np.unique(self.owner[order], return_index=True)[1]]
        by_shingle = first[np.argsort(self.shingle[first], kind="stable")]
        self.key_window, self.key_offset = self.owner[by_shingle], self.offset[by_shingle]
        used, self.key_start, self.key_count = np.unique(self.shingle[by_shingle], return_index=True, return_counts=True)
        self.keys = self.shingles[used]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words of a document lie in an occurrence of a window, and whose they are."""
        ids = self.numbers(words)
        edges = np.zeros(len(ids) + 1, np.int64)
        at, key = self.occurrences(ids, self.keys)
        items: set = set()
        for lo in range(0, len(at), 10_000):
            n = self.key_count[key[lo:lo + 10_000]]
            entry = np.repeat(self.key_start[key[lo:lo + 10_000]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            window = self.key_window[entry]
            start = np.repeat(at[lo:lo + 10_000], n) - self.key_offset[entry]
            fits = (start >= 0) & (start + self.sizes[window] <= len(ids))
            window, start = window[fits], start[fits]
            same = np.ones(len(window), bool)
            for i in range(self.words.shape[1]):
                inside = i < self.sizes[window]
                same &= ~inside | (ids[np.minimum(start + i, len(ids) - 1)] == self.words[window, i])
            window, start = window[same], start[same]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + self.sizes[window], -1)
            for w in np.unique(window):
                items.update(self.items[w])
        return np.cumsum(edges[:-1]) > 0, items


def _search_index(items: tuple, window: int, counts: bytes) -> WindowIndex:
    index = WindowIndex(items, window)
    index.keep_rarest(np.frombuffer(counts, np.int64))
    return index


def _search_block(docs: DataFrame, items: tuple, window: int) -> F.Column:
    """A column for ``docs`` with ``n_words``, ``spans`` and ``item_ids`` for some items."""
    context = docs.sparkSession.sparkContext
    block = context.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = keep_latest(WindowIndex, block.value, window)
        total = np.zeros(len(index.shingles), np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(index.occurrences(index.numbers(words_of(text)), index.shingles)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    counts = np.zeros(len(WindowIndex(items, window).shingles), np.int64)
    if len(counts):
        for row in docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect():
            counts[row.shingle] = row.n
    rarity = context.broadcast(counts.tobytes())

    @F.arrow_udf("n_words:long, spans:array<struct<start:int,end:int>>, item_ids:array<string>")
    def search(texts: pa.Array) -> pa.Array:
        index = keep_latest(_search_index, block.value, window, rarity.value) if rarity.value else None
        out = []
        for text in utf8(texts):
            words = words_of(text)
            hit, found = index.search(words) if index else (np.zeros(len(words), bool), ())
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
            out.append((len(words), [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])], sorted(map(str, found))))
        n, spans, ids = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(ids, pa.list_(pa.string()))], ["n_words", "spans", "item_ids"])

    return search("text")


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> list[tuple]:
    """The benchmark's items in blocks of about ``block_words`` words, at least one."""
    blocks, size = [[]], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = (row.text or "").encode()
        more = window * len(words_of(text))
        if blocks[-1] and size + more > block_words:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item_id, text))
        size += more
    return [tuple(b) for b in blocks]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      block_words: int = BLOCK_WORDS) -> F.Column:
    """A column for ``docs (doc_id, text)`` with the benchmark passages in each text.

    Items come from ``benchmark (item_id, text)``.  The column is a struct of ``n_words``;
    ``spans``, from which word up to which other word the text repeats windows of items,
    joined where they overlap; and ``item_ids``, the sorted items, as strings, with a
    window that occurs.

    The join is prefix-filtered: a first pass over all documents counts the benchmark's
    shingles, and each window is then looked up by its rarest shingle alone, tested for
    fitting between the document's ends, and compared word by word.  Only the benchmark is
    sent to the tasks, in blocks of about ``block_words`` words that are counted and
    searched for one after the other, so no task holds more than that in one piece.

    A null text has no words.  Items without words find nothing; those with a null
    ``item_id`` mark words but are not listed.  Repeated items count once."""
    first, *more = [_search_block(docs, b, window) for b in _blocks(benchmark, window, block_words)]
    if not more:
        return first

    @F.arrow_udf("n_words:long, spans:array<struct<start:int,end:int>>, item_ids:array<string>")
    def joined(*found: pa.Array) -> pa.Array:
        out = []
        for parts in zip(*(f.to_pylist() for f in found)):
            spans: list[dict] = []
            for s in sorted((s for p in parts for s in p["spans"]), key=lambda s: s["start"]):
                if spans and s["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                else:
                    spans.append(s)
            out.append({"n_words": parts[0]["n_words"], "spans": spans,
                        "item_ids": sorted({i for p in parts for i in p["item_ids"]})})
        return pa.array(out, found[0].type)

    return joined(first, *more)


def covered_words(found: F.Column) -> F.Column:
    """How many words the spans in a column of :func:`benchmark_overlap` cover."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(found: F.Column, one_in: int = 20) -> F.Column:
    """True where spans cover at least one word, and one word in ``one_in`` or more."""
    return (covered_words(found) > 0) & (covered_words(found) * one_in >= found["n_words"])


def drop_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    return docs.where(~contaminated(benchmark_overlap(docs, benchmark)))
