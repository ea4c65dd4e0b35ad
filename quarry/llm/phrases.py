"""Phrases whose words stand together more often than chance explains.

Every place where a word stands starts a suffix: that word and those after it.  Sorting all
suffixes brings equal beginnings together, and the size of such a group is how often its
phrase occurs.  Spark deals the suffixes out in order; each task then sorts its own by
multikey quicksort, a word at a time, and gives up groups that are too small.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_output_dir

LONGEST = 5                    # words of a phrase
SUFFIXES_PER_TASK = 500_000
SLICE_BYTES = 2 << 20          # text whose words are looked at together

# Pairs of words are first counted roughly, many pairs to a place.  There is a place for every
# so many words of the corpus, up to a bound that keeps the counts small enough for a task.
WORDS_PER_PLACE = 16
MOST_PLACES = 1 << 26
PART = 4096                    # places whose counts are added up together

# Between the words of a suffix.  Nothing sorts before it: words write bytes 0 and 1 as two.
JOINT = "\0"
ESCAPES = (("\1", "\1\2"), ("\0", "\1\1"))

# What a byte of a text is: part of a word (0), a gap between words (1) or the end of a piece (2).
KINDS = np.zeros(256, np.uint8)
KINDS[[*b" \t"]] = 1
KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class _Words:
    """The words of some texts: ``ids`` in order, the ``distinct`` words that they number in
    ascending order, and ``piece``, which tells the stretches apart that phrases don't cross."""

    def __init__(self, texts: pa.LargeBinaryArray):
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        kinds = KINDS[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[ends - ends[0]] = True
        begins = begins[:-1]
        inside = kinds == 0
        after_gap = np.ones(len(data), bool)
        after_gap[1:] = ~inside[:-1]
        starts = np.flatnonzero(inside & (begins | after_gap))
        self.piece = np.searchsorted(np.flatnonzero(begins | (kinds == 2)), starts, "right")
        letters = np.cumsum(inside)
        offsets = np.append(letters[starts] - 1, letters[-1:] if len(starts) else 0)
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LOWER[data[inside]])]).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.ids = rank[coded.indices.to_numpy()]
        self.distinct = coded.dictionary.take(pa.array(order))
        for char, escape in ESCAPES:
            self.distinct = pc.replace_substring(self.distinct, char, escape)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """The words of all texts ``(lang, text)``, in slices of one language and bounded size."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column("text").filter(pc.equal(langs.indices, i)).cast(pa.large_binary())
            size = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
            cuts = [0, *np.flatnonzero(np.diff(size)) + 1, len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                yield lang, _Words(texts.slice(start, end - start))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _slices(batches):
        times = np.bincount(words.ids, minlength=len(words.distinct))
        yield pa.record_batch({"lang": pa.array([lang] * len(times), pa.string()), "word": words.distinct.cast(pa.string()),
                               "times": pa.array(times, pa.int64())})


def _pairs(lang: str, words: _Words, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word with the next one, and whether a phrase may hold both."""
    hashes = np.array([zlib.crc32(f"{lang}{JOINT}{w}".encode()) for w in words.distinct.to_pylist()], np.uint64)[words.ids]
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.int64) % places, words.piece[:-1] == words.piece[1:]


def _count_pairs(places: int, min_count: int) -> Callable:
    """Counts the pairs of a task's words in ``places``, up to ``min_count``, which is all that
    matters; parts without any are left out.

    A larger corpus has more places, of which one task fills no more than before.  The counts
    are compressed, so that the empty ones between take little room."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(places, np.min_scalar_type(min_count))
        for lang, words in _slices(batches):
            place, together = _pairs(lang, words, places)
            found, times = np.unique(place[together], return_counts=True)
            counts[found] = np.minimum(counts[found] + times, min_count)
        parts = counts.reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        for some in np.array_split(used, len(used) // 1000 + 1):
            packed = [pa.compress(parts[i].tobytes(), "zstd", asbytes=True) for i in some]
            yield pa.record_batch({"part": pa.array(some, pa.int64()), "counts": pa.array(packed, pa.binary())})

    return count


def _frequent_places(min_count: int) -> Callable:
    """Adds up the counts of each part and marks the places with ``min_count`` pairs or more."""
    kind = np.min_scalar_type(min_count)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for part, counts in (row for b in batches for row in zip(b.column("part").to_pylist(), b.column("counts"))):
            more = np.frombuffer(pa.decompress(counts.as_py(), PART * kind.itemsize, "zstd"), kind)
            sums[part] = np.minimum(sums.get(part, 0) + more.astype(np.int64), min_count)
        yield pa.record_batch({"part": pa.array([*sums], pa.int64()),
                               "bits": pa.array([np.packbits(n >= min_count).tobytes() for n in sums.values()], pa.binary())})

    return mark


def _frequent_pairs(texts: DataFrame, n_words: int, min_count: int) -> np.ndarray:
    """A bitmap of the places that ``min_count`` pairs or more share.  A frequent pair's place is
    always among them; a rare pair's may be, which only means more suffixes to sort."""
    places = max(PART, min(MOST_PLACES, 1 << (n_words // WORDS_PER_PLACE).bit_length()))
    parts = texts.mapInArrow(_count_pairs(places, min_count), "part long, counts binary").repartition("part").mapInArrow(
        _frequent_places(min_count), "part long, bits binary").collect()
    bitmap = np.zeros((places // PART, PART // 8), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _suffixes(frequent: Broadcast) -> Callable:
    """Makes the suffixes that begin with a frequent pair, each as its language and 2 to
    ``LONGEST`` words, up to the first rare pair.  Equal ones in a slice are counted at once,
    so copied texts don't multiply them."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent.value
        for lang, words in _slices(batches):
            place, together = _pairs(lang, words, 8 * len(bitmap))
            goes_on = together & (bitmap[place >> 3] >> (7 - (place & 7)) & 1 > 0)
            reach, columns = np.ones(len(words.ids), bool), [words.ids]
            for k in range(1, LONGEST):
                follows = np.zeros(len(words.ids), bool)
                follows[:-k] = reach[:-k] & goes_on[k - 1:]
                column = np.full(len(words.ids), -1, np.int32)
                column[follows] = words.ids[np.flatnonzero(follows) + k]
                reach = follows
                columns.append(column)
            table = np.stack(columns)[:, columns[1] >= 0]
            if not table.size:
                continue
            table = table[:, np.lexsort(table[::-1])]
            new = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0)))
            parts = [words.distinct.take(pa.array(c, mask=c < 0)) for c in table[:, new]]
            lang_, joint = (pa.scalar(v, pa.large_string()) for v in (lang, JOINT))
            texts = pc.binary_join_element_wise(lang_, *parts, joint, null_handling="skip")
            yield pa.record_batch({"suffix": texts.cast(pa.string()), "times": pa.array(np.diff(np.append(new, table.shape[1])), pa.int64())})

    return suffixes


def _groups(min_count: int) -> Callable:
    """Counts the phrases that suffixes begin with, for suffixes dealt out in order.

    Groups below ``min_count`` are given up, except those that may go on in the task before
    or after: they hold the first or last suffix of this one and are added up later."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema({"suffix": pa.string(), "times": pa.int64()})).combine_chunks()
        if not len(table):
            return
        suffixes = pa.concat_arrays(table["suffix"].chunks).cast(pa.large_string())
        times = table["times"].to_numpy()
        split = pc.split_pattern(suffixes, JOINT)
        sizes = pc.list_value_length(split).to_numpy()
        words = np.full((LONGEST + 2, len(suffixes)), -1, np.int32)
        row = np.repeat(np.arange(len(sizes)), sizes)
        words[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = split.flatten().dictionary_encode().indices
        edge = np.zeros(len(suffixes), bool)
        for end in pc.min_max(suffixes).values():
            edge[pc.index(suffixes, end).as_py()] = True

        found = []
        todo = [(np.arange(len(suffixes)), 0)]
        while todo:   # a group's suffixes agree in their first 'depth' words
            group, depth = todo.pop()
            if times[group].sum() < min_count and not edge[group].any():
                continue
            word = words[depth][group]
            pivot = word[len(word) // 2]
            todo += [(part, depth) for part in (group[word < pivot], group[word > pivot]) if len(part)]
            if pivot >= 0:
                same = group[word == pivot]
                if depth > 1:
                    found.append((same[0], depth, times[same].sum()))
                todo.append((same, depth + 1))
        phrases = [JOINT.join(suffixes[int(at)].as_py().split(JOINT)[:depth + 1]) for at, depth, _ in found]
        yield pa.record_batch({"phrase": pa.array(phrases, pa.string()), "times": pa.array([int(n) for *_, n in found], pa.int64())})

    return groups


def count_phrases(docs: DataFrame, folder: str, min_count: int = 100) -> None:
    """Counts the phrases of 1 to ``LONGEST`` words in ``docs (text, lang)`` that occur
    ``min_count`` times or more in their language, below the new folder ``folder``.

    - ``words (lang, word, times)``: every word.
    - ``phrases (phrase, times)``: the frequent phrases, each as its language and words
      with ``JOINT`` between them.

    Only suffixes that begin with a frequent pair are written and dealt out.  They are dealt
    out by all their words, so that even a very common beginning is spread over many tasks."""
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    for char, escape in ESCAPES:
        lang = F.replace(lang, F.lit(char), F.lit(escape))
    texts = docs.select(lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(_count_words, "lang string, word string, times long").groupBy("lang", "word").agg(
        F.sum("times").alias("times")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_words = words.agg(F.sum("times")).first()[0] or 0
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, n_words, min_count))
    texts.mapInArrow(_suffixes(frequent), "suffix string, times long").write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    tasks = suffixes.count() // SUFFIXES_PER_TASK + 1
    longer = suffixes.repartitionByRange(tasks, "suffix").mapInArrow(_groups(min_count), "phrase string, times long")
    single = words.where(F.col("times") >= min_count).select(F.concat("lang", F.lit(JOINT), "word").alias("phrase"), "times")
    longer.groupBy("phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).unionByName(
        single).write.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words in each language of ``docs (text, lang)``:
    ``(lang, rank, phrase, a, l, r, n, score)``.

    Letters A-Z are lower-cased, words stand between blanks and phrases end at punctuation and
    line ends.  A phrase found ``a`` times in ``n`` words is cut where its parts, found ``l``
    and ``r`` times, explain it best; its score is how many thousandths of the expected
    number of times it occurs.  Phrases that only occur inside a longer one are left out.

    A null text has no words, and texts without a language are taken together as 'und'.
    Repeated rows count each time.  No documents, or no frequent phrases, give no rows."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "phrases")
    count_phrases(docs, folder, min_count)
    counts = spark.read.parquet(f"{folder}/phrases")
    totals = spark.read.parquet(f"{folder}/words").groupBy("lang").agg(F.sum("times").alias("n"))

    def joined(start: int | F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("parts", start, size), JOINT)

    size = F.size("parts") - 1
    lang = F.get("parts", F.lit(0)).alias("lang")
    phrases = counts.select("phrase", F.col("times").alias("a"), F.split("phrase", JOINT).alias("parts")).where(size > 1)
    cuts = phrases.select("phrase", "a", lang, "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "phrase", "a", "lang", "k", joined(1, F.col("k") + 1).alias("left"),
        F.concat_ws(JOINT, "lang", joined(F.col("k") + 2, size)).alias("right"))
    scored = (cuts.join(counts.select(F.col("phrase").alias("left"), F.col("times").alias("l")), "left")
              .join(counts.select(F.col("phrase").alias("right"), F.col("times").alias("r")), "right").join(totals, "lang"))
    exact = {c: f"cast({c} AS decimal(19,0))" for c in "alrn"}
    score = F.expr("(1000 * {a} * {n}) DIV ({l} * {r})".format(**exact))
    best = scored.groupBy("phrase", "lang", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Whatever contains a phrase is at most as frequent, so one more word shows all there is.
    inner = phrases.where(size > 2).select("a", F.explode(F.array(
        joined(1, size), F.concat_ws(JOINT, lang, joined(3, size)))).alias("phrase"))
    own = best.join(inner.groupBy("phrase").agg(F.max("a").alias("inside")), "phrase", "left").where(
        F.coalesce(F.col("inside") < F.col("a"), F.lit(True)))

    shown, language = F.replace(F.substr("phrase", F.length("lang") + 2), F.lit(JOINT), F.lit(" ")), F.col("lang")
    for char, escape in reversed(ESCAPES):
        shown, language = (F.replace(c, F.lit(escape), F.lit(char)) for c in (shown, language))
    rows = own.select(language.alias("lang"), shown.alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
