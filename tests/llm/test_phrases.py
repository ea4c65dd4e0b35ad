"""Phrase mining against a plain count of all phrases; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from quarry.llm import phrases


def plain(docs, min_count, top):
    """Every phrase counted and compared with every other."""
    rows = []
    for lang in {lang or "und" for _, lang in docs}:
        counts, n = Counter(), 0
        for text, own in docs:
            if (own or "und") != lang:
                continue
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and 100 * b >= 100 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        found.sort(key=lambda r: (r[0], r[1], r[2].encode()))
        rows += [(lang, i + 1, p, -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(found[:top])]
    return sorted(rows)


@pytest.fixture()
def documents():
    rng = random.Random(3)
    common = ["the", "The", "of", "new", "york", "city", "x\x01", "\x00", "\x01\x02", "é", "É", "a-b", "日本"]
    text = lambda n: "".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))
    docs = [(text(rng.randrange(60)), rng.choice(["en", "en", "de", None])) for _ in range(120)]
    docs += [("machine learning is fun " * 40, "en")] * 8 + [(None, "en"), ("", "de"), ("...", "fr"), ("end", "en"), ("start", "en")]
    return docs + [("one two three four five six seven " * 30, "long")]


@pytest.mark.parametrize("per_task", [500_000, 40])
def test_collocations_match_a_plain_count(spark, documents, monkeypatch, per_task):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", per_task)   # 40: groups go on from task to task
    docs = spark.createDataFrame(documents, "text string, lang string").repartition(5)
    got = phrases.collocations(docs, min_count=10, top=50)
    assert sorted(map(tuple, got.collect())) == plain(documents, 10, 50)


def test_long_texts_are_taken_in_slices(spark, documents, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    batch = spark.createDataFrame(documents, "text string, lang string").fillna("").toArrow().combine_chunks().to_batches()
    slices = [*phrases._slices(iter(batch))]
    assert len(slices) > 20
    assert sum(len(w.ids) for _, w in slices) == sum(len(re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", t or "")) for t, _ in documents)


@pytest.mark.parametrize("docs", [[], [(None, None)], [("few words", "en")]])
def test_no_frequent_phrases(spark, docs):
    table = spark.createDataFrame(docs, "text string, lang string")
    assert phrases.collocations(table).collect() == []


def test_counts_of_a_task_hardly_grow_with_the_places():
    rng = random.Random(6)
    text = " ".join(str(rng.randrange(1000)) for _ in range(100_000))
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    size = lambda places: sum(b.column("counts").nbytes for b in phrases._count_pairs(places, 100)(iter([batch])))
    assert size(1 << 23) < 3 * size(1 << 20)


def test_phrases_more_frequent_than_a_byte_holds(spark):
    docs = [("left right " * 400, "en"), ("right left. " * 250, "en")]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(table, 300, 50).collect())) == plain(docs, 300, 50)
