"""Benchmark overlap against a plain search for every window."""

import random
import re

import pytest

from quarry.llm.decontamination import benchmark_overlap, drop_contaminated_documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("the of and Zeta éta theta iota kappa x1 y2".split()) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 12, 14, 5, 20])]
    items += [(7, None), (8, " .,! "), (9, "unicorn"), (1, items[1][1]), (None, "a passage without an id")]
    docs = [(i, text(30) + "; " + (rng.choice(items)[1] or "").upper() + " -- " + text(5) if rng.random() < 0.7 else text(60))
            for i in range(60)]
    docs += [(100, None), (101, ""), (102, "Unicorn"), (103, " ".join(["Unicorn"] + ["w"] * 20)), (104, "a passage WITHOUT an id"),
             (105, items[0][1] * 300), (106, " ".join(items[0][1].split()[:12])), (102, "Unicorn"), (None, "none")]
    return items, docs


@pytest.mark.parametrize("block_words", [10**7, 300])
def test_every_window_is_found(spark, tables, block_words):
    items, docs = tables
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = df.select("doc_id", benchmark_overlap(df, bench, block_words=block_words).alias("f")).collect()
    for (doc, text), r in zip(docs, got, strict=True):
        hit = [w for s in r.f.spans for w in range(s.start, s.end)]
        assert (r.doc_id, r.f.n_words, hit, r.f.item_ids) == (doc, *plain(text, items))


def test_contaminated_documents_go(spark):
    df = spark.createDataFrame([(1, "unicorn " + "w " * 19, 1), (2, "unicorn " + "w " * 20, 2), (3, None, 3)],
                               "doc_id long, text string, found int")
    bench = spark.createDataFrame([(1, "Unicorn")], "item_id long, text string")
    kept = drop_contaminated_documents(df, bench)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert drop_contaminated_documents(df, bench.limit(0)).count() == 3
    assert drop_contaminated_documents(df.limit(0), bench).count() == 0
