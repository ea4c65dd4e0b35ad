"""Article search and redirects against plain Python on small made-up dumps."""

import math
import random

import pytest

from quarry.operators.redirects import follow_redirects
from quarry.operators.search import search_articles, write_article_index


def ranked(articles, query, k=10):
    """Every article holding a word of ``query``, scored one by one."""
    articles = sorted(set(articles))
    split = {a: [w for w in a[1].split(" ") if w] for a in articles}
    mean = sum(map(len, split.values())) / len(articles)
    scores = {}
    for w in {w for w in query.split(" ") if w}:
        held = sum(w in ws for ws in split.values())
        for a, ws in split.items():
            if f := ws.count(w):
                rarity = math.log(1 + (len(articles) - held + 0.5) / (held + 0.5))
                scores[a] = scores.get(a, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * len(ws) / mean)
    order = sorted(scores, key=lambda a: (-round(scores[a], 6), *a))
    return [(query, i + 1, a[0], round(scores[a], 6)) for i, a in enumerate(order[:k])]


def search(spark, folder, articles, queries, **how):
    write_article_index(spark.createDataFrame(articles, "title string, text string"), folder, **how)
    return [tuple(r) for r in search_articles(spark, folder, queries).orderBy("query", "rank").collect()]


def test_search_matches_a_plain_computation(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "d", "Java", "Java,", "ö", "e\tf"]
    articles = [(rng.choice("XYZ"), " ".join(rng.choices(vocabulary + [""], k=rng.randrange(30)))) for _ in range(150)]
    articles += articles[:20] + [("tie", "rare word"), ("tie", "word rare"), ("all", "rare " * 5000)]
    queries = ["Java", "a b  a", "rare word", "nowhere", "", "ö Java, nowhere"]
    expected = [row for q in sorted(queries) for row in ranked(articles, q)]
    got = search(spark, f"{scratch}/index", articles, queries + ["Java"], partitions=3)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1.1e-6)


def test_search_reads_only_the_postings_of_its_words(spark, scratch):
    articles = [(f"t{i}", f"w{i} common") for i in range(50)]
    write_article_index(spark.createDataFrame(articles, "title string, text string"), f"{scratch}/index")
    postings = spark.read.parquet(f"{scratch}/index/postings")
    assert postings.count() == 100
    assert [r.title for r in search_articles(spark, f"{scratch}/index", ["w7"]).collect()] == ["t7"]


@pytest.mark.parametrize("articles", [[], [("empty", "")]])
def test_search_without_words(spark, scratch, articles):
    assert search(spark, f"{scratch}/index", articles, ["Java"]) == []


def walked(lines):
    """Each redirect followed one title at a time."""
    named = {t for t, _ in lines}
    targets = {}
    for title, text in lines:
        targets.setdefault(title, set()).add(text[12:].split("]]")[0] if text.startswith("#REDIRECT [[") else None)
    hop = {t: min(found) for t, found in targets.items() if None not in found}
    result = []
    for title in hop:
        at, hops, passed = hop[title], 1, {title}
        while at in hop and at not in passed:
            passed.add(at)
            at, hops = hop[at], hops + 1
        status = "loop" if at in passed else "article" if at in named else "missing"
        result.append((title, hop[title], status, *((None, None) if status == "loop" else (at, hops))))
    return sorted(result)


def redirect(title, target, end="]]"):
    return title, f"#REDIRECT [[{target}{end}"


@pytest.mark.parametrize("hot_target", [1_000_000, 5])
def test_redirects_match_a_plain_walk(spark, hot_target):
    lines = [(f"c{i}", f"#REDIRECT [[c{i + 1}]]") for i in range(300)] + [("c300", "An article.")]
    lines += [redirect("gone", "nowhere"), redirect("self", "self"), redirect("x", "y"), redirect("y", "z"), redirect("z", "x"),
              redirect("into", "into2"), redirect("into2", "x"), redirect("Both", "c0"), ("Both", "An article too."),
              redirect("several", "c5"), redirect("several", "c3"), redirect("case", "C3"), redirect("open", "c9", " and more"),
              redirect("rest", "c9", "]] {{R from title}} ]]"), redirect("nothing", ""), ("near", "#redirect [[c1]]"),
              redirect("twice", "Both"), redirect("twice", "Both"), ("", "#REDIRECT [[c2]]")]
    lines += [redirect(f"many{i}", "c300") for i in range(20)]
    got = follow_redirects(spark.createDataFrame(lines, "title string, text string"), hot_target)
    assert sorted(map(tuple, got.collect())) == walked(lines)


@pytest.mark.parametrize("lines", [[], [("a", "Text.")], [redirect("a", "b"), redirect("b", "a")]])
def test_redirects_of_small_dumps(spark, lines):
    got = follow_redirects(spark.createDataFrame(lines, "title string, text string"))
    assert sorted(map(tuple, got.collect())) == walked(lines)
