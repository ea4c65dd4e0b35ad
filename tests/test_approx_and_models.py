"""Jobs without an exact SQL statement, checked against brute-force answers or
held-out accuracy."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.plans import clustering, flights, linkage, qa, text
from tests.helpers import duck


def _rank_ok(values, q, got):
    """``got`` occurs and its position lies within the 1% rank band of quantile q."""
    s = sorted(values)
    n = len(s)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return positions and any(lo <= p <= hi for p in positions)


def test_approx_best_score_quantiles(spark, sf001):
    vec = qa.category_vectors(spark, sf001).collect()
    by = {}
    for r in vec:
        by.setdefault(r["x"] // 50000, []).append(r["y"])
    from quarry.functions.constants import LANGUAGES
    for r in qa.approx_best_score_quantiles(spark, sf001).collect():
        vals = by[LANGUAGES.index(r["tag"])]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["tag"], col)


def test_approx_delay_quantiles(spark, sf001):
    con = duck(sf001)
    raw = con.sql("SELECT unique_carrier, CAST(arr_delay AS DOUBLE) FROM flights WHERE arr_delay <> ''").fetchall()
    by = {}
    for c, d in raw:
        by.setdefault(c, []).append(d)
    out = flights.approx_delay_quantiles(spark, sf001).collect()
    assert {r["carrier"] for r in out} == set(by)
    for r in out:
        assert _rank_ok(by[r["carrier"]], 0.5, r["p50"]) and _rank_ok(by[r["carrier"]], 0.95, r["p95"])


def test_approx_distinct_words(spark, sf001):
    exact = {r["page_id"]: len(set(w for w in (r["text"] or "").split(" ") if w))
             for r in text.page_text(spark, sf001).collect() if r["text"] is not None}
    got = {r["page_id"]: r["distinct_words"] for r in text.approx_distinct_words_per_page(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[p] - exact[p]) / max(exact[p], 1) for p in exact]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[p] == 0 for p in exact if exact[p] == 0)


def test_approx_top_words(spark, sf001):
    counts = Counter()
    for r in text.page_text(spark, sf001).collect():
        counts.update(w for w in (r["text"] or "").split(" ") if w)
    n = sum(counts.values())
    got = text.approx_top_words(spark, sf001).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r["count"] - counts[r["word"]]) <= 0.001 * n
    c20 = sorted(counts.values(), reverse=True)[19]
    returned = {r["word"] for r in got}
    assert all(w in returned for w, c in counts.items() if c > c20 + 0.002 * n)
    assert [r["rank"] for r in got] == list(range(1, 21))


def test_approx_top_words_with_small_summaries(spark):
    """A summary far smaller than the vocabulary still stays inside its error bound."""
    from quarry.operators.text import approx_top_words
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(3000)]
    pages = []
    for p in range(40):
        ws = [rnd.choice(vocab[:30]) if rnd.random() < 0.5 else rnd.choice(vocab) for _ in range(500)]
        pages.append((p, " ".join(ws)))
    df = spark.createDataFrame(pages, "page_id long, text string").repartition(6)
    counts = Counter(w for _, t in pages for w in t.split(" "))
    n = sum(counts.values())
    got = approx_top_words(df, 20, counters=100).collect()
    for r in got:
        assert abs(r["count"] - counts[r["word"]]) <= 4 * n / 100


def test_stratified_sample(spark, sf001):
    pop = {r["question_id"]: r for r in qa.category_vectors(spark, sf001).collect()}
    s1 = qa.stratified_question_sample(spark, sf001).collect()
    s2 = qa.stratified_question_sample(spark, sf001).collect()
    assert sorted(r["question_id"] for r in s1) == sorted(r["question_id"] for r in s2)
    assert len({r["question_id"] for r in s1}) == len(s1)
    per_lang = Counter(r["x"] for r in pop.values())
    got = Counter(pop[r["question_id"]]["x"] for r in s1)
    for x, n in per_lang.items():
        assert abs(got.get(x, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    for r in s1:
        assert r["best_score"] == pop[r["question_id"]]["y"]


def _union_find(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_brute_force(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]          # a long chain
    edges += [(500, 500), (501, 502), (502, 501), (501, 502)]  # self loop and repeats
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    expected = {v: c for v, c in _union_find(edges).items()}
    assert got == expected and got[500] == 500


def test_hub_with_the_largest_id(spark):
    edges = [(1000, i) for i in range(0, 60)] + [(i, i) for i in range(2000, 2003)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df, hot_degree=10).collect()}
    assert got == {**{i: 0 for i in range(60)}, 1000: 0, 2000: 2000, 2001: 2001, 2002: 2002}


def test_entity_groups_link_every_pair(spark, sf001):
    groups = {r["record_id"]: r["group_id"] for r in linkage.linkage_entity_groups(spark, sf001).collect()}
    links = linkage.match_score(spark, sf001).where("score >= 4").select("id_1", "id_2").collect()
    assert {i for r in links for i in r} == set(groups)
    assert all(groups[a] == groups[b] for a, b in links)
    assert all(g <= r for r, g in groups.items())
    assert groups == _union_find([tuple(r) for r in links])


def test_match_classifier_held_out_quality(spark, sf001, scratch):
    out = linkage.linkage_match_classifier(spark, sf001, model_dir=scratch + "/model")
    truth = linkage.match_blocks_load(spark, sf001).select("source_file", "line_no", "id_1", "matched")
    j = out.join(truth, ["source_file", "line_no"]).where(F.col("id_1") % 10 == 0).collect()
    assert j
    acc = sum(r["predicted"] == r["matched"] for r in j) / len(j)
    pos = [r for r in j if r["matched"]]
    recall = sum(r["predicted"] for r in pos) / len(pos)
    assert acc >= 0.99 and recall >= 0.90
    assert all(0.0 <= r["probability"] <= 1.0 and r["predicted"] == (r["probability"] >= 0.5) for r in j)
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(scratch + "/model") is not None


def test_kmeans_fit_matches_numpy_loop(spark, sf0001):
    """The Spark loop against a plain loop over the same vectors and seeds."""
    vec = [(r["x"], r["y"]) for r in qa.category_vectors(spark, sf0001).collect()]
    seeds = [(r["x"], r["y"]) for r in sorted(clustering.sample_per_key(spark, sf0001).collect(),
                                             key=lambda r: (r["x"], r["rank"]))]
    cur = list(seeds)
    rounds = 0
    for rounds in range(1, 123):
        sums = {}
        for x, y in vec:
            i = min(range(len(cur)), key=lambda k: ((x - cur[k][0]) ** 2 + (y - cur[k][1]) ** 2, k))
            sx, sy, n = sums.get(i, (0, 0, 0))
            sums[i] = (sx + x, sy + y, n + 1)
        nxt = [((abs(sums[i][0]) // sums[i][2]) * (1 if sums[i][0] >= 0 else -1),
                (abs(sums[i][1]) // sums[i][2]) * (1 if sums[i][1] >= 0 else -1)) if i in sums else cur[i]
               for i in range(len(cur))]
        move = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(cur, nxt))
        cur = nxt
        if move < 20:
            break
    got = sorted((r["cluster"], r["x"], r["y"], r["rounds"]) for r in clustering.kmeans_fit(spark, sf0001).collect())
    assert got == [(i, x, y, rounds) for i, (x, y) in enumerate(cur)]


def test_cluster_report_sums_and_order(spark, sf0001):
    rep = clustering.qa_score_clusters(spark, sf0001).collect()
    n = qa.vector_count_check(spark, sf0001).collect()[0]["vectors"]
    assert sum(r["size"] for r in rep) == n
    keys = [(r["median_score"], r["cluster"]) for r in rep]
    assert keys == sorted(keys)
    assert "expected" in str(pytest.raises(Exception, clustering.qa_score_clusters, spark, sf0001, n + 1).value)


def test_kmeans_per_language_shape(spark, sf0001):
    out = clustering.kmeans_per_language(spark, sf0001).collect()
    vec = qa.category_vectors(spark, sf0001).collect()
    per = Counter(r["x"] for r in vec)
    from quarry.functions.constants import LANGUAGES
    sizes = Counter()
    for r in out:
        sizes[r["tag"]] += r["size"]
        assert (r["size"] == 0) == (r["median_score"] is None)
        assert 1 <= r["rounds"] <= 122
    assert {t: s for t, s in sizes.items()} == {LANGUAGES[x // 50000]: n for x, n in per.items()}


class _JavaRandom:
    """java.util.Random, step by step, for checking the vectorised jump-ahead."""

    def __init__(self, seed):
        self.s = (seed ^ 0x5DEECE66D) & ((1 << 48) - 1)

    def next_int(self):
        self.s = (self.s * 0x5DEECE66D + 0xB) & ((1 << 48) - 1)
        v = self.s >> 16
        return v - (1 << 32) if v >= 1 << 31 else v


def test_java_random_jump_ahead():
    from quarry.operators.clustering import java_next_ints
    r = _JavaRandom(50000)
    seq = [r.next_int() for _ in range(300)]
    assert list(java_next_ints(50000, list(range(1, 301)))) == seq
    # java.util.Random(42).nextInt() is -1170105035, a widely quoted value
    assert int(java_next_ints(42, [1])[0]) == -1170105035


def _reservoir(items, size=3, seed=50000):
    res = list(items[:size])
    r = _JavaRandom(seed)
    sz = size
    for nxt in items[size:]:
        i = abs(r.next_int())
        i = i % sz
        if i < size:
            res[i] = nxt
        sz += 1
    return res


def test_classic_seed_draw_brute_force(spark):
    from quarry.operators.clustering import reservoir_seed_draw
    rnd = random.Random(5)
    rows = []
    for x in (0, 50000, 100000):
        n = {0: 3, 50000: 40, 100000: 700}[x]
        ids = rnd.sample(range(10 ** 6), n)
        rows += [(q, x, rnd.randrange(-5, 50)) for q in ids]
    df = spark.createDataFrame(rows, "question_id long, x long, y long").repartition(7)
    got = sorted(tuple(r) for r in reservoir_seed_draw(df).collect())
    expected = []
    for x in (0, 50000, 100000):
        items = sorted((q, y) for q, xx, y in rows if xx == x)
        for slot, (q, y) in enumerate(_reservoir(items)):
            expected.append((x, slot, q, y))
    assert got == sorted(expected)
    short = spark.createDataFrame([(1, 0, 1), (2, 0, 2)], "question_id long, x long, y long")
    with pytest.raises(Exception):
        reservoir_seed_draw(short).collect()


def test_cluster_assignments_agree_with_report(spark, sf0001):
    a = clustering.cluster_assignments(spark, sf0001).collect()
    rep = {r["cluster"]: r["size"] for r in clustering.qa_score_clusters(spark, sf0001).collect()}
    assert Counter(r["cluster"] for r in a) == Counter(rep)
    assert len({r["question_id"] for r in a}) == len(a)
    assert all(r["distance"] >= 0 for r in a)


def test_connected_components_with_hub(spark):
    """A hub joined to many records takes the broadcast route and still matches."""
    edges = [(1, i) for i in range(2, 400)] + [(500 + i, 501 + i) for i in range(50)] + [(399, 1000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df, hot_degree=10).collect()}
    assert got == _union_find(edges)
