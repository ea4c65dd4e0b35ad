"""Jobs without a SQL statement, checked on the smallest tables against plain-Python
computations over the same inputs."""

from collections import Counter, defaultdict

import pytest

from quarry.functions.constants import LANGUAGES
from quarry.plans import clustering, qa, text


def _trunc_div(a, b):
    q = abs(a) // b
    return q if a >= 0 else -q


def _median(vals):
    s = sorted(vals)
    n = len(s)
    return _trunc_div(s[(n + 1) // 2 - 1] + s[n // 2], 2)


def _nearest(p, cents):
    return min(range(len(cents)), key=lambda i: ((p[0] - cents[i][0]) ** 2 + (p[1] - cents[i][1]) ** 2, i))


@pytest.fixture(scope="module")
def vectors(spark, sf0001):
    return [(r["question_id"], r["x"], r["y"]) for r in qa.category_vectors(spark, sf0001).collect()]


@pytest.fixture(scope="module")
def seeds(spark, sf0001):
    rows = sorted(clustering.sample_per_key(spark, sf0001).collect(), key=lambda r: (r["x"], r["rank"]))
    return [(r["x"], r["y"]) for r in rows]


def _fit(points, cents):
    cur = list(cents)
    for rounds in range(1, 123):
        sums = defaultdict(lambda: [0, 0, 0])
        for x, y in points:
            s = sums[_nearest((x, y), cur)]
            s[0] += x
            s[1] += y
            s[2] += 1
        nxt = [(_trunc_div(sums[i][0], sums[i][2]), _trunc_div(sums[i][1], sums[i][2])) if i in sums else cur[i]
               for i in range(len(cur))]
        move = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(cur, nxt))
        cur = nxt
        if move < 20:
            return cur, rounds
    return cur, 122


def test_centroid_update(spark, sf0001, vectors, seeds):
    got = {r["cluster"]: (r["points"], r["x"], r["y"], r["moved"]) for r in clustering.centroid_update(spark, sf0001).collect()}
    groups = defaultdict(list)
    for _, x, y in vectors:
        groups[_nearest((x, y), seeds)].append((x, y))
    for i, (sx, sy) in enumerate(seeds):
        pts = groups.get(i, [])
        nx = _trunc_div(sum(p[0] for p in pts), len(pts)) if pts else sx
        ny = _trunc_div(sum(p[1] for p in pts), len(pts)) if pts else sy
        assert got[i] == (len(pts), nx, ny, (nx - sx) ** 2 + (ny - sy) ** 2)


def test_cluster_report(spark, sf0001, vectors, seeds):
    final, _ = _fit([(x, y) for _, x, y in vectors], seeds)
    members = defaultdict(list)
    for _, x, y in vectors:
        members[_nearest((x, y), final)].append((x, y))
    expected = {}
    for c, pts in members.items():
        counts = Counter(x for x, _ in pts)
        top = min(counts, key=lambda x: (-counts[x], x))
        expected[c] = (LANGUAGES[top // 50000], round(100.0 * counts[top] / len(pts), 9), len(pts),
                       _median([y for _, y in pts]))
    got = {r["cluster"]: (r["language"], round(r["percent"], 9), r["size"], r["median_score"])
           for r in clustering.qa_score_clusters(spark, sf0001).collect()}
    assert got == expected
    approx = {r["cluster"]: r for r in clustering.approx_cluster_report(spark, sf0001).collect()}
    assert set(approx) == set(expected)
    for c, pts in members.items():
        ys = sorted(y for _, y in pts)
        n = len(ys)
        r = approx[c]
        assert (r["language"], r["size"]) == (expected[c][0], n)
        positions = [i + 1 for i, v in enumerate(ys) if v == r["median_score"]]
        mid = (n + 1) / 2
        assert positions and min(abs(p - mid) for p in positions) <= max(1, 0.01 * n)


def test_kmeans_per_language(spark, sf0001, vectors, seeds):
    got = {(r["tag"], r["cluster"]): (r["centroid"], r["size"], r["median_score"], r["rounds"])
           for r in clustering.kmeans_per_language(spark, sf0001).collect()}
    by_lang = defaultdict(list)
    for _, x, y in vectors:
        by_lang[x].append(y)
    for x, ys in by_lang.items():
        cur = [sy for sx, sy in seeds if sx == x]
        rounds = 0
        for rounds in range(1, 123):
            groups = defaultdict(list)
            for y in ys:
                groups[min(range(3), key=lambda i: ((y - cur[i]) ** 2, i))].append(y)
            nxt = [_trunc_div(sum(groups[i]), len(groups[i])) if groups[i] else cur[i] for i in range(3)]
            move = sum((a - b) ** 2 for a, b in zip(cur, nxt))
            cur = nxt
            if move < 20:
                break
        final = defaultdict(list)
        for y in ys:
            final[min(range(3), key=lambda i: ((y - cur[i]) ** 2, i))].append(y)
        for i in range(3):
            med = _median(final[i]) if final[i] else None
            assert got[(LANGUAGES[x // 50000], i)] == (cur[i], len(final[i]), med, rounds)


def test_question_answer_groups(spark, sf0001):
    pairs = qa.question_answer_join(spark, sf0001).collect()
    expected = defaultdict(list)
    for r in pairs:
        expected[(r["question_id"], r["tag"])].append((r["answer_id"], r["answer_score"]))
    got = {(r["question_id"], r["tag"]): [tuple(a) for a in r["answers"]]
           for r in qa.question_answer_groups(spark, sf0001).collect()}
    assert got == {k: sorted(v) for k, v in expected.items()}


def test_language_popularity_compare(spark, sf0001):
    asked = {r["tag"]: r["questions"] for r in qa.questions_per_tag(spark, sf0001).collect()}
    arts = {r["language"]: r["articles"] for r in text.article_language_ranking(spark, sf0001).collect()}
    q = {lang: asked.get(lang, 0) for lang in LANGUAGES}
    a = {lang: arts.get(lang, 0) for lang in LANGUAGES}
    got = {r["language"]: tuple(r)[1:] for r in qa.language_popularity_compare(spark, sf0001).collect()}
    assert got == {lang: (q[lang], a[lang], 1 + sum(v > q[lang] for v in q.values()),
                          1 + sum(v > a[lang] for v in a.values())) for lang in LANGUAGES}


def test_classic_seed_draw_on_vectors(spark, sf0001, vectors):
    from tests.test_approx_and_models import _reservoir
    got = sorted(tuple(r) for r in clustering.classic_seed_draw(spark, sf0001).collect())
    expected = []
    for x in sorted({x for _, x, _ in vectors}):
        items = sorted((q, y) for q, xx, y in vectors if xx == x)
        expected += [(x, slot, q, y) for slot, (q, y) in enumerate(_reservoir(items))]
    assert got == sorted(expected)
