"""One partner for each record, against going down the ranking pair by pair."""

import random

import pytest

from quarry.operators.linkage import one_to_one_links
from quarry.plans import linkage


def ranked(pairs):
    best = {}
    for a, b, score in pairs:
        if score >= 4 and a != b:
            key = min(a, b), max(a, b)
            best[key] = max(score, best.get(key, 0))
    kept, used = [], set()
    for (a, b), score in sorted(best.items(), key=lambda p: (-round(p[1], 6), p[0])):
        if not {a, b} & used:
            used |= {a, b}
            kept.append((a, b, round(score, 6)))
    return sorted(kept)


@pytest.mark.parametrize("pairs", [
    [],
    [(1, 1, 5.0), (2, 3, 3.9)],
    [(i, i + 1, 4 + i / 20) for i in range(9)],     # each pair waits for the next
    [(1, 2, 5.0), (2, 1, 4.5), (2, 3, 5.0), (3, 4, 5.0), (3, 4, 5.0)]])
def test_small_sets(spark, pairs):
    got = one_to_one_links(spark.createDataFrame(pairs, "id_1 long, id_2 long, score double"), 4.0)
    assert sorted(map(tuple, got.collect())) == ranked(pairs)


def test_random_pairs(spark):
    rng = random.Random(8)
    pairs = [(rng.randrange(60), rng.randrange(60), rng.choice([3.5, 4.0, 4.5, 4.123456789, 5.0])) for _ in range(400)]
    got = one_to_one_links(spark.createDataFrame(pairs, "id_1 long, id_2 long, score double"), 4.0)
    assert sorted(map(tuple, got.collect())) == ranked(pairs)


def test_comparison_files(spark, sf0001):
    pairs = [(r.id_1, r.id_2, r.score) for r in linkage.match_score(spark, sf0001).collect()]
    assert sorted(map(tuple, linkage.linkage_one_to_one(spark, sf0001).collect())) == ranked(pairs)
