"""Vector clustering against plain k-means; all vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from quarry.llm import centroids


def plain(rows, k, rounds):
    """Every vector compared with every centroid in every round."""
    ids, points = [i for i, _ in rows], np.array([p for _, p in rows], object)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), list(points[i])))
    centres = [list(points[i]) for i in order[:k]]
    for left in range(rounds, -1, -1):
        distances = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for p in points]
        nearest = [d.index(min(d)) for d in distances]
        if left:
            for c in range(len(centres)):
                own = [p for p, a in zip(points, nearest) if a == c]
                centres[c] = [sum(v) // len(own) for v in zip(*own)] if own else centres[c]
    return sorted(zip(ids, nearest, map(min, distances))), centres


@pytest.mark.parametrize("spread, rounds", [(3, 3), (60, 8), (100_000_000, 3)])
def test_clusters_match_plain_k_means(spark, spread, rounds):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-spread, spread, 4).tolist()) for i in range(400)]   # a small spread gives many ties
    rows += rows[:30] + [(1000 + i, rows[0][1]) for i in range(50)]
    found, centres = centroids.cluster_vectors(spark.createDataFrame(rows, "id long, point array<long>").repartition(5), 7, rounds)
    expected, expected_centres = plain(rows, 7, rounds)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == expected_centres


def test_only_vectors_with_an_expired_gap_are_compared(monkeypatch):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(-5, 5, (200, 3)), rng.integers(995, 1005, (200, 3))])
    heaps = np.zeros(400, centroids.HEAP)
    heaps["expires"], heaps["row"] = -np.inf, np.arange(400)
    compared, measure = [], centroids.squared_distances
    monkeypatch.setattr(centroids, "squared_distances", lambda p, c: compared.append(len(p)) or measure(p, c))
    old, new = np.array([[0, 0, 0], [990, 990, 990]]), np.array([[0, 0, 0], [1000, 1000, 1000]])
    heaps = centroids.reassign(points, heaps, old, np.zeros(2))
    centroids.reassign(points, heaps, new, np.full(2, 10 * 3 ** 0.5))
    assert compared == [400]


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, []),
            (7, [1.0]), (None, [1.0, 2.0])]
    kept = centroids.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", 2, 64)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, [32, -1]), (None, [64, 128])]
    assert {r["distance"] for r in centroids.cluster_vectors(kept, 16, 3)[0].collect()} == {0}
    assert centroids.cluster_vectors(kept.where("false"), 16, 3)[0].collect() == []
    with pytest.raises(Exception, match="too large"):
        centroids.whole_vectors(spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, v array<float>"), "vec_id", "v", 2, 64).collect()
