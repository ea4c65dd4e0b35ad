"""Exact medians against a brute-force computation over rows the test builds."""

import random

from quarry.operators.stats import exact_median


def _brute(values):
    s = sorted(values)
    n = len(s)
    a, b = s[(n + 1) // 2 - 1], s[n // 2]
    t = a + b
    return abs(t) // 2 * (1 if t >= 0 else -1)


def test_exact_median_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    groups = {}
    for g in range(12):
        n = rnd.choice([1, 2, 3, 10, 101, 500])
        spread = rnd.choice([3, 1000, 10 ** 12, 2 ** 62])
        vals = [rnd.randrange(-spread, spread) for _ in range(n)]
        if g % 3 == 0:
            vals += vals[:5]  # repeated values
        groups[g] = vals
        rows += [(g, v) for v in vals]
    rows += [(99, None)]  # a group with no value gives no row
    df = spark.createDataFrame(rows, "g int, v long").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    assert got == {g: _brute(v) for g, v in groups.items()}


def test_exact_median_weighted(spark):
    df = spark.createDataFrame([("a", -3, 1), ("a", 0, 1), ("b", 5, 3), ("b", 7, 1), ("c", -1, 2), ("c", -2, 2)],
                               "k string, v long, w long")
    got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m", weight="w").collect()}
    assert got == {"a": -1, "b": 5, "c": -1}


def test_both_median_paths_agree(spark, monkeypatch):
    import quarry.operators.stats as st
    rnd = random.Random(2)
    rows = [(g, rnd.randrange(-10 ** 9, 10 ** 9)) for g in range(5) for _ in range(rnd.randrange(1, 300))]
    df = spark.createDataFrame(rows, "g int, v long")
    small = {r["g"]: r["median"] for r in st.exact_median(df, ["g"], "v").collect()}
    monkeypatch.setattr(st, "SMALL_HISTOGRAM_ROWS", 0)
    large = {r["g"]: r["median"] for r in st.exact_median(df, ["g"], "v").collect()}
    assert small == large


def test_median_of_very_large_values(spark, monkeypatch):
    import quarry.operators.stats as st
    top, low = 2 ** 63 - 1, -2 ** 63
    rows = [(0, 2 ** 60 + i) for i in range(3)] + [(1, v) for v in (low, low + 1, 5, top - 1, top)] + [(2, low), (2, top)]
    df = spark.createDataFrame(rows, "g int, v long")
    for limit in (st.SMALL_HISTOGRAM_ROWS, 0):
        monkeypatch.setattr(st, "SMALL_HISTOGRAM_ROWS", limit)
        assert {r["g"]: r["median"] for r in st.exact_median(df, ["g"], "v").collect()} == {0: 2 ** 60 + 1, 1: 5, 2: 0}
