"""Language comparisons and activity figures against counts by hand."""

import datetime as dt
import random
from itertools import combinations, product

import pytest

from quarry.operators.languages import language_trends, score_comparison
from quarry.operators.survey import activity_participation


def test_score_comparison_equals_pairing_all_scores(spark):
    rng = random.Random(2)
    scores = {"Java": [rng.randrange(-5, 20) for _ in range(40)], "PHP": [rng.choice((-2**31, -9000, 0, 1, 5000, 2**31 - 1)) for _ in range(30)],
              "Perl": [3], "Ruby": []}
    rows = [(t, s) for t, found in scores.items() for s in found] + [("java", 1), (None, 2), ("Java", None)]
    got = score_comparison(spark.createDataFrame(rows, "tag string, best_score int"), ["Ruby", "PHP", "Java", "Perl"])
    share = lambda found, s: sum(v <= s for v in found) / len(found)
    expected = {}
    for a, b in combinations(["PHP", "Java", "Perl"], 2):
        distance = max(abs(share(scores[a], s) - share(scores[b], s)) for s in scores[a] + scores[b])
        wins = sum((x > y) + (x == y) / 2 for x, y in product(scores[a], scores[b]))
        expected[a, b] = pytest.approx((distance, wins / len(scores[a]) / len(scores[b])))
    assert {(r.language_a, r.language_b): (r.distance, r.a_higher) for r in got.collect()} == expected


def test_score_comparison_needs_two_languages(spark):
    rows = spark.createDataFrame([("Java", 1)], "tag string, best_score int")
    assert score_comparison(rows).collect() == []


def test_trends_fill_the_calendar(spark):
    day = lambda y, m: dt.datetime(y, m, 15)
    asked = [("Java", day(2015, 1)), ("Java", day(2015, 1)), (None, day(2015, 1)), ("Basic", day(2015, 1)),
             ("Java", day(2016, 1)), ("PHP", day(2016, 3)), ("java", day(2016, 3))]
    rows = language_trends(spark.createDataFrame(asked, "tag string, question_created_at timestamp_ntz"), ["Java", "PHP"]).collect()
    got = {(r.language, r.month): (r.questions, r.share, r.change) for r in rows}
    assert len(rows) == len(got) == 2 * 15
    assert got["Java", dt.date(2015, 1, 1)] == (2, 0.5, None)
    assert got["Java", dt.date(2015, 2, 1)] == (0, None, None)
    assert got["Java", dt.date(2016, 1, 1)] == (1, 1.0, 0.5)
    assert got["PHP", dt.date(2016, 1, 1)] == (0, 0.0, 0.0)
    assert got["PHP", dt.date(2016, 3, 1)] == (1, 0.5, None)
    assert language_trends(spark.createDataFrame([], "tag string, question_created_at timestamp_ntz")).collect() == []


def test_activity_figures_by_hand(spark):
    columns = "tucaseid string, tufnwgtp double, t010101 double, T050101 double, t500101 double, t020101 double, trholiday double"
    people = [("1", 1.0, 480.0, 60.0, 0.0, 0.0, 9.0), ("2", 3.0, 600.0, 0.0, 20.0, 0.0, 9.0)]
    got = activity_participation(spark.createDataFrame(people + people[:1], columns)).collect()
    assert {r.activity: tuple(r)[1:] for r in got} == {
        "t010101": ("primary", pytest.approx(9.5), 1.0, pytest.approx(9.5)),
        "t050101": ("working", pytest.approx(0.25), 0.25, 1.0),
        "t500101": (None, pytest.approx(0.25), 0.75, pytest.approx(1 / 3)),
        "t020101": ("other", 0.0, 0.0, None)}
    assert activity_participation(spark.createDataFrame([], columns)).collect() == []
