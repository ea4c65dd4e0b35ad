"""Small inputs built in the tests, with answers derived by hand."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES
from quarry.operators import clustering as km
from quarry.operators import flights as fl
from quarry.operators import linkage as lk
from quarry.operators import posts as po
from quarry.operators import survey as sv
from quarry.operators import text as tx
from quarry.sources.articles import parse_articles, read_article_dump
from quarry.sources.flights import parse_flights, read_flight_csv
from quarry.sources.linkage import parse_match_lines, read_match_files
from quarry.sources.posts import read_posts_csv
from quarry.sources.survey import read_survey_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _fails(action):
    with pytest.raises(Exception) as e:
        action()
    return str(e.value)


# -- postings ----------------------------------------------------------------------

POSTINGS = """1,27233496,,,0,C#
1,23698767,,,9,C#
1,5484340,,,0,C#
2,5494879,,5484340,1,
1,9419744,,,2,Objective-C
1,26875732,,,1,C#
1,9002525,,,2,C++
2,77,,5484340,-3
2,78,,999,4,
2,79,,,5,
1,80,,,1,
1,81,,,1,Cobol
3,82,,,0,
"""


@pytest.fixture()
def postings(spark, scratch):
    return read_posts_csv(spark, _write(scratch, "posts.csv", POSTINGS))


def test_posting_csv_reads_optional_fields(postings):
    r = {x["id"]: x for x in postings.collect()}
    assert r[5494879]["parent_id"] == 5484340 and r[5494879]["tag"] is None
    assert r[77]["tag"] is None and r[77]["score"] == -3  # five fields
    assert r[82]["post_type"] == 3


def test_posting_csv_rejects_bad_numbers(spark, scratch):
    # A deliberately corrupted line, made up for the test.
    p = _write(scratch, "bad.csv", "1,abc,,,0,Java\n")
    assert "not a number" in _fails(lambda: read_posts_csv(spark, p).collect())


def _qa(postings):
    cur = postings.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    return po.questions(cur), po.answers(cur)


def test_join_and_best_score(postings):
    q, a = _qa(postings)
    pairs = po.question_answer_join(q, a).select("question_id", "answer_id").collect()
    assert sorted(tuple(r) for r in pairs) == [(5484340, 77), (5484340, 5494879)]
    best = po.best_answer_score(q, a).collect()
    assert [(r["question_id"], r["best_score"], r["answers"]) for r in best] == [(5484340, 1, 2)]
    v = po.category_vectors(po.best_answer_score(q, a)).collect()
    assert [(r["x"], r["y"]) for r in v] == [(4 * 50000, 1)]


def test_questions_per_tag(postings):
    q, _ = _qa(postings)
    got = {r["tag"]: r["questions"] for r in po.questions_per_tag(q).collect()}
    assert got == {"C#": 4, "Objective-C": 1, "C++": 1, "Cobol": 1}


def test_vector_count_check(postings):
    q, a = _qa(postings)
    v = po.category_vectors(po.best_answer_score(q, a))
    assert po.vector_count_check(v, 1).collect()[0]["vectors"] == 1
    assert "expected 2 vectors" in _fails(lambda: po.vector_count_check(v, 2).collect())


def test_sample_per_key_needs_three(postings):
    q, a = _qa(postings)
    v = po.category_vectors(po.best_answer_score(q, a))
    assert "fewer than 3" in _fails(lambda: km.sample_per_key(v).collect())


def test_latest_export_wins(spark):
    rows = [(1, 10, None, None, 5, "Java", "2017-01-15"), (1, 10, None, None, 7, "Java", "2017-02-15"),
            (1, 10, None, None, 7, "Java", "2017-02-15"), (2, 11, None, 10, 3, None, "2017-01-15")]
    df = spark.createDataFrame(rows, "post_type int, id long, accepted_answer long, parent_id long, score int, "
                                     "tag string, exported_at string").withColumn(
        "exported_at", F.to_timestamp_ntz("exported_at")).withColumn("created_at", F.col("exported_at"))
    cur = {r["id"]: r["score"] for r in po.latest_posts(df).collect()}
    assert cur == {10: 7, 11: 3}


# -- clustering ----------------------------------------------------------------------

def test_kmeans_round_and_report(spark):
    vec = spark.createDataFrame([(i, 0, y) for i, y in enumerate([-6, -3, 1, 2, 10, 11])],
                                "question_id long, x long, y long")
    pts = km.weighted_points(vec)
    seeds = [km.Centroid(0, 0, 1), km.Centroid(1, 0, 1), km.Centroid(2, 0, 10)]
    final, rounds = km.kmeans_fit(pts, seeds)
    assert [(c.x, c.y) for c in final] == [(0, -1), (0, 1), (0, 10)]
    assert rounds == 1
    rep = {r["cluster"]: r for r in km.cluster_report(pts, final).collect()}
    assert {k: (r["language"], r["percent"], r["size"], r["median_score"]) for k, r in rep.items()} == {
        0: ("JavaScript", 100.0, 2, -4), 1: ("JavaScript", 100.0, 2, 1), 2: ("JavaScript", 100.0, 2, 10)}


def test_one_round_truncates_toward_zero(spark):
    vec = spark.createDataFrame([(i, 0, y) for i, y in enumerate([-6, -3, 1, 2, 10, 11])],
                                "question_id long, x long, y long")
    seeds = [km.Centroid(0, 0, 1), km.Centroid(1, 0, 1), km.Centroid(2, 0, 10)]
    new, stats = km.update_round(km.weighted_points(vec), seeds)
    assert [(c.y, s["points"]) for c, s in zip(new, stats)] == [(-1, 4), (1, 0), (10, 2)]
    assert sum(km.moved(seeds, new)) == 4


def test_nearest_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(0, 5)], "x long, y long")
    r = km.assign(df, [km.Centroid(0, 0, 0), km.Centroid(1, 0, 10)]).collect()[0]
    assert (r["cluster"], r["distance"]) == (0, 25)


# -- survey ----------------------------------------------------------------------------

SURVEY = """case_id,telfs,teage,tesex,t010101,t180101,t050101,t180501,t180201,t500101
a,1,22,1,480,30,420,60,90,10
b,2,15,1,450,30,300,0,30,0
c,3,23,2,600,0,0,0,120,0
d,4,56,2,540,0,0,0,60,0
e,5,55,1,600,0,0,0,60,0
a,1,22,1,480,30,420,60,90,10
"""


def test_time_usage_grouped(spark, scratch):
    s = read_survey_csv(spark, _write(scratch, "survey.csv", SURVEY))
    g = [tuple(r) for r in sv.time_usage_grouped(sv.time_usage_summary(s)).collect()]
    assert g == [("not working", "active", "female", 10.0, 0.0, 2.0),
                 ("not working", "elder", "female", 9.0, 0.0, 1.0),
                 ("working", "young", "male", 8.3, 6.5, 1.0)]
    rep = [tuple(r) for r in sv.time_usage_report(sv.time_usage_summary(s)).collect()]
    assert rep == [("not working", "female", "active", 10.0, 0.0, 2.0),
                   ("not working", "female", "elder", 9.0, 0.0, 1.0),
                   ("working", "male", "young", 8.3, 6.5, 1.0)]


def test_activity_classes_from_names():
    cls = sv.activity_columns(["tucaseid", "t010101", "t180101", "t180501", "t180201", "t500101", "t050101"])
    assert cls == {"primary": ["t010101", "t180101"], "working": ["t180501", "t050101"], "other": ["t180201"]}
    with pytest.raises(ValueError):
        sv.activity_columns(["t010101", "t180201"])


def test_age_boundaries(spark):
    df = spark.createDataFrame([("x", 1.0, 22.5, 2.0), ("y", 3.0, 22.0, 1.0), ("z", 2.0, 55.0, 1.0)],
                               "tucaseid string, telfs double, teage double, tesex double")
    got = {r[0]: tuple(r[1:]) for r in df.select("tucaseid", *sv.demographic_labels()).collect()}
    assert got == {"x": ("working", "elder", "female"), "y": ("not working", "young", "male"),
                   "z": ("working", "active", "male")}


# -- linkage ----------------------------------------------------------------------------

BLOCK_A = '''"id_1","id_2","s0","s1","s2","s3","s4","s5","s6","s7","s8","matched"
1,2,1,?,1,?,1,1,1,1,1,TRUE
3,4,1,?,1,?,1,1,1,1,?,TRUE
'''
BLOCK_B = '''5,6,0,?,0.5,?,1,1,1,1,0,FALSE
"id_1","id_2","s0","s1","s2","s3","s4","s5","s6","s7","s8","matched"
7,8,0.5,1,1,?,0,1,1,1,0,false
'''
BLOCK_C = '''"id_1","id_2","s0","s1","s2","s3","s4","s5","s6","s7","s8","matched"
'''


@pytest.fixture()
def pairs(spark, scratch):
    d = os.path.join(scratch, "blocks")
    os.makedirs(d)
    for name, body in (("block_1.csv", BLOCK_A), ("block_2.csv", BLOCK_B), ("block_3.csv", BLOCK_C)):
        _write(d, name, body)
    return parse_match_lines(read_match_files(spark, d + "/block_*.csv"), keep=("source_file",))


def test_threshold_counts(pairs):
    scored = lk.match_score(pairs)
    assert sorted(r["score"] for r in scored.collect()) == [3.5, 4.0, 4.0, 5.0]
    got = {r["matched"]: r["pairs"] for r in lk.threshold_label_counts(scored).collect()}
    assert got == {True: 2, False: 1}


def test_column_stats(pairs):
    st = {r["pos"]: r for r in lk.column_stats(pairs).collect()}
    assert (st[0]["count"], st[0]["mean"], st[0]["max"], st[0]["min"], st[0]["missing"]) == (4, 0.625, 1.0, 0.0, 0)
    assert abs(st[0]["stdev"] - 0.414578) < 1e-6
    assert (st[3]["count"], st[3]["missing"], st[3]["mean"], st[3]["stdev"]) == (0, 4, None, None)
    sep = {r["pos"]: r for r in lk.feature_separation(pairs).collect()}
    assert (sep[0]["missing"], sep[0]["mean_gap"], sep[0]["stdev_sum"]) == (0, 0.75, 0.25)
    assert sep[3]["mean_gap"] is None


def test_malformed_line_fails(spark):
    # Deliberately corrupted comparison lines, made up for the test.
    lines = spark.createDataFrame([("f", 1, "1,2,1,?,1,?,1,1,1,1,1,MAYBE")], "source_file string, line_no int, line string")
    assert "malformed" in _fails(lambda: parse_match_lines(lines).collect())
    lines = spark.createDataFrame([("f", 1, "1,2,x,?,1,?,1,1,1,1,1,TRUE")], "source_file string, line_no int, line string")
    assert "malformed" in _fails(lambda: parse_match_lines(lines).collect())
    short = spark.createDataFrame([("f", 1, "1,2,1")], "source_file string, line_no int, line string")
    assert "malformed" in _fails(lambda: parse_match_lines(short).collect())


def test_nan_is_missing(spark):
    lines = spark.createDataFrame([("f", 1, "1,2,NaN,?,1,?,1,1,1,1,1,TRUE")], "source_file string, line_no int, line string")
    r = parse_match_lines(lines).collect()[0]
    assert r["scores"][0] is None and r["scores"][2] == 1.0


# -- flights -----------------------------------------------------------------------------

def _flight(carrier, dest, delay, date="2016-01-01", origin="10", ocity="20", dcity="30"):
    f = [""] * 24
    f[2], f[3], f[5], f[6], f[8], f[9], f[20] = date, carrier, origin, ocity, dest, dcity, delay
    return ",".join(f)


FLIGHTS = "\n".join([_flight("AA", "10", "5"), _flight("AA", "9", ""), _flight("B6", "", "1"),
                     _flight("AA", "9", "-3"), _flight("AA", "9", "12")]) + "\n"


def test_secondary_sort(spark, scratch):
    f = parse_flights(read_flight_csv(spark, _write(scratch, "fl.csv", FLIGHTS)))
    out = fl.secondary_sort(f, 2).collect()
    by_carrier = {}
    for r in out:
        by_carrier.setdefault(r["carrier"], []).append((r["dest_airport_id"], r["arr_delay"], r["pos"]))
    assert by_carrier["AA"] == [(9, 12.0, 1), (9, 0.0, 2), (9, -3.0, 3), (10, 5.0, 4)]
    assert by_carrier["B6"] == [(0, 1.0, 1)]
    assert "partitions" in _fails(lambda: fl.secondary_sort(f, 0))


def test_flight_junk_fails(spark, scratch):
    # A delay of "abc" is deliberately corrupted input, made up for the test.
    f = parse_flights(read_flight_csv(spark, _write(scratch, "bad.csv", _flight("AA", "9", "abc") + "\n")))
    assert "not a number" in _fails(lambda: f.collect())


def test_lookup_join(spark, scratch):
    f = parse_flights(read_flight_csv(spark, _write(scratch, "fl.csv", FLIGHTS)))
    lookups = spark.createDataFrame([("L_UNIQUE_CARRIERS", "AA", "American "), ("L_AIRPORT_ID", "9", "Nine"),
                                     ("L_AIRPORT_ID", "0", "Zero"), ("L_CITY_MARKET_ID", "20", "Twenty")],
                                    "table_name string, code string, description string")
    out = fl.flight_lookup_join(f, lookups).collect()
    assert len(out) == 5
    assert {r["airline"] for r in out} == {"American ", None}
    assert sorted((r["dest_airport"] or "") for r in out) == ["", "Nine", "Nine", "Nine", "Zero"]
    dup = lookups.unionByName(lookups.limit(1))
    assert "more than once" in _fails(lambda: fl.flight_lookup_join(f, dup).collect())


# -- articles and pages ---------------------------------------------------------------------

DUMP = '''"<page><title>Blue Mill (museum)</title><text>#REDIRECT [[Blue Mill]]</text></page>",
"<page><title>North Pier</title><text>#REDIRECT [[Harbour]]</text></page>",
'''


def test_article_parse_and_ranking(spark, scratch):
    arts = parse_articles(read_article_dump(spark, _write(scratch, "dump.txt", DUMP)))
    assert arts.collect()[1].asDict() == {"title": "North Pier", "text": "#REDIRECT [[Harbour]]"}
    assert tx.language_mentions(arts).count() == 0
    texts = spark.createDataFrame([("Java Java Scala",), ("Java C++",), ("java Scala,",), ("Java,\tScala",)], "text string")
    got = [tuple(r) for r in tx.language_mentions(texts).collect()]
    assert got == [("Java", 2), ("C++", 1), ("Scala", 1)]
    pairs = {(r[0], r[1]): r[2] for r in tx.language_pairs(texts).collect()}
    assert pairs == {("Java", "C++"): 1, ("Java", "Scala"): 1}


def test_article_without_separator_fails(spark):
    # A deliberately broken dump line, made up for the test.
    lines = spark.createDataFrame([('"<page><title>x</title>no text</page>",',)], "line string")
    assert "separator" in _fails(lambda: parse_articles(lines).collect())


def test_page_text_and_words(spark):
    html = ('<title>Cat</title><script>var t="</p>";</script><!-- cat --><p>The c<b>at</b> &amp; the cat.</p>')
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<P>A&amp;lt;b &#65;</P>")],
                                  "page_id long, html string")
    t = {r["page_id"]: r["text"] for r in tx.page_text(pages).collect()}
    assert t == {1: "cat the cat & the cat.", 2: None, 3: "", 4: "a&lt;b A"}
    top = [(r["rank"], r["word"], r["count"]) for r in tx.top_words_per_page(tx.page_text(pages)).where("page_id = 1").collect()]
    assert top == [(1, "cat", 2), (2, "the", 2), (3, "&", 1), (4, "cat.", 1)]


def test_languages_list():
    assert LANGUAGES[0] == "JavaScript" and LANGUAGES[-1] == "Groovy" and len(LANGUAGES) == 15


def test_match_folder_reader(spark, scratch):
    lines = spark.createDataFrame(
        [("block_1.csv", BLOCK_A.splitlines()[i]) for i in range(3)]
        + [("block_2.csv", line) for line in BLOCK_B.splitlines()]
        + [("block_3.csv", BLOCK_C.strip())],
        "source_file string, line string")
    out = os.path.join(scratch, "folders")
    lines.write.partitionBy("source_file").text(out)
    from quarry.sources.linkage import read_match_folder
    got = parse_match_lines(read_match_folder(spark, out), keep=("source_file",))
    assert sorted((r["source_file"], r["id_1"]) for r in got.collect()) == [
        ("block_1.csv", 1), ("block_1.csv", 3), ("block_2.csv", 5), ("block_2.csv", 7)]


def test_survey_csv_rejects_empty_cells(spark, scratch):
    # A deliberately incomplete survey row, made up for the test.
    p = _write(scratch, "s.csv", "case_id,telfs,teage\na,1,\n")
    assert "empty survey cell" in _fails(lambda: read_survey_csv(spark, p).collect())


def test_posting_csv_keeps_tag_spaces(spark, scratch):
    p = _write(scratch, "p.csv", "1,5,,,2, Java\n1,6,,,2,php \n")
    got = {r["id"]: r["tag"] for r in read_posts_csv(spark, p).collect()}
    assert got == {5: " Java", 6: "php "}


def test_flight_csv_with_header(spark, scratch):
    from quarry.functions.constants import FLIGHT_FIELDS
    p = _write(scratch, "h.csv", ",".join(FLIGHT_FIELDS) + "\n" + _flight("AA", "9", "-3") + "\n")
    got = parse_flights(read_flight_csv(spark, p, header=True)).collect()
    assert [(r["carrier"], r["dest_airport_id"], r["arr_delay"]) for r in got] == [("AA", 9, -3.0)]
