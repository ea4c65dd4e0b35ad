"""URL verdicts against a plain reading of the rules, and the cascade's exactness."""

import re

from pyspark.sql import functions as F

from quarry.llm.url_filter import cascade, judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("org", "", "block"), ("a.org", "/x", "allow"), ("both.io", "/", "allow"), ("both.io", "/", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme/en/", "http://example.com/en/a?b#c", "HTTP://WWW.Example.COM/en/", "http://example.com", "http://com/",
        "http://example.com?x=/en/", "https://x.example.com/en/1", "ftp://b.net/es/", "ftp://b.net/es", "http://notcom/", "http://.com/",
        "http://q.org", "http://a.org/xyz", "http://both.io/", "x://y.com/http://z.net/es/", "http://" + "a." * 3000 + "com/" + "p" * 9000,
        "http://É.com/en/", "http://u:p@b.net:80/es/"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v == "block") for h, p, v in RULES
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fits:
        return host, path, None, "allow"
    return host, path, max(fits)[2], "block" if max(fits)[3] else "allow"


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, URLS[3]), (None, URLS[3])], "page_id long, url string")
    pages = pages.withColumn("host", F.lit(1)).withColumn("rule", F.lit(2))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in judge_urls(pages, rules).collect()]
    assert got == [(i, *plain(u)) for i, u in [*enumerate(URLS), (0, URLS[3]), (None, URLS[3])]]
    assert {r[4] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 7 = 0").unionByName(spark.createDataFrame([("elsewhere",), (None,)], "key string"))
    member = cascade(listed, keys)
    assert keys.where(member(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0
    assert keys.where(member(F.col("key"))).count() == 2858
