"""Inputs that the sample tables lack: bad lines, posts without answers, character references.
All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import visible_text
from quarry.plans import clustering, qa, text
from quarry.sources.posts import POSTS_SCHEMA, read_posts_csv


@pytest.mark.parametrize("job", [text.article_language_ranking, text.article_term_counts, text.article_language_pairs, text.articles_load])
def test_an_article_without_separator_fails_every_job(spark, scratch, job):
    good = '"<page><title>T</title><text>Java and PHP</text></page>",'
    spark.createDataFrame([(good,), ("no separator here",)], "line string").write.parquet(f"{scratch}/article_lines.parquet")
    with pytest.raises(Exception, match="no title/text separator"):
        job(spark, scratch).collect()


def test_character_references(spark):
    pages = ["caf&eacute; x", "caf&eacute; &#33;", "&#65;&#x42;c &#xe9;&#8364;&#128512;", "&amp;#33; &amp;lt;", "&#0; &#xd800; &#9999999; &#99999999;",
             "&#; &#x; &#33", "a&#32;&#32;b", "&#00000065;&#x0000000042;&#x110000000000000041;&#000;", None, ""]
    df = spark.createDataFrame([*enumerate(pages)], "i int, html string")
    got = [r.t for r in df.select("i", visible_text("html").alias("t")).orderBy("i").collect()]
    assert got == ["caf&eacute; x", "caf&eacute; !", "ABc é€😀", "&#33; &lt;",
                   "� � � �", "&#; &#x; &#33", "a b", "AB��", None, ""]


def test_a_filter_on_page_text_reaches_the_scan(spark, sf0001):
    plan = text.page_text(spark, sf0001).where(F.col("page_id") == 7)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page_id,7)" in plan


@pytest.mark.parametrize("job", [
    clustering.nearest_centroid, clustering.centroid_update, clustering.kmeans_fit, clustering.cluster_dominant_category,
    clustering.cluster_median, clustering.qa_score_clusters, clustering.approx_cluster_report, clustering.kmeans_per_language,
    clustering.cluster_assignments])
def test_questions_without_answers_give_no_clusters(spark, scratch, job):
    rows = [(1, i, None, None, 3, "Java", None, None) for i in range(5)]
    posts = spark.createDataFrame(rows, POSTS_SCHEMA).withColumn("created_at", F.lit("2016-01-01").cast("timestamp_ntz"))
    posts.withColumn("exported_at", F.col("created_at")).write.parquet(f"{scratch}/posts.parquet")
    assert job(spark, scratch).collect() == []
    assert qa.best_answer_score(spark, scratch).collect() == []


@pytest.mark.parametrize("line", ["1,,,,3,Java", "1,7,,,,Java", ",7,,,3,Java", "1, ,,,3,Java"])
def test_a_posting_without_type_id_or_score_fails(spark, scratch, line):
    with open(f"{scratch}/posts.csv", "w") as f:
        f.write("2,8,,1,5\n" + line + "\n")
    with pytest.raises(Exception, match="empty posting cell in (post_type|id|score)"):
        read_posts_csv(spark, f"{scratch}/posts.csv").select("tag").collect()
