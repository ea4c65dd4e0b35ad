"""Physical plan checks: shuffles, pruning and Python-free hot paths."""

import pytest

from quarry.plans import clustering, flights, linkage, qa, survey, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [qa.best_answer_score, qa.tag_answer_profile, survey.time_usage_report,
                                linkage.linkage_threshold_counts, linkage.column_stats, flights.flight_lookup_join,
                                text.page_top_words, text.article_language_ranking, flights.carrier_daily_delays])
def test_no_python_in_plan(spark, sf0001, fn):
    p = _plan(fn(spark, sf0001))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_secondary_sort_has_one_exchange_and_one_sort(spark, sf0001):
    p = _plan(flights.flight_delay_sort(spark, sf0001, partitions=4))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.count("Sort [") == 1


def test_secondary_sort_colocates_carriers(spark, sf0001):
    df = flights.flight_delay_sort(spark, sf0001, partitions=3)
    from pyspark.sql import functions as F
    parts = df.select("carrier", F.spark_partition_id().alias("p")).distinct().groupBy("carrier").count()
    assert parts.where("count > 1").count() == 0


def test_posts_scan_prunes_columns(spark, sf0001):
    p = _plan(qa.split_posts(spark, sf0001))
    read = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("score" not in line and "tag" not in line for line in read)


def test_answers_are_aggregated_before_the_join(spark, sf0001):
    p = _plan(qa.best_answer_score(spark, sf0001))
    # partial aggregation of the answers happens below the join
    join_at = p.find("Join")
    assert "partial_max" in p[join_at:]


def test_topk_is_bounded(spark, sf0001):
    p = _plan(text.corpus_top_words(spark, sf0001))
    assert "TakeOrderedAndProject" in p


def test_kmeans_independent_of_partitioning(spark, sf0001):
    a = sorted(tuple(r) for r in clustering.kmeans_fit(spark, sf0001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = sorted(tuple(r) for r in clustering.kmeans_fit(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


@pytest.mark.parametrize("fn", [qa.best_answer_score, qa.unanswered_questions_per_tag])
def test_posts_are_shuffled_once(spark, sf0001, fn):
    """Questions and answers come from one current-state frame; its shuffle is reused."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        p = _final_plan(fn(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    final = p.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    shuffles = [ln for ln in final.splitlines() if "Exchange hashpartitioning(id" in ln and "ReusedExchange" not in ln]
    assert len(shuffles) == 1


def test_hot_question_join_equals_plain_join(spark, sf0001):
    """With a low threshold the popular questions take the broadcast route; the pairs
    are the same as a plain join's."""
    from pyspark.sql import functions as F
    from quarry.operators import posts as po
    cur = qa.latest(spark, sf0001, ("id", "post_type", "parent_id", "tag", "score"))
    q, a = po.questions(cur), po.answers(cur)
    assert a.groupBy("parent_id").count().where("count > 20").count() > 0
    hot = po.join_answers_to_questions(q, a, hot_answers=20)
    plain = q.join(a, F.col("question_id") == F.col("parent_id"))
    assert "BroadcastHashJoin" in _plan(hot)
    assert sorted(tuple(r) for r in hot.collect()) == sorted(tuple(r) for r in plain.select(*hot.columns).collect())


def test_orphans_with_hot_missing_parents(spark, sf0001):
    from quarry.operators import posts as po
    cur = qa.latest(spark, sf0001, ("id", "post_type", "parent_id"))
    a = sorted(tuple(r) for r in po.orphan_answers(cur).collect())
    b = sorted(tuple(r) for r in po.orphan_answers(cur.checkpoint()).collect())
    assert a == b and a


def test_tag_profile_reads_the_posts_once(spark, sf0001):
    """What is left to do after the posts are summed up starts from the sums."""
    p = _plan(qa.tag_answer_profile(spark, sf0001))
    assert "FileScan" not in p and "Scan ExistingRDD" in p


def test_tag_profile_of_odd_rows(spark):
    """Languages without answers, answers without a score, other tags and lone answers."""
    from quarry.operators import posts as po
    q = spark.createDataFrame([(1, "Java"), (2, "Java"), (3, "Java"), (4, "PHP"), (5, None), (6, "java"), (7, "Perl")],
                              "question_id long, tag string")
    a = spark.createDataFrame([(10, 1, 4), (11, 1, 7), (12, 2, -2), (13, 2, None), (14, 5, 1), (15, 6, 1), (16, 99, 9), (17, 7, None)],
                              "answer_id long, parent_id long, answer_score int")
    got = po.tag_answer_profile(po.best_answer_score(q, a, unanswered=True), ["Java", "PHP", "Perl"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Java", 3, 2, 4, 2 / 3, 2), ("PHP", 1, 0, 0, 0.0, None), ("Perl", 1, 1, 1, 1.0, None)]
