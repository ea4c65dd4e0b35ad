"""Streaming jobs: results equal the batch answer whatever the batch boundaries, and a
restart from the checkpoint neither loses nor repeats rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.streaming import jobs
from tests.helpers import assert_same, duck


def _split(spark, src, folder, parts):
    """Write ``src`` as ``parts`` files, each a slice of the rows, plus a re-delivered copy
    of the first slice at the end."""
    df = spark.read.parquet(src)
    os.makedirs(folder)
    n = df.count()
    df = df.withColumn("_rn", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in df.select("_rn").collect())
    bounds = [ids[i * n // parts] for i in range(parts)] + [ids[-1] + 1]
    files = []
    for i in range(parts):
        part = df.where((F.col("_rn") >= bounds[i]) & (F.col("_rn") < bounds[i + 1])).drop("_rn")
        files.append(part)
    files.append(files[0])
    return files


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


def _feed(spark, scratch, src, run, parts=4):
    """Deliver the first half, run, deliver the rest (and a repeat), run again from the
    same checkpoint."""
    inbox = os.path.join(scratch, "inbox")
    files = _split(spark, src, inbox + "_src", parts)
    os.makedirs(inbox)
    out = os.path.join(scratch, "out")
    _deliver_flat(files, inbox, 0, parts // 2)
    run(inbox, out)
    _deliver_flat(files, inbox, parts // 2, len(files))
    run(inbox, out)
    return out


def _deliver_flat(files, inbox, start, stop):
    for i in range(start, stop):
        tmp = inbox + f"_stage_{i:03d}"
        files[i].coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.link(os.path.join(tmp, name), os.path.join(inbox, f"part_{i:03d}.parquet"))


def test_posts_dedup_restart(spark, sf0001, scratch, con):
    out = _feed(spark, scratch, os.path.join(sf0001, "posts.parquet"),
                lambda i, o: jobs.run_posts_dedup(spark, i, o, max_files=1))
    from quarry.plans.streams import POSTS_STREAM_DEDUP_SQL
    assert_same(jobs.read_posts_versions(spark, out), con, POSTS_STREAM_DEDUP_SQL)


def test_tag_question_counts_restart(spark, sf0001, scratch, con):
    out = _feed(spark, scratch, os.path.join(sf0001, "posts.parquet"),
                lambda i, o: jobs.run_tag_question_counts(spark, i, o, max_files=1))
    from quarry.plans.streams import STREAM_TAG_QUESTION_COUNTS_SQL
    assert_same(jobs.read_tag_question_counts(spark, out), con, STREAM_TAG_QUESTION_COUNTS_SQL)


def test_best_answer_score_restart(spark, sf0001, scratch, con):
    out = _feed(spark, scratch, os.path.join(sf0001, "posts.parquet"),
                lambda i, o: jobs.run_best_answer_score(spark, i, o, max_files=1))
    from quarry.plans.streams import STREAM_BEST_ANSWER_SCORE_SQL
    assert_same(jobs.read_best_answer_score(spark, out), con, STREAM_BEST_ANSWER_SCORE_SQL)


def _best_scores(spark, scratch, batches):
    """Result after batches of made-up answers ``(id, question, score, exported_at)``, one file each."""
    src, out = os.path.join(scratch, "flat"), os.path.join(scratch, "out")
    os.makedirs(src)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "id long, parent_id long, score int, at string").select(
            F.lit(2).alias("post_type"), "id", F.lit(None).cast("long").alias("accepted_answer"), "parent_id", "score",
            F.lit(None).cast("string").alias("tag"), F.to_timestamp_ntz("at").alias("created_at"),
            F.to_timestamp_ntz("at").alias("exported_at"))
        df.coalesce(1).write.parquet(os.path.join(scratch, f"b{i}"))
        for name in os.listdir(os.path.join(scratch, f"b{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(scratch, f"b{i}", name), os.path.join(src, f"p{i}.parquet"))
        jobs.run_best_answer_score(spark, src, out, max_files=1)
    return sorted(tuple(r) for r in jobs.read_best_answer_score(spark, out).collect())


def test_rescore_can_lower_best(spark, scratch):
    assert _best_scores(spark, scratch, [[(10, 1, 50, "2017-01-15"), (11, 1, 3, "2017-01-15")],
                                         [(10, 1, 2, "2017-02-15")]]) == [(1, 2, 3)]


def test_answer_moves_to_another_question(spark, scratch):
    assert _best_scores(spark, scratch, [
        [(10, 1, 50, "2017-01-15"), (11, 1, 3, "2017-01-15"), (13, 3, 7, "2017-01-15")],
        [(10, 2, 50, "2017-02-15"), (13, 2, 8, "2017-02-15")],
        [(12, 1, 4, "2017-02-15"), (10, 1, 50, "2017-01-15")]]) == [(1, 2, 4), (2, 2, 50)]


def test_flight_stats_restart(spark, sf0001, scratch):
    out = _feed(spark, scratch, os.path.join(sf0001, "flights.parquet"),
                lambda i, o: jobs.run_flight_delay_stats(spark, i, o, max_files=1))
    # The first quarter is delivered twice, and every delivered row counts.
    got = {(r["carrier"], r["fl_date"]): r["flights"] for r in jobs.read_flight_delay_stats(spark, out).collect()}
    delivered = duckdb.sql("SELECT unique_carrier, fl_date, count(*) "
                           f"FROM read_parquet('{scratch}/inbox/*.parquet') GROUP BY 1, 2").fetchall()
    assert got == {(c, d): n for c, d, n in delivered}


def test_linkage_counts_restart(spark, sf0001, scratch):
    out = _feed(spark, scratch, os.path.join(sf0001, "match_lines.parquet"),
                lambda i, o: jobs.run_linkage_label_counts(spark, i, o, max_files=1))
    got = {r["matched"]: r["pairs"] for r in jobs.read_linkage_label_counts(spark, out).collect()}
    from quarry.plans.linkage import LINKAGE_THRESHOLD_COUNTS_SQL
    delivered = duckdb.connect()
    delivered.sql(f"CREATE VIEW match_lines AS SELECT * FROM read_parquet('{scratch}/inbox/*.parquet')")
    assert got == dict(delivered.sql(LINKAGE_THRESHOLD_COUNTS_SQL).fetchall())


def test_page_words_restart(spark, sf0001, scratch, con):
    out = _feed(spark, scratch, os.path.join(sf0001, "web_pages.parquet"),
                lambda i, o: jobs.run_page_word_counts(spark, i, o, max_files=1))
    from quarry.plans.text import PAGES_SQL_PREFIX
    assert_same(jobs.read_page_word_counts(spark, out), con, PAGES_SQL_PREFIX +
                "SELECT word, count(*) AS count, count(DISTINCT page_id) AS pages FROM page_words GROUP BY word")


def test_malformed_line_fails_stream(spark, scratch):
    # A deliberately corrupted comparison line, made up for the test.
    src = os.path.join(scratch, "lines")
    spark.createDataFrame([("f", 1, "1,2,oops")], "source_file string, line_no int, line string") \
         .coalesce(1).write.parquet(src)
    with pytest.raises(Exception):
        jobs.run_linkage_label_counts(spark, src, os.path.join(scratch, "out"))


@pytest.fixture()
def rocksdb(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    yield
    spark.conf.set(key, old)


def test_best_answer_score_with_state_store(spark, sf0001, scratch, con, rocksdb):
    out = _feed(spark, scratch, os.path.join(sf0001, "posts.parquet"),
                lambda i, o: jobs.run_best_answer_score(spark, i, o, max_files=1))
    from quarry.plans.streams import STREAM_BEST_ANSWER_SCORE_SQL
    assert_same(jobs.read_best_answer_score(spark, out), con, STREAM_BEST_ANSWER_SCORE_SQL)


def test_rescore_can_lower_best_with_state_store(spark, scratch, rocksdb):
    test_rescore_can_lower_best(spark, scratch)
