"""Streaming jobs: each reads a table as a stream, keeps its result current in a table
below ``out_dir``, and can be stopped and restarted from its checkpoint without losing
or repeating rows.

Every ``run_*`` function processes everything available (``availableNow``) and returns
the finished query; ``read_*`` functions return the current result.  Long-running
deployments use the same functions with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.constants import LANGUAGES, MATCH_THRESHOLD
from quarry.functions.text import visible_text, words
from quarry.operators.linkage import pair_score
from quarry.sources.linkage import with_parsed_fields
from quarry.sources.posts import POSTS_SCHEMA
from quarry.streaming.io import (
    read_parquet_stream, read_upserted, run_until_caught_up, table_schema, upsert_batches,
)


def _start(df: DataFrame, out_dir: str, mode: str, sink, trigger_once: bool = True):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/_checkpoint")
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="10 seconds")
    if callable(sink):
        return w.foreachBatch(sink).start()
    return w.format("parquet").start(sink)


# -- posts: versions appended once -------------------------------------------------

def run_posts_dedup(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Append each post version ``(id, exported_at)`` once to ``out_dir/versions``.

    A version re-delivered later, in the same or any later batch, is dropped by the
    deduplication state, which the checkpoint keeps across restarts.  The parquet sink
    commits each batch's files atomically, so a restart neither loses nor repeats rows.
    """
    s = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files)
    return run_until_caught_up(_start(s.dropDuplicates(["id", "exported_at"]), out_dir, "append",
                                      f"{out_dir}/versions"))


def read_posts_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).parquet(f"{out_dir}/versions")


# -- questions per language and day --------------------------------------------------

TAG_DAY_SCHEMA = T.StructType([T.StructField("tag", T.StringType()), T.StructField("day", T.DateType()),
                               T.StructField("questions", T.LongType())])


def run_tag_question_counts(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Distinct new questions per listed language and creation day, upserted per batch.

    A question counts once per id whatever export or delay it arrives with; a late row
    updates the count of its own day.
    """
    s = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files)
    q = (s.where((F.col("post_type") == 1) & F.col("tag").isin(list(LANGUAGES)))
          .select("id", "tag", F.to_date("created_at").alias("day"))
          .dropDuplicates(["id", "tag", "day"])
          .groupBy("tag", "day").agg(F.count(F.lit(1)).alias("questions")))
    return run_until_caught_up(_start(q, out_dir, "update", upsert_batches(f"{out_dir}/counts", ["tag", "day"])))


def read_tag_question_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/counts", ["tag", "day"], TAG_DAY_SCHEMA)


# -- best answer score per question --------------------------------------------------

ANSWER_STATE_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType()), T.StructField("parent_id", T.LongType()),
    T.StructField("score", T.IntegerType()), T.StructField("exported_at", T.TimestampNTZType())])
_ANSWER_LOG_SCHEMA = T.StructType(list(ANSWER_STATE_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
BEST_SCHEMA = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("answers", T.LongType()),
                            T.StructField("best_score", T.IntegerType())])


def _best_answer_batch(out_dir: str):
    answers_path, results_path = f"{out_dir}/answers", f"{out_dir}/results"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # State per answer: every version seen, one folder per batch.
        batch.write.mode("overwrite").parquet(f"{answers_path}/batch_id={batch_id}")
        seen = spark.read.schema(_ANSWER_LOG_SCHEMA).parquet(answers_path) \
                    .where(F.col("batch_id") <= batch_id).drop("batch_id")
        changed = batch.select("answer_id").distinct()
        # Questions whose answers changed: the parents of new versions and of the
        # earlier versions they replace.
        touched = seen.join(changed, "answer_id", "left_semi").select("parent_id").distinct()
        # Every version of each answer that ever stood under them: the latest may stand
        # under another question.
        theirs = seen.join(touched, "parent_id", "left_semi").select("answer_id").distinct()
        current = (seen.join(theirs, "answer_id", "left_semi")
                   .groupBy("answer_id").agg(F.max_by(F.struct("parent_id", "score"), "exported_at").alias("v"))
                   .select("answer_id", "v.parent_id", "v.score").join(touched, "parent_id", "left_semi"))
        best = current.groupBy(F.col("parent_id").alias("question_id")).agg(
            F.count(F.lit(1)).alias("answers"), F.max("score").alias("best_score"))
        # A touched question that lost all its answers to rescoring gets a tombstone.
        out = touched.select(F.col("parent_id").alias("question_id")).join(best, "question_id", "left")
        upsert_batches(results_path, ["question_id"])(out, batch_id)
    return process


def run_best_answer_score(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Keep each question's answer count and best current answer score.

    Each answer counts once, under the question and with the score of its latest export,
    so a rescore may lower the best and an answer may move between questions.  Versions are
    appended to an answer log, from which each batch recomputes the questions it touched.
    """
    s = read_parquet_stream(spark, source, POSTS_SCHEMA, max_files)
    a = s.where((F.col("post_type") == 2) & F.col("parent_id").isNotNull()).select(
        F.col("id").alias("answer_id"), "parent_id", "score", "exported_at")
    return run_until_caught_up(_start(a, out_dir, "append", _best_answer_batch(out_dir)))


def read_best_answer_score(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/results", ["question_id"], BEST_SCHEMA).where(
        F.col("answers") > 0)


# -- flights per carrier and day -----------------------------------------------------

FLIGHT_DAY_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()), T.StructField("fl_date", T.StringType()),
    T.StructField("flights", T.LongType()), T.StructField("flown", T.LongType()),
    T.StructField("late", T.LongType()), T.StructField("mean_delay", T.DoubleType())])


def run_flight_delay_stats(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Running flights, flown flights, late arrivals (> 15 min) and mean delay per
    carrier and day; every record counts, repeats included."""
    from quarry.functions.columns import strict_number
    s = read_parquet_stream(spark, source, table_schema(spark, source), max_files)
    delay = strict_number(F.nullif(F.col("arr_delay"), F.lit("")), "double", "arr_delay")
    q = (s.select(F.col("unique_carrier").alias("carrier"), "fl_date", delay.alias("d"))
          .groupBy("carrier", "fl_date")
          .agg(F.count(F.lit(1)).alias("flights"), F.count("d").alias("flown"),
               F.count_if(F.col("d") > 15).alias("late"), F.avg("d").alias("mean_delay")))
    return run_until_caught_up(_start(q, out_dir, "update", upsert_batches(f"{out_dir}/stats", ["carrier", "fl_date"])))


def read_flight_delay_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/stats", ["carrier", "fl_date"], FLIGHT_DAY_SCHEMA)


# -- likely matches per label --------------------------------------------------------

LABEL_SCHEMA = T.StructType([T.StructField("matched", T.BooleanType()), T.StructField("pairs", T.LongType())])


def run_linkage_label_counts(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Running count of pairs scoring at least 4 per match label; header lines are
    skipped wherever they arrive and a malformed line fails the stream."""
    s = read_parquet_stream(spark, source, table_schema(spark, source), max_files)
    parsed = with_parsed_fields(s.select("source_file", "line_no", "line")).where(~F.col("is_header"))
    q = (parsed.where(pair_score() >= MATCH_THRESHOLD)
         .groupBy("matched").agg(F.count(F.lit(1)).alias("pairs")))
    return run_until_caught_up(_start(q, out_dir, "update", upsert_batches(f"{out_dir}/counts", ["matched"])))


def read_linkage_label_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/counts", ["matched"], LABEL_SCHEMA)


# -- word counts over pages ----------------------------------------------------------

WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                            T.StructField("pages", T.LongType())])


def run_page_word_counts(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None):
    """Running occurrences and page counts per word; a page delivered twice counts once.

    Each page's words are sorted inside the row, so the first of each run marks one more
    page for that word without a distinct count.
    """
    s = read_parquet_stream(spark, source, table_schema(spark, source), max_files)
    pages = s.select("page_id", "html").dropDuplicates(["page_id"])
    sorted_words = pages.select(F.array_sort(words(visible_text("html"))).alias("s"))
    e = sorted_words.select(F.posexplode("s").alias("i", "word"), "s")
    first = (F.col("i") == 0) | (F.get(F.col("s"), F.col("i") - 1) != F.col("word"))
    q = e.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.count_if(first).alias("pages"))
    return run_until_caught_up(_start(q, out_dir, "update", upsert_batches(f"{out_dir}/words", ["word"])))


def read_page_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/words", ["word"], WORD_SCHEMA)
