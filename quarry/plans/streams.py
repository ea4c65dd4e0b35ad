"""Streaming jobs run over a folder of tables until caught up, returning their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir, table_path
from quarry.streaming import jobs


def posts_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post versions, each once, from the posts table read as a stream."""
    out = new_output_dir(spark, "posts_stream_dedup")
    jobs.run_posts_dedup(spark, table_path(data_dir, "posts"), out)
    return jobs.read_posts_versions(spark, out)


def stream_tag_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct new questions per listed language and day, kept current as posts stream in."""
    out = new_output_dir(spark, "stream_tag_question_counts")
    jobs.run_tag_question_counts(spark, table_path(data_dir, "posts"), out)
    return jobs.read_tag_question_counts(spark, out)


def stream_best_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer count and best current score per question, kept current as answers stream in."""
    out = new_output_dir(spark, "stream_best_answer_score")
    jobs.run_best_answer_score(spark, table_path(data_dir, "posts"), out)
    return jobs.read_best_answer_score(spark, out)


def stream_flight_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-carrier, per-day flight and delay figures."""
    out = new_output_dir(spark, "stream_flight_delay_stats")
    jobs.run_flight_delay_stats(spark, table_path(data_dir, "flights"), out)
    return jobs.read_flight_delay_stats(spark, out)


def stream_linkage_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of likely matches per label as comparison lines stream in."""
    out = new_output_dir(spark, "stream_linkage_label_counts")
    jobs.run_linkage_label_counts(spark, table_path(data_dir, "match_lines"), out)
    return jobs.read_linkage_label_counts(spark, out)


def stream_page_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word and page counts over fetched pages."""
    out = new_output_dir(spark, "stream_page_word_counts")
    jobs.run_page_word_counts(spark, table_path(data_dir, "web_pages"), out)
    return jobs.read_page_word_counts(spark, out)


# Final results of the streaming jobs, stated over the whole input tables.
POSTS_STREAM_DEDUP_SQL = """
SELECT DISTINCT post_type, id, accepted_answer, parent_id, score, tag, created_at, exported_at FROM posts
"""

STREAM_TAG_QUESTION_COUNTS_SQL = """
SELECT tag, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS questions
FROM posts
WHERE post_type = 1 AND tag IN ('JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
                                'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy')
GROUP BY 1, 2
"""

STREAM_BEST_ANSWER_SCORE_SQL = """
WITH a AS (SELECT * FROM posts WHERE post_type = 2 AND parent_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1)
SELECT parent_id AS question_id, count(*) AS answers, max(score) AS best_score FROM a GROUP BY 1
"""

STREAM_FLIGHT_DELAY_STATS_SQL = """
SELECT unique_carrier AS carrier, fl_date, count(*) AS flights,
       count(*) FILTER (WHERE arr_delay <> '') AS flown,
       count(*) FILTER (WHERE CAST(nullif(arr_delay, '') AS DOUBLE) > 15) AS late,
       avg(CAST(nullif(arr_delay, '') AS DOUBLE)) AS mean_delay
FROM flights GROUP BY 1, 2
"""
