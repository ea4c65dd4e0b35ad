"""Whole jobs started on original text files: each takes the path of its file or files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.constants import MATCH_THRESHOLD
from quarry.operators import flights, linkage, survey, text
from quarry.plans import clustering
from quarry.sources.articles import parse_articles, read_article_dump
from quarry.sources.flights import parse_flights, read_flight_csv
from quarry.sources.linkage import parse_match_lines, read_match_files
from quarry.sources.posts import read_posts_csv
from quarry.sources.survey import read_survey_csv


def time_usage_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The time-use report from a survey file with a header line."""
    return survey.time_usage_report(survey.time_usage_summary(read_survey_csv(spark, path)))


def qa_clusters_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The Q&A cluster report from a postings file without header: type, id, accepted answer,
    parent, score and tag.  The file is one export, so lines with the same id are copies."""
    return clustering.report_of_posts(spark, read_posts_csv(spark, path).dropDuplicates(["id"]))


def linkage_counts_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Likely matches per label from comparison files; ``path`` may be a pattern for several."""
    pairs = linkage.match_score(parse_match_lines(read_match_files(spark, path), keep=("source_file",)))
    return linkage.threshold_label_counts(pairs, MATCH_THRESHOLD)


def flight_sort_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Each carrier's flights in one partition, in order, from an on-time file without header."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return flights.secondary_sort(parse_flights(read_flight_csv(spark, path)), partitions)


def article_ranking_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The languages ranked by mentioning articles, from a dump with one article a line."""
    return text.language_mentions(parse_articles(read_article_dump(spark, path)))
