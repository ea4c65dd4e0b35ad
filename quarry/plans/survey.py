"""Time-use jobs: respondent labels, activity hours and grouped reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import survey as ops
from quarry.session import table_path
from quarry.sources.survey import read_survey


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, table_path(data_dir, "survey_responses"))


# Per-respondent summary in SQL: activity columns picked by name pattern, with the
# first matching class winning (t1801/t1803 primary, t1805 working, other t18 other).
SURVEY_SQL_PREFIX = """
WITH s AS (SELECT DISTINCT ON (tucaseid) * FROM survey_responses),
labelled AS (
  SELECT tucaseid, telfs, tudiaryday,
         CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS status,
         CASE WHEN teage <= 22 THEN 'young' WHEN teage >= 23 AND teage <= 55 THEN 'active'
              ELSE 'elder' END AS age,
         CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
         list_sum(list_value(*COLUMNS('^t(01|03|11|1801|1803)'))) / 60 AS "primary",
         list_sum(list_value(*COLUMNS('^t(05|1805)'))) / 60 AS working,
         list_sum(list_value(*COLUMNS('^t(02|04|06|07|08|09|10|12|13|14|15|16)|^t18(0[0246789]|[1-9])'))) / 60 AS other
  FROM s),
summary AS (SELECT * FROM labelled WHERE telfs <= 4)
"""


def demographic_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent with working status, age group and sex."""
    return ops.demographic_buckets(_survey(spark, data_dir))


DEMOGRAPHIC_BUCKETS_SQL = SURVEY_SQL_PREFIX + "SELECT tucaseid, status, age, sex FROM labelled"


def activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent's daily hours in the three activity classes."""
    return ops.activity_hours(_survey(spark, data_dir))


ACTIVITY_HOURS_SQL = SURVEY_SQL_PREFIX + 'SELECT tucaseid, "primary", working, other FROM labelled'


def time_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour-force respondents with their labels and class hours."""
    return ops.time_usage_summary(_survey(spark, data_dir))


TIME_USAGE_SUMMARY_SQL = SURVEY_SQL_PREFIX + 'SELECT tucaseid, status, age, sex, "primary", working, other FROM summary'


def time_usage_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean class hours per (status, age, sex), one decimal, half up."""
    return ops.time_usage_grouped(ops.time_usage_summary(_survey(spark, data_dir)))


TIME_USAGE_GROUPED_SQL = SURVEY_SQL_PREFIX + """
SELECT status, age, sex, round(avg("primary"), 1) AS "primary", round(avg(working), 1) AS working,
       round(avg(other), 1) AS other
FROM summary GROUP BY status, age, sex ORDER BY status, age, sex
"""


def time_usage_grouped_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report as SQL over the summary registered as the view ``summed``."""
    return ops.time_usage_grouped_sql(spark, ops.time_usage_summary(_survey(spark, data_dir)))


TIME_USAGE_GROUPED_SQL_SQL = TIME_USAGE_GROUPED_SQL


def time_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole time-use job: mean hours per (working, sex, age), floor(10 v + 0.5) / 10."""
    return ops.time_usage_report(ops.time_usage_summary(_survey(spark, data_dir)))


TIME_USAGE_REPORT_SQL = SURVEY_SQL_PREFIX + """
SELECT status AS working, sex, age,
       floor(avg("primary") * 10 + 0.5) / 10 AS primary_needs,
       floor(avg(working) * 10 + 0.5) / 10 AS work,
       floor(avg(other) * 10 + 0.5) / 10 AS other
FROM summary GROUP BY status, sex, age ORDER BY working, age, sex
"""


def time_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean class hours per diary day across labour-force respondents."""
    return ops.time_usage_by_day(ops.time_usage_summary(_survey(spark, data_dir), extra=("tudiaryday",)))


TIME_USAGE_BY_DAY_SQL = SURVEY_SQL_PREFIX + """
SELECT CAST(tudiaryday AS INTEGER) AS day, count(*) AS respondents, avg("primary") AS "primary",
       avg(working) AS working, avg(other) AS other
FROM summary GROUP BY 1
"""


def time_usage_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean hours per (status, age, sex) over labour-force respondents."""
    return ops.time_usage_weighted(ops.time_usage_summary(_survey(spark, data_dir), extra=("tufnwgtp",)))


TIME_USAGE_WEIGHTED_SQL = SURVEY_SQL_PREFIX.replace("SELECT tucaseid, telfs, tudiaryday,",
                                                    "SELECT tucaseid, telfs, tudiaryday, tufnwgtp,") + """
SELECT status, age, sex, count(*) AS respondents, round(sum(tufnwgtp), 2) AS weight,
       sum("primary" * tufnwgtp) / sum(tufnwgtp) AS "primary",
       sum(working * tufnwgtp) / sum(tufnwgtp) AS working,
       sum(other * tufnwgtp) / sum(tufnwgtp) AS other
FROM summary GROUP BY status, age, sex
"""


def activity_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity: weighted hours per day, the share of people who do it, and their hours."""
    return ops.activity_participation(_survey(spark, data_dir))


ACTIVITY_PARTICIPATION_SQL = r"""
WITH s AS (SELECT DISTINCT ON (tucaseid) tufnwgtp AS w, COLUMNS('^t\d+$') FROM survey_responses),
long AS (UNPIVOT s ON COLUMNS('^t\d+$') INTO NAME activity VALUE minutes)
SELECT activity,
       CASE WHEN regexp_matches(activity, '^t(01|03|11|1801|1803)') THEN 'primary'
            WHEN regexp_matches(activity, '^t(05|1805)') THEN 'working'
            WHEN regexp_matches(activity, '^t(02|04|06|07|08|09|10|12|13|14|15|16|18)') THEN 'other' END AS class,
       coalesce(sum(w * minutes), 0) / 60 / sum(w) AS hours,
       coalesce(sum(w) FILTER (WHERE minutes > 0), 0) / sum(w) AS participation,
       sum(w * minutes) FILTER (WHERE minutes > 0) / 60 / sum(w) FILTER (WHERE minutes > 0) AS participant_hours
FROM long GROUP BY activity
"""
