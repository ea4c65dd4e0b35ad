"""Time-use survey: demographic labels, activity hours and grouped reports."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import balanced_sum
from quarry.functions.constants import ACTIVITY_CLASSES

LABEL_COLUMNS = ("telfs", "teage", "tesex")


def activity_columns(columns: Sequence[str], classes=ACTIVITY_CLASSES) -> dict[str, list[str]]:
    """Assign each column name to the first class with a prefix it starts with.

    Raises ``ValueError`` when a class gets no column.
    """
    out: dict[str, list[str]] = {name: [] for name, _ in classes}
    for c in columns:
        for name, prefixes in classes:
            if any(c.startswith(p) for p in prefixes):
                out[name].append(c)
                break
    empty = [k for k, v in out.items() if not v]
    if empty:
        raise ValueError(f"no survey column for activity class {', '.join(empty)}")
    return out


def activity_hour_columns(df: DataFrame, classes=ACTIVITY_CLASSES) -> list[Column]:
    """One column per class: the sum of its columns' minutes divided by 60."""
    groups = activity_columns(df.columns, classes)
    return [(balanced_sum([F.col(f"`{c}`") for c in cols]) / 60.0).alias(name) for name, cols in groups.items()]


def demographic_labels(telfs: str = "telfs", teage: str = "teage", tesex: str = "tesex") -> list[Column]:
    """``status``, ``age`` and ``sex`` labels from the coded columns."""
    lf, age, sex = F.col(telfs), F.col(teage), F.col(tesex)
    return [
        F.when((lf >= 1) & (lf < 3), "working").otherwise("not working").alias("status"),
        F.when(age <= 22, "young").when((age >= 23) & (age <= 55), "active").otherwise("elder").alias("age"),
        F.when(sex == 1, "male").otherwise("female").alias("sex"),
    ]


def _require(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"survey lacks column(s) {', '.join(missing)}")


def respondent_id(df: DataFrame) -> str:
    return df.columns[0]


def demographic_buckets(survey: DataFrame) -> DataFrame:
    """Every respondent once, with its three labels."""
    _require(survey, LABEL_COLUMNS)
    rid = respondent_id(survey)
    return survey.select(F.col(rid).alias("tucaseid"), *demographic_labels()).dropDuplicates(["tucaseid"])


def activity_hours(survey: DataFrame) -> DataFrame:
    """Every respondent once, with hours in each activity class."""
    rid = respondent_id(survey)
    return survey.select(F.col(rid).alias("tucaseid"), *activity_hour_columns(survey)).dropDuplicates(["tucaseid"])


def time_usage_summary(survey: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per labour-force respondent (``telfs <= 4``): labels and class hours.

    Repeated respondents are exact copies, so they are removed after the projection:
    the shuffle carries seven columns instead of the whole survey row.
    """
    _require(survey, LABEL_COLUMNS)
    rid = respondent_id(survey)
    return (survey.where(F.col("telfs") <= 4)
            .select(F.col(rid).alias("tucaseid"), *demographic_labels(), *activity_hour_columns(survey),
                    *[F.col(e) for e in extra])
            .dropDuplicates(["tucaseid"]))


def time_usage_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours per (status, age, sex), rounded half up to one decimal, ordered by
    status, age, sex."""
    return (summary.groupBy("status", "age", "sex")
            .agg(*[F.round(F.avg(c), 1).alias(c) for c in ("primary", "working", "other")])
            .orderBy("status", "age", "sex"))


GROUPED_SQL = """
SELECT status, age, sex,
       round(avg(primary), 1) AS primary,
       round(avg(working), 1) AS working,
       round(avg(other), 1)   AS other
FROM summed
GROUP BY status, age, sex
ORDER BY status, age, sex
"""


def time_usage_grouped_sql(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The grouped report as SQL over the summary registered as the view ``summed``."""
    summary.createOrReplaceTempView("summed")
    return spark.sql(GROUPED_SQL)


def tenths_half_up(c: Column) -> Column:
    """floor(10 v + 0.5) / 10."""
    return F.floor(c * 10 + 0.5) / 10


def time_usage_report(summary: DataFrame) -> DataFrame:
    """The typed report: (working, sex, age, primary_needs, work, other), hours rounded as
    floor(10 v + 0.5) / 10, ordered by working, age, sex."""
    g = summary.groupBy("status", "sex", "age").agg(
        tenths_half_up(F.avg("primary")).alias("primary_needs"),
        tenths_half_up(F.avg("working")).alias("work"),
        tenths_half_up(F.avg("other")).alias("other"))
    return g.select(F.col("status").alias("working"), "sex", "age", "primary_needs", "work", "other") \
            .orderBy("working", "age", "sex")


def time_usage_by_day(summary: DataFrame) -> DataFrame:
    """Unrounded mean class hours per diary day; ``summary`` must carry ``tudiaryday``."""
    return summary.groupBy(F.col("tudiaryday").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("respondents"),
        *[F.avg(c).alias(c) for c in ("primary", "working", "other")])


def time_usage_weighted(summary: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """Survey-weighted mean hours per (status, age, sex): each respondent counts with its
    final weight, as population estimates from a time-use survey require.  Also the
    number of respondents and their total weight, to the hundredth."""
    w = F.col(weight)
    return summary.groupBy("status", "age", "sex").agg(
        F.count(F.lit(1)).alias("respondents"), F.round(F.sum(w), 2).alias("weight"),
        *[(F.sum(F.col(c) * w) / F.sum(w)).alias(c) for c in ("primary", "working", "other")])


def activity_participation(survey: DataFrame, weight: str = "tufnwgtp", classes=ACTIVITY_CLASSES) -> DataFrame:
    """The standard time-use table, one row per activity column (``t`` and digits):
    ``(activity, class, hours, participation, participant_hours)``.

    ``hours`` is the mean per day over all respondents, ``participation`` the share of them
    who do the activity at all and ``participant_hours`` the mean over those only, NULL
    if there are none.  Respondents count once each, by their survey weight.

    Two sums per activity are taken over the respondents in a single aggregate; only its
    one row is turned into a row for each activity.
    """
    activities = [c for c in survey.columns if re.fullmatch(r"[tT]\d+", c)]
    w = F.col(weight)
    minutes = {c: F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in activities}
    once = survey.select(F.col(respondent_id(survey)).alias("_id"), w, *[F.col(f"`{c}`") for c in activities]).dropDuplicates(["_id"])
    sums = once.agg(
        F.sum(w).alias("_all"),
        *[F.sum(w * m).alias(f"_minutes_{c}") for c, m in minutes.items()],
        *[F.sum(F.when(m > 0, w).otherwise(0.0)).alias(f"_doing_{c}") for c, m in minutes.items()])

    def row(column: str) -> Column:
        name, total, doing = column.lower(), F.col(f"_minutes_{column}") / 60, F.col(f"_doing_{column}")
        kind = next((k for k, prefixes in classes if name.startswith(prefixes)), None)
        return F.struct(F.lit(name).alias("activity"), F.lit(kind).cast("string").alias("class"),
                        F.try_divide(total, F.col("_all")).alias("hours"), F.try_divide(doing, F.col("_all")).alias("participation"),
                        F.try_divide(total, doing).alias("participant_hours"))

    return sums.where(F.col("_all").isNotNull()).select(F.inline(F.array(*map(row, activities))))
