"""Time-use survey: one row per respondent, the first column an id, the rest numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import where_numeric


def typed_survey(raw: DataFrame) -> DataFrame:
    """First column as text, all others as double; names come from the input."""
    first, *rest = raw.columns
    return raw.select(F.col(f"`{first}`").cast("string").alias(first),
                      *[F.col(f"`{c}`").cast("double").alias(c) for c in rest])


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """The survey table (parquet) with the survey's typing rule applied."""
    return typed_survey(spark.read.parquet(path))


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey CSV whose header names the columns.  All but the first column are numbers; any
    cell that is blank or no number fails the job."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return typed_survey(where_numeric(raw, raw.columns[1:], "double", "survey"))
