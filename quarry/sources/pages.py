"""Fetched web pages ``(page_id, url, fetched_at, html)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
