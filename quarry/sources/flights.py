"""On-time flight records: 24 positional text fields per flight."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import blank_as_zero
from quarry.functions.constants import FLIGHT_FIELDS, FLIGHT_POSITIONS

LOOKUP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
])


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw on-time table (parquet), every field as text."""
    return spark.read.parquet(path)


def read_flight_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A CSV of on-time records with 24 text fields, optionally with a header line.  A blank is
    an empty text, quoted or not."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_FIELDS])
    return spark.read.schema(schema).option("header", header).csv(path).fillna("")


def parse_flights(raw: DataFrame, positions: Mapping[str, int] = FLIGHT_POSITIONS) -> DataFrame:
    """Key each flight by (carrier, destination airport, arrival delay) plus its payload.

    Fields are taken by position.  The destination airport is an integer and the delay a
    number; an empty field becomes 0 for both and any other non-number fails the job.
    Date, origin airport, origin city and destination city stay raw text.
    """
    cols = raw.columns

    def field(name: str):
        return F.col(f"`{cols[positions[name]]}`")

    return raw.select(
        field("carrier").alias("carrier"),
        blank_as_zero(field("dest_airport_id"), "int", "dest_airport_id").alias("dest_airport_id"),
        blank_as_zero(field("arr_delay"), "double", "arr_delay").alias("arr_delay"),
        field("fl_date").alias("fl_date"),
        field("origin_airport_id").alias("origin_airport_id"),
        field("origin_city_id").alias("origin_city_id"),
        field("dest_city_id").alias("dest_city_id"),
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Code tables ``(table_name, code, description)``."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in LOOKUP_SCHEMA.fields])
