"""Q&A postings: one row per exported post version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import where_numeric

POSTS_SCHEMA = T.StructType([
    T.StructField("post_type", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("accepted_answer", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

POST_COLUMNS = tuple(f.name for f in POSTS_SCHEMA.fields)

# Headerless CSV export: type, id, accepted answer, parent, score, tag.
_CSV_FIELDS = ("post_type", "id", "accepted_answer", "parent_id", "score", "tag")


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read exported postings (parquet) with their fixed schema; nothing is inferred."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless postings CSV.

    Empty accepted-answer and parent ids and a missing last field become NULL.  A malformed
    number fails the job, and so does an empty type, id or score, whether the job reads it or
    not.  The CSV format carries no timestamps.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in _CSV_FIELDS])
    raw = spark.read.schema(schema).option("mode", "PERMISSIVE").csv(path)
    numbers = {"post_type": "int", "id": "bigint", "accepted_answer": "bigint", "parent_id": "bigint", "score": "int"}
    checked = where_numeric(raw, ["post_type", "score"], "int", "posting")
    checked = where_numeric(checked, ["id"], "bigint", "posting")
    checked = where_numeric(checked, ["accepted_answer", "parent_id"], "bigint", "posting", blank=True)
    return checked.select(
        *[F.nullif(F.trim(c), F.lit("")).try_cast(dtype).alias(c) for c, dtype in numbers.items()],
        F.nullif(F.col("tag"), F.lit("")).alias("tag"))
