"""Stream sources and sinks shared by the streaming jobs.

Results that change over time are merged by key into a current-state table
(:mod:`quarry.operators.merge`): every micro-batch merges the rows it changed, ordered
by batch id, and the table compacts itself every few batches.  A batch replayed after
a failure merges the same rows again and changes nothing, so with the query's
checkpoint the results are exactly once without a transactional table format.
"""

from __future__ import annotations

import os
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.merge import merge_into, read_current


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a table folder (or of a single parquet file) in arrival
    order, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, re-raising
    its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def upsert_batches(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch's changed rows into the
    current-state table at ``path`` by ``keys``; later batches win."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, path, batch.withColumn("_batch", F.lit(batch_id).cast("long")),
                   list(keys), "_batch")
    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current rows of an upsert table."""
    cur = read_current(spark, path, list(keys), "_batch")
    if cur is None:
        return spark.createDataFrame([], schema)
    return cur.select(*schema.fieldNames())
