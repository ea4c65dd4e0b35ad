"""Merging batches of keyed rows into a current-state parquet table.

The table is a folder holding a *base* (``base=000001``, ...) and *deltas*
(``delta=000001``, ...).  A merge appends the batch as the next delta, so its cost is the
size of the batch, not of the table.  Reading takes, for each key, the row with the
greatest order value over the newest base and the deltas written after it (a batch row
wins only with a strictly greater order value).  Every ``compact_every`` merges the
current rows are written as a new base.  A folder is visible only once its ``_SUCCESS``
marker exists, so a failed write leaves the previous state readable, and merging the
same batch again leaves the current rows unchanged.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: a batch row replaces the current one only when its ``order``
    value is strictly greater; among batch rows the greatest wins."""
    cols = batch.columns
    b = batch.withColumn("_new", F.lit(1))
    both = b if current is None else current.select(*cols).withColumn("_new", F.lit(0)).unionByName(b)
    rest = [c for c in cols if c not in keys]
    rank = F.struct(F.col(order), (F.lit(1) - F.col("_new")).alias("_keep"))
    picked = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("_v"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in cols])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _parts(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    """Numbers of the complete ``kind=N`` folders of the table, ascending."""
    jvm, fs = _fs(spark, table_dir)
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(f"{kind}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _base_covers(spark: SparkSession, table_dir: str, base: int) -> int:
    """The last delta folded into base ``base`` (recorded in its folder name marker)."""
    jvm, fs = _fs(spark, table_dir)
    for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/base={base:06d}")):
        name = st.getPath().getName()
        if name.startswith("_covers_"):
            return int(name[len("_covers_"):])
    return 0


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], order: str) -> DataFrame | None:
    """The current rows of the table, or None when nothing has been merged yet."""
    bases = _parts(spark, table_dir, "base")
    covered = _base_covers(spark, table_dir, bases[-1]) if bases else 0
    deltas = [d for d in _parts(spark, table_dir, "delta") if d > covered]
    base = spark.read.parquet(f"{table_dir}/base={bases[-1]:06d}") if bases else None
    if not deltas:
        return base
    parts = [] if base is None else [base.withColumn("_seq", F.lit(0))]
    parts += [spark.read.parquet(f"{table_dir}/delta={d:06d}").withColumn("_seq", F.lit(d)) for d in deltas]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # The greatest order value wins; on a tie the part merged first keeps its row.
    cols = [c for c in union.columns if c != "_seq"]
    rest = [c for c in cols if c not in keys]
    rank = F.struct(F.col(order), (-F.col("_seq")).alias("_first"))
    picked = union.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("_v"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], order: str) -> None:
    """Write the current rows as a new base covering every delta merged so far."""
    deltas = _parts(spark, table_dir, "delta")
    bases = _parts(spark, table_dir, "base")
    cur = read_current(spark, table_dir, keys, order)
    if cur is None or not deltas:
        return
    nxt = (bases[-1] + 1) if bases else 1
    path = f"{table_dir}/base={nxt:06d}"
    cur.write.mode("overwrite").parquet(path)
    jvm, fs = _fs(spark, table_dir)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_covers_{deltas[-1]}")).close()


def merge_into(spark: SparkSession, table_dir: str, batch: DataFrame, keys: Sequence[str], order: str,
               compact_every: int = 8) -> None:
    """Merge ``batch`` into the table: append it as the next delta and compact every
    ``compact_every`` deltas.  Within the batch only the latest row per key is kept."""
    deltas = _parts(spark, table_dir, "delta")
    nxt = (deltas[-1] + 1) if deltas else 1
    # Overwrite: a folder left without its _SUCCESS marker by a failed write is replaced.
    merge_latest(None, batch, keys, order).write.mode("overwrite").parquet(f"{table_dir}/delta={nxt:06d}")
    bases = _parts(spark, table_dir, "base")
    covered = _base_covers(spark, table_dir, bases[-1]) if bases else 0
    if nxt - covered >= compact_every:
        compact(spark, table_dir, keys, order)
