"""Exact order statistics per group, computed without gathering any group in one task.

The median of integer values is found by radix selection: each round counts the values
of every group in up to ``BUCKETS`` equal-width buckets of the range still in play,
keeps the bucket holding the wanted rank, and narrows the range to the smallest and
largest value in that bucket.  Every round is one distributed aggregation whose output
is at most ``BUCKETS`` rows per group, and the range shrinks by a factor of ``BUCKETS``
per round, so 64-bit values settle in at most seven rounds whatever the group sizes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BUCKETS = 1024

# State tables with more rows than this are joined with a shuffle instead of broadcast.
BROADCAST_STATE_ROWS = 1_000_000

MAX_ROUNDS = 16

# Histograms with at most this many rows in total are resolved in one pass with a
# window over each group's sorted values: no group can then exceed this many rows.
SMALL_HISTOGRAM_ROWS = 2_000_000


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """``(keys..., value, _w)`` with one row per distinct value in each group.

    The count is aggregated map-side first, so a hot group ships one row per distinct
    value from each task rather than one row per input row.
    """
    w = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(w.alias("_w"))


def _bounded(df: DataFrame, max_rows: int = BROADCAST_STATE_ROWS) -> DataFrame:
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _checkpointed_histogram(df: DataFrame, keys: list, value: str, weight: str | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    hist = value_histogram(df, keys, value, weight).select(*keys, F.col(value).cast("long").alias("_v"), "_w")
    return hist.checkpoint()


def _select(hist: DataFrame, keys: list, value: str, targets: DataFrame) -> DataFrame:
    bounds = hist.groupBy(*keys).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    state = targets.join(bounds, keys).select(*keys, "t", "rank", "lo", "hi", F.lit(0).cast("long").alias("below"))
    state = state.checkpoint()
    for _ in range(MAX_ROUNDS):
        if state.where(F.col("lo") < F.col("hi")).limit(1).count() == 0:
            break
        open_ = _bounded(state.where(F.col("lo") < F.col("hi")))
        # In decimals: differences of 64-bit values overflow longs and are inexact as doubles.
        bucket = F.expr(f"((cast(_v AS decimal(20,0)) - cast(lo AS decimal(20,0))) * {BUCKETS}) DIV "
                        "(cast(hi AS decimal(20,0)) - cast(lo AS decimal(20,0)) + 1)")
        counts = (hist.join(open_, keys)
                  .where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
                  .groupBy(*keys, "t", "rank", "below", bucket.alias("b"))
                  .agg(F.sum("_w").alias("n"), F.min("_v").alias("blo"), F.max("_v").alias("bhi")))
        w = Window.partitionBy(*keys, "t").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("_cum", F.col("below") + F.sum("n").over(w))
        chosen = cum.where((F.col("_cum") - F.col("n") < F.col("rank")) & (F.col("_cum") >= F.col("rank"))).select(
            *keys, "t", "rank", F.col("blo").alias("lo"), F.col("bhi").alias("hi"),
            (F.col("_cum") - F.col("n")).alias("below"))
        done = state.where(F.col("lo") >= F.col("hi"))
        state = done.unionByName(chosen).checkpoint()
    else:
        raise RuntimeError("exact rank selection did not settle")
    return state.select(*keys, "t", F.col("lo").alias(value))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                 weight: str | None = None) -> DataFrame:
    """Exact median per group of an integer column: the middle value, or for an even count
    the two middle values summed and halved, truncated toward zero.

    Returns ``(keys..., out)`` for every group with at least one non-null value.
    """
    keys = list(keys)
    hist = _checkpointed_histogram(df, keys, value, weight)
    if hist.limit(SMALL_HISTOGRAM_ROWS + 1).count() <= SMALL_HISTOGRAM_ROWS:
        return _median_by_window(hist, keys, out)
    n = hist.groupBy(*keys).agg(F.sum("_w").alias("_n"))
    targets = n.select(*keys, F.explode(F.array(
        F.struct(F.lit(1).alias("t"), F.floor((F.col("_n") + 1) / 2).cast("long").alias("rank")),
        F.struct(F.lit(2).alias("t"), (F.floor(F.col("_n") / 2) + 1).cast("long").alias("rank")))).alias("_r")
    ).select(*keys, "_r.t", "_r.rank")
    picked = _select(hist, keys, value, targets)
    agg = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("t") == 1, F.col(value))).alias("_a"),
        F.max(F.when(F.col("t") == 2, F.col(value))).alias("_b"))
    half = (F.col("_a").cast("decimal(20,0)") + F.col("_b").cast("decimal(20,0)")) / 2
    return agg.select(*keys, half.cast("long").alias(out))


def _median_by_window(hist: DataFrame, keys: list, out: str) -> DataFrame:
    """Median from a histogram whose total size is known to be small: a running count
    over each group's sorted distinct values finds the one or two middle ranks."""
    ordered = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    h = hist.withColumn("_cum", F.sum("_w").over(ordered)).withColumn("_n", F.sum("_w").over(whole))
    start = F.col("_cum") - F.col("_w")
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    agg = h.groupBy(*keys).agg(
        F.max(F.when((start < lo_rank) & (F.col("_cum") >= lo_rank), F.col("_v"))).alias("_a"),
        F.max(F.when((start < hi_rank) & (F.col("_cum") >= hi_rank), F.col("_v"))).alias("_b"))
    half = (F.col("_a").cast("decimal(20,0)") + F.col("_b").cast("decimal(20,0)")) / 2
    return agg.select(*keys, half.cast("long").alias(out))
