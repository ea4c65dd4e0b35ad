"""Record linkage: pair scores, threshold counts and per-position score statistics."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import nan_to_null
from quarry.functions.constants import MATCH_SCORE_NAMES, MATCH_SCORE_POSITIONS, MATCH_THRESHOLD
from quarry.session import ensure_checkpoint_dir


def score_at(i: int, scores: str = "scores") -> Column:
    """Score ``i`` of the array, NaN read as missing."""
    return nan_to_null(F.get(F.col(scores), i))


def pair_score(positions: Sequence[int] = MATCH_SCORE_POSITIONS, scores: str = "scores") -> Column:
    """Sum of the scores at ``positions``, a missing one counting as zero."""
    return sum((F.coalesce(score_at(i, scores), F.lit(0.0)) for i in positions), F.lit(0.0))


def match_score(pairs: DataFrame, positions: Sequence[int] = MATCH_SCORE_POSITIONS) -> DataFrame:
    return pairs.withColumn("score", pair_score(positions))


def threshold_label_counts(scored: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Pairs scoring at least ``threshold``, per match label; a label with none has no row."""
    return scored.where(F.col("score") >= threshold).groupBy("matched").agg(
        F.count(F.lit(1)).alias("pairs"))


_STATS = ("count", "mean", "stdev", "max", "min", "missing")


def _stat_struct(i: int, cond: Column | None = None) -> Column:
    v = score_at(i)
    if cond is not None:
        v = F.when(cond, v)
        missing = F.count_if(cond & v.isNull())
    else:
        missing = F.count_if(v.isNull())
    return F.struct(F.lit(i).alias("pos"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                    F.stddev_pop(v).alias("stdev"), F.max(v).alias("max"), F.min(v).alias("min"),
                    missing.alias("missing"))


def column_stats(pairs: DataFrame, width: int = len(MATCH_SCORE_NAMES), by: Sequence[str] = ()) -> DataFrame:
    """Per score position (and ``by`` group): count, mean, population stdev, max, min and
    missing, over present values, in one pass.

    All positions are aggregated side by side in one hash aggregate and then turned into
    rows, so the input is neither exploded nor read more than once.
    """
    cols = [_stat_struct(i) for i in range(width)]
    wide = pairs.groupBy(*by).agg(F.array(*cols).alias("_s"))
    return wide.select(*by, F.inline("_s"))


def feature_separation(pairs: DataFrame, width: int = len(MATCH_SCORE_NAMES)) -> DataFrame:
    """Per position: total missing, |mean(matched) - mean(unmatched)| and the sum of the
    two population stdevs, from conditional aggregates in one pass."""
    m = F.col("matched")
    rows = []
    for i in range(width):
        v = score_at(i)
        rows.append(F.struct(
            F.lit(i).alias("pos"),
            F.count_if(v.isNull()).alias("missing"),
            F.abs(F.avg(F.when(m, v)) - F.avg(F.when(~m, v))).alias("mean_gap"),
            (F.stddev_pop(F.when(m, v)) + F.stddev_pop(F.when(~m, v))).alias("stdev_sum")))
    return pairs.agg(F.array(*rows).alias("_s")).select(F.inline("_s"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Pairs scoring at least each threshold, per label, zero counts included."""
    cols = [F.struct(F.lit(float(t)).alias("threshold"), F.count_if(F.col("score") >= t).alias("pairs"))
            for t in thresholds]
    return scored.groupBy("matched").agg(F.array(*cols).alias("_s")).select(
        F.inline("_s"), "matched").select("threshold", "matched", "pairs")


def one_to_one_links(scored: DataFrame, threshold: float) -> DataFrame:
    """At most one partner for each record of ``scored (id_1, id_2, score)``:
    ``(record_a, record_b, score)`` with the smaller id first.

    Pairs of two records scoring ``threshold`` or more are ranked by score, then by ids.  A
    pair is kept if no better one that was kept holds either record.

    In every round, pairs that are the best left for both of their records are kept, and all
    others of these records go.  That gives the same pairs as going down the ranking, in as many
    rounds as the longest run of pairs that each wait for a better one.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    a, b = F.least("id_1", "id_2").alias("record_a"), F.greatest("id_1", "id_2").alias("record_b")
    left = scored.where((F.col("score") >= threshold) & (F.col("id_1") != F.col("id_2"))).groupBy(a, b).agg(
        F.round(F.max("score"), 6).alias("score")).checkpoint()
    kept = left.limit(0)
    while not left.isEmpty():
        rank = F.struct((-F.col("score")).alias("minus"), "record_a", "record_b").alias("rank")
        wishes = left.select(F.explode(F.array("record_a", "record_b")).alias("record"), rank)
        best = wishes.groupBy("record").agg(F.min("rank").alias("rank")).groupBy("rank").count().where("count = 2")
        chosen = best.select("rank.record_a", "rank.record_b", (-F.col("rank.minus")).alias("score")).checkpoint()
        taken = chosen.select(F.explode(F.array("record_a", "record_b")).alias("record"))
        left = left.join(taken, left["record_a"] == taken["record"], "left_anti").join(
            taken, F.col("record_b") == taken["record"], "left_anti").checkpoint()
        kept = kept.unionByName(chosen)
    return kept
