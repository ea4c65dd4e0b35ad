"""True matches among compared pairs, learned without labels."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.constants import MATCH_SCORE_NAMES
from quarry.session import ensure_checkpoint_dir

# Scores are told apart by how many of these they reach.
LEVELS = (0.3, 0.6, 0.8, 0.95)


@dataclass(frozen=True)
class MatchMixture:
    """How often each score level occurs among matches and among other pairs, as the
    logarithm of their ratio (``evidence[score][level]``), and the share of matches."""

    share: float
    evidence: tuple[tuple[float, ...], ...]

    def probability(self, levels: Column) -> Column:
        """The probability of a match; a missing score adds no evidence."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for i, weights in enumerate(self.evidence):
            odds += F.coalesce(F.get(F.array(*map(F.lit, weights)), F.get(levels, i)), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def score_levels(scores: str = "scores") -> Column:
    """The level of each score, NULL where it is missing."""
    return F.transform(scores, lambda s: sum(((s >= edge).cast("int") for edge in LEVELS[1:]), (s >= LEVELS[0]).cast("int")))


def _start(scores: int) -> MatchMixture:
    """High levels speak for a match and low ones against it; a tenth of the pairs match."""
    top = len(LEVELS)
    return MatchMixture(0.1, ((*(2 * math.log((1 + i) / (1 + top - i)) for i in range(top + 1)),),) * scores)


def _reestimate(rows: Sequence, scores: int) -> MatchMixture:
    """The mixture that fits expected counts ``(score, level, matches, pairs)`` best; the row
    after the last score counts all pairs."""
    found = {(r.score, r.level): (r.matches, r.pairs - r.matches) for r in rows}
    evidence = []
    for i in range(scores):
        # Half a pair more in each cell keeps levels that one side never showed possible.
        cells = [[c + 0.5 for c in found.get((i, level), (0, 0))] for level in range(len(LEVELS) + 1)]
        matches, others = map(sum, zip(*cells))
        evidence.append(tuple(math.log(m / matches) - math.log(u / others) for m, u in cells))
    matches, others = found[scores, 0]
    return MatchMixture((matches + 0.5) / (matches + others + 1), tuple(evidence))


def fit_match_mixture(pairs: DataFrame, settled: float = 1e-6, max_rounds: int = 500) -> MatchMixture:
    """Learns from ``pairs (scores)`` alone what tells matches from other pairs.

    Expectation-maximisation for the Fellegi-Sunter model: score levels are independent
    within matches and within other pairs.  The pairs are counted per combination of
    levels once; their number doesn't grow with the pairs, and each round is one sum over
    them.  Rounds end when the share of matches moves by less than ``settled`` of itself.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    n = len(MATCH_SCORE_NAMES)
    patterns = pairs.groupBy(score_levels().alias("levels")).agg(F.count(F.lit(1)).alias("pairs")).checkpoint()
    mixture = _start(n)
    if patterns.isEmpty():
        return mixture
    for _ in range(max_rounds):
        expected = patterns.select("pairs", (F.col("pairs") * mixture.probability(F.col("levels"))).alias("matches"),
                                   F.posexplode(F.array_append("levels", F.lit(0))).alias("score", "level"))
        sums = expected.where(F.col("level").isNotNull()).groupBy("score", "level").agg(
            F.sum("matches").alias("matches"), F.sum("pairs").alias("pairs"))
        before, mixture = mixture, _reestimate(sums.collect(), n)
        if abs(mixture.share - before.share) <= settled * before.share:
            return mixture
    raise RuntimeError(f"the share of matches did not settle in {max_rounds} rounds")


def predict_unlabelled(mixture: MatchMixture, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``probability`` of a match and ``predicted`` (at least one half)."""
    return pairs.withColumn("probability", mixture.probability(score_levels())).withColumn(
        "predicted", F.col("probability") >= 0.5)
