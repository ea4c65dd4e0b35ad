"""Languages compared: score distributions and shares of questions over time."""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES
from quarry.session import ensure_checkpoint_dir

# Scores in a row that are summed up together; 32-bit scores have at most 2^20 such blocks.
BLOCK = 4096


def _running_totals(counts: DataFrame, value: str, columns: Sequence[str]) -> DataFrame:
    """``counts`` with ``upto_<c>``: the sum of each column over all rows up to a row's integer
    ``value``.

    Rows are summed within blocks of values, and only one total per block meets in one place."""
    blocks = counts.withColumn("_block", F.floor(F.col(value) / BLOCK))
    within = Window.partitionBy("_block").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy("_block").agg(*[F.sum(c).alias(c) for c in columns])
    before = sums.select("_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    return blocks.join(before, "_block").select(
        *counts.columns, *[(F.sum(c).over(within) + F.col(f"_before_{c}")).alias(f"upto_{c}") for c in columns])


def score_comparison(best: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """How the best answer scores of every two languages compare:
    ``(language_a, language_b, distance, a_higher)``.

    ``distance`` is the largest difference between the shares of questions up to any score.
    ``a_higher`` is the chance that a question of ``language_a`` scores higher than one of
    ``language_b``, ties counting half.  Languages without a scored question are left out.

    All comes from one histogram with a row per distinct score and running totals over it,
    so no two questions are ever paired.
    """
    ensure_checkpoint_dir(best.sparkSession)
    names = [f"n{i}" for i in range(len(languages))]
    counts = best.where(F.col("tag").isin(list(languages)) & F.col("best_score").isNotNull()).groupBy("best_score").agg(
        *[F.count_if(F.col("tag") == lang).alias(n) for lang, n in zip(languages, names)]).checkpoint()
    sizes = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names]).first()

    filled = [i for i, size in enumerate(sizes) if size]
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations(filled, 2)]
    if not pairs:
        return best.sparkSession.createDataFrame([], "language_a string, language_b string, distance double, a_higher double")
    size = F.array(*[F.lit(n).cast("long") for n in sizes])
    share = lambda i: F.get("upto", i) / F.get(size, i)
    exact = lambda c: c.cast("decimal(19,0)")

    def compared(p: Column) -> Column:
        # Wins are counted twice, so that ties stay whole.
        lower = exact(F.get("upto", p.b)) * 2 - exact(F.get("n", p.b))
        return F.struct(p.a.alias("a"), p.b.alias("b"), F.abs(share(p.a) - share(p.b)).alias("gap"),
                        (exact(F.get("n", p.a)) * lower).cast("decimal(38,0)").alias("wins"))

    rows = _running_totals(counts, "best_score", names).select(
        F.array(*names).alias("n"), F.array(*[f"upto_{n}" for n in names]).alias("upto"))
    found = rows.select(F.inline(F.transform(F.array(*pairs), compared))).groupBy("a", "b").agg(
        F.max("gap").alias("distance"), F.sum("wins").cast("double").alias("wins"))
    name = lambda i: F.get(F.array(*map(F.lit, languages)), i)
    return found.select(name(F.col("a")).alias("language_a"), name(F.col("b")).alias("language_b"), "distance",
                        (F.col("wins") / 2 / F.get(size, F.col("a")) / F.get(size, F.col("b"))).alias("a_higher"))


def language_trends(questions: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Each language's share of all questions in every month, and how it changed within a year:
    ``(language, month, questions, share, change)``.

    ``questions (tag, question_created_at)`` holds each question once.  The calendar runs
    without gaps from the first to the last month with any question; a month without
    questions has no share.  Questions are counted per month and listed tag first, which
    leaves few rows for everything else.
    """
    ensure_checkpoint_dir(questions.sparkSession)
    listed = F.when(F.col("tag").isin(list(languages)), F.col("tag"))
    counts = questions.groupBy(F.trunc("question_created_at", "month").alias("month"), listed.alias("language")).agg(
        F.count(F.lit(1)).alias("questions")).checkpoint()
    months = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = months.select("month", F.explode(F.array(*map(F.lit, languages))).alias("language"))
    totals = counts.groupBy("month").agg(F.sum("questions").alias("all"))
    filled = grid.join(totals, "month", "left").join(counts, ["month", "language"], "left").select(
        "language", "month", F.coalesce("questions", F.lit(0)).alias("questions"), "all")
    shares = filled.withColumn("share", F.when(F.col("all") > 0, F.col("questions") / F.col("all")))
    year_before = F.lag("share", 12).over(Window.partitionBy("language").orderBy("month"))
    return shares.select("language", "month", "questions", "share", (F.col("share") - year_before).alias("change"))
