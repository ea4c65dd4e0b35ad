"""Redirects between titles, followed to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import hot_keys, join_unique_with_hot_keys
from quarry.session import ensure_checkpoint_dir

REDIRECT_PREFIX = "#REDIRECT [["
REDIRECT_END = "]]"

# Titles that more redirects than this lead to are joined through a broadcast.
HOT_TARGET = 1_000_000


def redirect_target():
    """The title that an article's ``text`` redirects to, or NULL if it is no redirect."""
    rest = F.substr("text", F.lit(len(REDIRECT_PREFIX) + 1))
    return F.when(F.col("text").startswith(REDIRECT_PREFIX), F.substring_index(rest, REDIRECT_END, 1))


def _titles(articles: DataFrame) -> DataFrame:
    """``(title, status, target)``: one row per title that has a line or is a target.  The
    status is 'article', 'missing' or, for titles that only redirect, 'redirect'."""
    lines = articles.select("title", redirect_target().alias("target"))
    named = lines.select("title", "target", F.col("target").isNull().alias("article")).unionByName(
        lines.where(F.col("target").isNotNull()).select(
            F.col("target").alias("title"), F.lit(None).cast("string").alias("target"), F.lit(False).alias("article")))
    found = named.groupBy("title").agg(F.max("article").alias("article"), F.min("target").alias("target"))
    status = F.when(F.col("article"), "article").when(F.col("target").isNull(), "missing").otherwise("redirect")
    return found.select("title", status.alias("status"), F.when(~F.col("article"), F.col("target")).alias("target"))


def _jump(links: DataFrame, steps: DataFrame, hot_target: int) -> DataFrame:
    """``links`` moved on from the title ``at`` by that title's row in ``steps (at, to, to_status,
    further)``."""
    at = links.groupBy("at").agg(F.count(F.lit(1)).alias("_n"))
    moved = join_unique_with_hot_keys(links, steps, "at", hot_keys(at, "at", "_n", hot_target))
    return moved.select("title", "target", F.col("to").alias("at"), F.col("to_status").alias("status"),
                        (F.col("hops") + F.col("further")).alias("hops"))


def follow_redirects(articles: DataFrame, hot_target: int = HOT_TARGET) -> DataFrame:
    """Where each redirecting title of ``articles (title, text)`` leads:
    ``(title, target, status, final_title, hops)``.

    A title with any text that is no redirect is an article.  Of several targets the
    smallest counts.  The status is 'article', 'missing' (no line has the title reached) or
    'loop', which has neither a final title nor hops.

    In every round, each open redirect jumps to where the title it has reached had got by
    then, so the distance covered doubles.  Lengths of open chains have no gaps: when a
    round settles nothing, all that is left runs in circles.  That makes about log2 of the
    longest chain rounds, each with one join over the open redirects, written to the
    shared checkpoint folder.
    """
    ensure_checkpoint_dir(articles.sparkSession)
    titles = _titles(articles).checkpoint()
    start = titles.where(F.col("status") == "redirect").select(
        "title", "target", F.col("target").alias("at"), F.lit("redirect").alias("status"), F.lit(0).alias("hops"))
    first = titles.select(F.col("title").alias("at"), F.col("title").alias("to"), F.col("status").alias("to_status"),
                          F.lit(1).alias("further"))
    links = _jump(start, first, hot_target).checkpoint()
    is_open = F.col("status") == "redirect"
    left = links.where(is_open).count()
    while left:
        steps = links.select(F.col("title").alias("at"), F.col("at").alias("to"), F.col("status").alias("to_status"),
                             F.col("hops").alias("further"))
        moved = _jump(links.where(is_open), steps, hot_target).checkpoint()
        links = links.where(~is_open).unionByName(moved)
        before, left = left, moved.where(is_open).count()
        if left == before:
            break
    return links.select("title", "target", F.when(is_open, "loop").otherwise(F.col("status")).alias("status"),
                        F.when(~is_open, F.col("at")).alias("final_title"),
                        F.when(~is_open, F.col("hops")).cast("int").alias("hops"))
