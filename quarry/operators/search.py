"""Ranked word search over articles through an inverted index."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import words

# Weight of repeated occurrences (K) and of an article's length (B) in a word's score.
K = 1.2
B = 0.75


def _occurrences() -> Column:
    """``(word, times)`` for each distinct word of a row, from its column ``sorted`` (all
    words in order) and ``firsts`` (where each run of equal words starts)."""
    following = lambda i: F.coalesce(F.get("firsts", i + 1), F.size("sorted"))
    return F.transform("firsts", lambda at, i: F.struct(
        F.get("sorted", at).alias("word"), (following(i) - at).alias("times")))


def write_article_index(articles: DataFrame, folder: str, partitions: int | None = None) -> None:
    """Writes an index of ``articles (title, text)`` below the new folder ``folder``.

    - ``articles``: every article once, with ``id`` (a digest of its title and text) and
      ``words``, its length in words.  Equal articles are one.
    - ``postings``: one row per word and article that holds it, with ``times`` and the
      article's length, sorted by word, so that a search reads only the row groups of its
      words.  A very frequent word is spread over several files.

    Words are counted within each article's row, so only the finished postings are shuffled.
    """
    spark = articles.sparkSession
    key = F.unhex(F.md5(F.concat(F.col("title"), F.lit("\n"), F.col("text"))))
    articles.dropDuplicates(["title", "text"]).select(
        key.alias("id"), "title", "text", F.size(words("text")).alias("words")).write.parquet(f"{folder}/articles")
    stored = spark.read.parquet(f"{folder}/articles")
    ordered = stored.where("words > 0").select("id", "words", F.array_sort(words("text")).alias("sorted"))
    starts = lambda i: (i == 0) | (F.get("sorted", i) != F.get("sorted", i - 1))
    runs = ordered.select("*", F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), starts).alias("firsts"))
    postings = runs.select("id", "words", F.inline(_occurrences()))
    by = [F.col("word"), F.col("id")]
    dealt = postings.repartitionByRange(partitions, *by) if partitions else postings.repartitionByRange(*by)
    dealt.sortWithinPartitions("word").write.parquet(f"{folder}/postings")


def search_articles(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most relevant articles of the index in ``folder`` for each of ``queries``:
    ``(query, rank, title, score)``.

    A query's words count once each.  A word adds the more to an article's score the fewer
    articles hold it and the more often it stands there, less so in longer articles (Okapi
    BM25).  Articles without any word of a query aren't scored.  Ties go by title, then text.
    Repeated queries count once; a query without a word found gives no rows.
    """
    asked = [(q, w) for q in dict.fromkeys(queries) for w in dict.fromkeys(q.split(" ")) if w]
    wanted = spark.createDataFrame(asked, "query string, word string")
    articles = spark.read.parquet(f"{folder}/articles")
    size = articles.agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("words")).first()
    if not asked or not size.words:
        return spark.createDataFrame([], "query string, rank int, title string, score double")
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(sorted({w for _, w in asked})))
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    rarity = F.log(1 + (size.n - F.col("held") + 0.5) / (F.col("held") + 0.5))
    # As many rows as the queries have words.
    terms = F.broadcast(wanted.join(held, "word").select("query", "word", rarity.alias("rarity")))
    length = K * (1 - B + B * F.col("words") * size.n / F.lit(size.words))
    gain = F.col("rarity") * (K + 1) * F.col("times") / (F.col("times") + length)
    scores = postings.join(terms, "word").groupBy("query", "id").agg(F.round(F.sum(gain), 6).alias("score"))
    # Only articles that tie with the k-th score or beat it need their title and text.
    best = scores.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "title", "text")
    return (best.join(articles.select("id", "title", "text"), "id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query", "rank", "title", "score"))
