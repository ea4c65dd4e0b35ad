"""Word counts, top words and term/document counts over page and article text."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES, TOP_WORDS
from quarry.functions.text import space_tokens, visible_text, words


def page_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)``: the visible lower-cased text of each page."""
    return pages.select("page_id", visible_text("html").alias("text"))


def page_words(texts: DataFrame) -> DataFrame:
    """``(page_id, word)``, one row per word occurrence."""
    return texts.select("page_id", F.explode(words("text")).alias("word"))


def page_word_counts(texts: DataFrame) -> DataFrame:
    return page_words(texts).groupBy("page_id", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_page(texts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` commonest words of each page, ties by word (code-point order)."""
    w = Window.partitionBy("page_id").orderBy(F.desc("count"), F.asc("word"))
    return (page_word_counts(texts).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("page_id", F.col("rank").cast("int"), "word", "count"))


def word_totals(texts: DataFrame) -> DataFrame:
    """Total occurrences of each word over all pages."""
    return page_words(texts).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked_top(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` rows with the highest ``count``, ties by word, numbered from 1.

    Planned as a bounded top-k (each task keeps ``k`` rows), not a full sort.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("rank"),
                      "word", F.col("count").cast("long").alias("count"))


def corpus_top_words(texts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    return ranked_top(word_totals(texts), k)


def approx_distinct_words(texts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per page (HyperLogLog++), 0 for a page without words.

    Pages with NULL text are left out.
    """
    return texts.where(F.col("text").isNotNull()).select(
        "page_id", F.explode_outer(words("text")).alias("word")
    ).groupBy("page_id").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def term_document_counts(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per term: articles whose text holds it as an exact space-separated piece.

    Terms held by no article are absent; ordered by count descending, then term.
    """
    hits = F.array_intersect(F.array(*[F.lit(t) for t in terms]), space_tokens("text"))
    return (articles.select(F.explode(hits).alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("articles")).orderBy(F.desc("articles"), F.asc("term")))


def language_mentions(articles: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per listed language mentioned at least once: number of articles; ranked by count
    descending, then language."""
    return term_document_counts(articles, languages).select(
        F.col("term").alias("language"), "articles")


def language_pairs(articles: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Articles mentioning both languages of a pair (first before second in list order).

    An article mentions at most ``len(languages)`` languages, so it yields at most
    ``n (n - 1) / 2`` pairs whatever its length.
    """
    idx = {name: i for i, name in enumerate(languages)}
    order = F.create_map(*[v for name, i in idx.items() for v in (F.lit(name), F.lit(i))])
    hits = F.array_intersect(F.array(*[F.lit(t) for t in languages]), space_tokens("text"))
    m = articles.select(hits.alias("m")).where(F.size("m") >= 2)
    a = m.select(F.explode("m").alias("language_a"), "m")
    b = a.select("language_a", F.explode("m").alias("language_b"))
    b = b.where(F.element_at(order, F.col("language_a")) < F.element_at(order, F.col("language_b")))
    return b.groupBy("language_a", "language_b").agg(F.count(F.lit(1)).alias("articles"))


def approx_top_words(texts: DataFrame, k: int = TOP_WORDS, counters: int = 10_000) -> DataFrame:
    """Approximate ``k`` commonest words, from a frequent-items sketch that keeps at most
    ``counters`` words in each task.  The error of a count shrinks as ``counters`` grows."""
    top = page_words(texts).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(counters)})").alias("top"))
    return ranked_top(top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), "t.count"), k)
