"""Text jobs: page text, word rankings and term counts over articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES
from quarry.operators import text as ops
from quarry.operators.redirects import follow_redirects
from quarry.operators.search import search_articles, write_article_index
from quarry.session import new_output_dir, table_path
from quarry.sources.articles import parse_articles, read_article_lines
from quarry.sources.pages import read_pages

# Terms counted by the article term report unless others are given.
DEFAULT_TERMS = ("the", "and", "The", "que", "le", "der", "und", "el", "Scala")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_text(read_pages(spark, table_path(data_dir, "web_pages")).select("page_id", "html"))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_articles(read_article_lines(spark, table_path(data_dir, "article_lines")))


PAGES_SQL_PREFIX = r"""
WITH t0 AS (SELECT page_id, lower(html) AS h FROM web_pages),
t1 AS (SELECT page_id, regexp_replace(regexp_replace(regexp_replace(h,
          '(?s)<script\b[^>]*>.*?</script\s*>', ' ', 'g'),
          '(?s)<style\b[^>]*>.*?</style\s*>', ' ', 'g'),
          '(?s)<!--.*?-->', '', 'g') AS h FROM t0),
t2 AS (SELECT page_id, regexp_replace(regexp_replace(h,
          '</?(?:a|b|i|em|strong|span|small|u)(?:\s[^>]*)?/?>', '', 'g'),
          '<[^>]*>', ' ', 'g') AS h FROM t1),
t3 AS (SELECT page_id, replace(replace(replace(replace(replace(replace(h,
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&copy;', '©'), '&middot;', '·'), '&amp;', '&') AS h
       FROM t2),
texts AS (SELECT page_id, trim(regexp_replace(h, '[ \t\n]+', ' ', 'g')) AS text FROM t3),
page_words AS (SELECT page_id, w AS word FROM (SELECT page_id, unnest(string_split(text, ' ')) AS w FROM texts)
               WHERE w <> ''),
counts AS (SELECT page_id, word, count(*) AS count FROM page_words GROUP BY 1, 2)
"""


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible lower-cased text of each fetched page."""
    return _texts(spark, data_dir)


PAGE_TEXT_SQL = PAGES_SQL_PREFIX + "SELECT page_id, text FROM texts"


def page_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole word-count job, per page: its 20 most frequent words."""
    return ops.top_words_per_page(_texts(spark, data_dir), 20)


PAGE_TOP_WORDS_SQL = PAGES_SQL_PREFIX + """
, r AS (SELECT page_id, word, count, row_number() OVER (PARTITION BY page_id ORDER BY count DESC, word) AS rank
        FROM counts)
SELECT page_id, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 20
"""


def corpus_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words over all pages together."""
    return ops.corpus_top_words(_texts(spark, data_dir), 20)


CORPUS_TOP_WORDS_SQL = PAGES_SQL_PREFIX + """
, totals AS (SELECT word, sum(count) AS count FROM counts GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, CAST(count AS BIGINT) AS count
FROM totals ORDER BY count DESC, word LIMIT 20
"""


def approx_distinct_words_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words per page with html."""
    return ops.approx_distinct_words(_texts(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20 most frequent words over all pages.

    See :func:`quarry.operators.text.approx_top_words` for the bound.
    """
    return ops.approx_top_words(_texts(spark, data_dir), 20)


def articles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article dump split into title and text."""
    return _articles(spark, data_dir)


ARTICLES_SQL_PREFIX = """
WITH arts AS (SELECT substr(line, 15, strpos(line, '</title><text>') - 15) AS title,
                     substr(line, strpos(line, '</title><text>') + 14,
                            length(line) - 16 - (strpos(line, '</title><text>') + 13)) AS text
              FROM article_lines),
tokens AS (SELECT row_number() OVER () AS aid, text FROM arts)
"""

ARTICLES_LOAD_SQL = ARTICLES_SQL_PREFIX + "SELECT title, text FROM arts"


def article_term_counts(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Articles holding each given term as an exact space-separated word."""
    return ops.term_document_counts(_articles(spark, data_dir), terms).select(
        "term", F.col("articles").cast("long"))


def _term_sql(terms) -> str:
    lst = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    return ARTICLES_SQL_PREFIX + f"""
, hits AS (SELECT DISTINCT aid, t AS term FROM (SELECT aid, unnest(string_split(text, ' ')) AS t FROM tokens)
           WHERE t IN ({lst}))
SELECT term, count(*) AS articles FROM hits GROUP BY term ORDER BY articles DESC, term
"""


ARTICLE_TERM_COUNTS_SQL = _term_sql(DEFAULT_TERMS)


def article_language_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole term-ranking job: the 15 languages by number of mentioning articles."""
    return ops.language_mentions(_articles(spark, data_dir))


ARTICLE_LANGUAGE_RANKING_SQL = _term_sql(LANGUAGES).replace(
    "SELECT term, count(*) AS articles FROM hits GROUP BY term ORDER BY articles DESC, term",
    "SELECT term AS language, count(*) AS articles FROM hits GROUP BY term ORDER BY articles DESC, term")


def article_language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning each pair of languages together."""
    return ops.language_pairs(_articles(spark, data_dir))


ARTICLE_LANGUAGE_PAIRS_SQL = _term_sql(LANGUAGES).replace(
    "SELECT term, count(*) AS articles FROM hits GROUP BY term ORDER BY articles DESC, term",
    "SELECT a.term AS language_a, b.term AS language_b, count(*) AS articles FROM hits a JOIN hits b "
    "ON a.aid = b.aid AND list_position([" + ", ".join(f"'{v}'" for v in LANGUAGES) + "], a.term) < "
    "list_position([" + ", ".join(f"'{v}'" for v in LANGUAGES) + "], b.term) GROUP BY 1, 2")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word on each page: the full counts behind the top words."""
    return ops.page_word_counts(_texts(spark, data_dir)).select("page_id", "word", F.col("count").cast("long"))


WORD_COUNTS_SQL = PAGES_SQL_PREFIX + "SELECT page_id, word, count FROM counts"


# Queries searched for unless others are given.
DEFAULT_QUERIES = ("Java", "Python Ruby Perl", "C++ and Haskell")


def article_search(spark: SparkSession, data_dir: str, queries=DEFAULT_QUERIES, index_dir: str | None = None) -> DataFrame:
    """The ten most relevant articles for each query.

    The index is written to ``index_dir`` (a new folder) or below the shared folder; later
    queries need only :func:`quarry.operators.search.search_articles` on that folder."""
    folder = index_dir or new_output_dir(spark, "article_index")
    write_article_index(_articles(spark, data_dir), folder)
    return search_articles(spark, folder, queries)


def _search_sql(queries) -> str:
    values = ", ".join("('" + q.replace("'", "''") + "')" for q in queries)
    return ARTICLES_SQL_PREFIX + f"""
, one AS (SELECT row_number() OVER () AS id, title, text, list_filter(string_split(text, ' '), lambda x: x <> '') AS ws
          FROM (SELECT DISTINCT title, text FROM arts)),
size AS (SELECT count(*) AS n, avg(len(ws)) AS mean FROM one),
terms AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS w FROM (VALUES {values}) AS q(query)),
found AS (SELECT query, w, id, title, text, len(ws) AS l, len(list_filter(ws, lambda x: x = w)) AS f
          FROM terms, one WHERE w <> '' AND list_contains(ws, w)),
held AS (SELECT w, count(DISTINCT id) AS held FROM found GROUP BY w),
scores AS (SELECT query, title, text,
                  round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
           FROM found JOIN held USING (w), size GROUP BY query, id, title, text),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, title, text) AS rank FROM scores)
SELECT query, CAST(rank AS INTEGER) AS rank, title, score FROM ranked WHERE rank <= 10
"""


ARTICLE_SEARCH_SQL = _search_sql(DEFAULT_QUERIES)


def article_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every redirect of the dump finally leads: an article, a missing title or a loop."""
    return follow_redirects(_articles(spark, data_dir))


ARTICLE_REDIRECTS_SQL = "WITH RECURSIVE" + ARTICLES_SQL_PREFIX.split("WITH", 1)[1] + """
, lines AS (SELECT title, CASE WHEN starts_with(text, '#REDIRECT [[')
                               THEN string_split(substr(text, 13), ']]')[1] END AS target FROM arts),
titles AS (SELECT title, bool_or(target IS NULL) AS article, min(target) AS target FROM lines GROUP BY title),
hop AS (SELECT title, target FROM titles WHERE NOT article),
walk(title, place, hops, passed) AS (
  SELECT title, target, 1, [title] FROM hop
  UNION ALL
  SELECT w.title, h.target, w.hops + 1, list_append(w.passed, w.place) FROM walk w JOIN hop h ON h.title = w.place
  WHERE NOT list_contains(w.passed, w.place)),
ends AS (SELECT w.title, w.place, w.hops, CASE WHEN list_contains(w.passed, w.place) THEN 'loop'
                                            WHEN t.article THEN 'article' ELSE 'missing' END AS status
         FROM walk w LEFT JOIN titles t ON t.title = w.place
         WHERE list_contains(w.passed, w.place) OR t.title IS NULL OR t.article)
SELECT h.title, h.target, e.status, CASE WHEN e.status <> 'loop' THEN e.place END AS final_title,
       CASE WHEN e.status <> 'loop' THEN CAST(e.hops AS INTEGER) END AS hops
FROM hop h JOIN ends e ON e.title = h.title
"""
