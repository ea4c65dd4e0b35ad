"""Q&A jobs over exported postings: joins of questions and answers and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES
from quarry.operators import languages
from quarry.operators import posts as ops
from quarry.session import new_output_dir, table_path
from quarry.sources.posts import POST_COLUMNS, read_posts

LANGUAGE_LIST_SQL = ", ".join(f"'{v}'" for v in LANGUAGES)

# Current state of the postings and the question/answer split, in SQL.
POSTS_SQL_PREFIX = f"""
WITH latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
q AS (SELECT id AS question_id, tag, accepted_answer, created_at FROM latest WHERE post_type = 1),
a AS (SELECT id AS answer_id, parent_id, score, created_at FROM latest
      WHERE post_type = 2 AND parent_id IS NOT NULL),
pairs AS (SELECT q.question_id, q.tag, a.answer_id, a.score AS answer_score, q.accepted_answer,
                 q.created_at AS q_at, a.created_at AS a_at
          FROM q JOIN a ON q.question_id = a.parent_id),
best AS (SELECT question_id, tag, max(answer_score) AS best_score, count(*) AS answers,
                min(a_at) AS first_at, min(q_at) AS q_at
         FROM pairs GROUP BY question_id, tag),
vectors AS (SELECT question_id, tag,
                   CAST((list_position([{LANGUAGE_LIST_SQL}], tag) - 1) * 50000 AS BIGINT) AS x,
                   CAST(best_score AS BIGINT) AS y
            FROM best WHERE tag IN ({LANGUAGE_LIST_SQL}))
"""


def latest(spark: SparkSession, data_dir: str, columns=POST_COLUMNS) -> DataFrame:
    """Current-state postings: each post once, in its latest export."""
    return ops.latest_posts(read_posts(spark, table_path(data_dir, "posts")), columns)


# Columns each kind of job carries through the dedup shuffle: only what it reads.
_QA_COLUMNS = ("id", "post_type", "parent_id", "tag", "score", "accepted_answer", "created_at")
_SCORE_COLUMNS = ("id", "post_type", "parent_id", "tag", "score")
_TAG_COLUMNS = ("id", "post_type", "parent_id", "tag")
_TIME_COLUMNS = ("id", "post_type", "parent_id", "tag", "created_at")


def _qa(spark: SparkSession, data_dir: str, columns=_QA_COLUMNS, materialize: bool = False):
    """Current-state postings and their questions and answers.  ``materialize``
    checkpoints the postings first, for jobs that read them more than once in separate
    Spark jobs (the hot-question count before the pair join)."""
    cur = latest(spark, data_dir, columns)
    if materialize:
        from quarry.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(spark)
        cur = cur.checkpoint()
    return cur, ops.questions(cur), ops.answers(cur)


def posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table: one row per post, the latest export winning, written as a
    parquet table and read back."""
    out = new_output_dir(spark, "posts_current")
    latest(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


POSTS_LOAD_SQL = POSTS_SQL_PREFIX + """
SELECT post_type, id, accepted_answer, parent_id, score, tag, created_at, exported_at FROM latest
"""


def split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions keyed by id and answers by parent id; every other posting dropped."""
    return ops.split_posts(latest(spark, data_dir, ("id", "post_type", "parent_id")))


SPLIT_POSTS_SQL = POSTS_SQL_PREFIX + """
SELECT id, CASE WHEN post_type = 1 THEN 'question' ELSE 'answer' END AS role,
       CASE WHEN post_type = 1 THEN id ELSE parent_id END AS join_key
FROM latest WHERE post_type = 1 OR (post_type = 2 AND parent_id IS NOT NULL)
"""


def question_answer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question paired with each of its answers."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS, materialize=True)
    return ops.question_answer_join(q, a).select("question_id", "tag", "answer_id", "answer_score")


QUESTION_ANSWER_JOIN_SQL = POSTS_SQL_PREFIX + """
SELECT question_id, tag, answer_id, answer_score FROM pairs
"""


def question_answer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question with all of its answers, by answer id."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return ops.question_answer_groups(q, a)


def best_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest answer score and number of answers per answered question."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return ops.best_answer_score(q, a).select("question_id", "tag", "best_score", "answers")


BEST_ANSWER_SCORE_SQL = POSTS_SQL_PREFIX + """
SELECT question_id, tag, best_score, answers FROM best
"""


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return ops.category_vectors(ops.best_answer_score(q, a))


def category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered questions with a listed language as points (x = language slot, y = best score)."""
    return _vectors(spark, data_dir)


CATEGORY_VECTORS_SQL = POSTS_SQL_PREFIX + """
SELECT question_id, x, y FROM vectors
"""


def vector_count_check(spark: SparkSession, data_dir: str, expected: int | None = None) -> DataFrame:
    """The number of clustering vectors; fails if ``expected`` is given and differs."""
    return ops.vector_count_check(_vectors(spark, data_dir), expected)


VECTOR_COUNT_CHECK_SQL = POSTS_SQL_PREFIX + """
SELECT count(*) AS vectors FROM vectors
"""


def questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged questions per stored tag, answered or not."""
    _, q, _ = _qa(spark, data_dir, _TAG_COLUMNS)
    return ops.questions_per_tag(q)


QUESTIONS_PER_TAG_SQL = POSTS_SQL_PREFIX + """
SELECT tag, count(*) AS questions FROM q WHERE tag IS NOT NULL GROUP BY tag
"""


def unanswered_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that no answer points to, per stored tag."""
    cur, q, _ = _qa(spark, data_dir, _TAG_COLUMNS)
    return ops.unanswered_questions_per_tag(q, cur)


UNANSWERED_QUESTIONS_PER_TAG_SQL = POSTS_SQL_PREFIX + """
SELECT tag, count(*) AS unanswered FROM q
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.post_type = 2 AND l.parent_id = q.question_id)
GROUP BY tag
"""


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: answers with no parent or whose parent is not a question."""
    from quarry.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return ops.orphan_answers(latest(spark, data_dir, ("id", "post_type", "parent_id")).checkpoint())


ORPHAN_ANSWERS_SQL = POSTS_SQL_PREFIX + """
SELECT id AS answer_id, parent_id,
       CASE WHEN parent_id IS NULL THEN 'no_parent' ELSE 'missing_question' END AS reason
FROM latest a
WHERE post_type = 2 AND (parent_id IS NULL OR NOT EXISTS (
      SELECT 1 FROM latest q WHERE q.post_type = 1 AND q.id = a.parent_id))
"""


def answer_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: answers created before their question, with the lead in seconds."""
    _, q, a = _qa(spark, data_dir, _TIME_COLUMNS, materialize=True)
    return ops.answer_time_anomalies(ops.question_answer_join(q, a))


ANSWER_TIME_ANOMALIES_SQL = POSTS_SQL_PREFIX + """
SELECT answer_id, question_id,
       CAST(trunc((epoch_us(q_at) - epoch_us(a_at)) / 1000000) AS BIGINT) AS lead_seconds
FROM pairs WHERE a_at < q_at
"""


def accepted_answer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: how often the accepted answer also has the best score."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS + ("accepted_answer",))
    return ops.accepted_answer_agreement(q, a)


ACCEPTED_ANSWER_AGREEMENT_SQL = POSTS_SQL_PREFIX + f"""
, per_q AS (
  SELECT question_id, tag, max(answer_score) AS best,
         max(CASE WHEN answer_id = accepted_answer THEN answer_score END) AS acc,
         max(CASE WHEN answer_id = accepted_answer THEN 1 ELSE 0 END) AS has_acc
  FROM pairs WHERE tag IN ({LANGUAGE_LIST_SQL}) GROUP BY question_id, tag)
SELECT tag, count(*) AS with_accepted, count(*) FILTER (WHERE acc = best) AS accepted_best,
       (count(*) FILTER (WHERE acc = best)) / count(*) AS share
FROM per_q WHERE has_acc = 1 GROUP BY tag
"""


def most_answered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten questions with the most answers."""
    _, q, a = _qa(spark, data_dir, _TAG_COLUMNS)
    return ops.most_answered_questions(ops.best_answer_score(q, a), 10)


MOST_ANSWERED_QUESTIONS_SQL = POSTS_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY answers DESC, question_id) AS INTEGER) AS rank,
       question_id, tag, answers
FROM best ORDER BY answers DESC, question_id LIMIT 10
"""


def answer_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per language and score band."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return ops.answer_score_histogram(q, a)


ANSWER_SCORE_HISTOGRAM_SQL = POSTS_SQL_PREFIX + f"""
SELECT tag, CASE WHEN answer_score < 0 THEN 'negative' WHEN answer_score = 0 THEN '0'
                 WHEN answer_score < 5 THEN '1-4' WHEN answer_score < 10 THEN '5-9'
                 WHEN answer_score < 100 THEN '10-99' ELSE '100+' END AS band,
       count(*) AS answers
FROM pairs WHERE tag IN ({LANGUAGE_LIST_SQL}) GROUP BY 1, 2
"""


def tag_answer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: questions, answered, answers, answer rate and median best score."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return ops.tag_answer_profile(ops.best_answer_score(q, a, unanswered=True))


TAG_ANSWER_PROFILE_SQL = POSTS_SQL_PREFIX + f"""
, asked AS (SELECT tag, count(*) AS questions FROM q WHERE tag IN ({LANGUAGE_LIST_SQL}) GROUP BY tag),
ans AS (SELECT tag, count(*) AS answered, CAST(sum(answers) AS BIGINT) AS answers
        FROM best WHERE tag IN ({LANGUAGE_LIST_SQL}) GROUP BY tag),
ranked AS (SELECT tag, best_score, row_number() OVER (PARTITION BY tag ORDER BY best_score) AS r,
                  count(*) OVER (PARTITION BY tag) AS n
           FROM best WHERE tag IN ({LANGUAGE_LIST_SQL})),
med AS (SELECT tag, CAST(trunc(sum(best_score) / count(*)) AS BIGINT) AS median_best FROM ranked
        WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY tag)
SELECT asked.tag, asked.questions, coalesce(ans.answered, 0) AS answered,
       coalesce(ans.answers, 0) AS answers,
       coalesce(ans.answered, 0) / asked.questions AS answer_rate, med.median_best
FROM asked LEFT JOIN ans USING (tag) LEFT JOIN med USING (tag)
"""


def first_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: exact median seconds from a question to its first answer."""
    _, q, a = _qa(spark, data_dir, _TIME_COLUMNS)
    return ops.first_answer_delay(ops.best_answer_score(q, a))


FIRST_ANSWER_DELAY_SQL = POSTS_SQL_PREFIX + f"""
, waits AS (SELECT tag, CAST(trunc((epoch_us(first_at) - epoch_us(q_at)) / 1000000) AS BIGINT) AS wait
            FROM best WHERE tag IN ({LANGUAGE_LIST_SQL})),
ranked AS (SELECT tag, wait, row_number() OVER (PARTITION BY tag ORDER BY wait) AS r,
                  count(*) OVER (PARTITION BY tag) AS n FROM waits)
SELECT tag, max(n) AS answered, CAST(trunc(sum(wait) / count(*)) AS BIGINT) AS median_wait
FROM ranked WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY tag
"""


def approx_best_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of best scores per language
    (rank error at most 1/10000 of the group size)."""
    v = _vectors(spark, data_dir)
    names = F.array(*[F.lit(t) for t in LANGUAGES])
    q = v.groupBy("x").agg(F.percentile_approx("y", [0.5, 0.9, 0.99], 10000).alias("p"))
    return q.select(F.get(names, (F.col("x") / 50000).cast("int")).alias("tag"),
                    F.get("p", 0).cast("long").alias("p50"), F.get("p", 1).cast("long").alias("p90"),
                    F.get("p", 2).cast("long").alias("p99"))


def stratified_question_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 7) -> DataFrame:
    """About ``fraction`` of the answered questions of each language, reproducibly.

    A question is kept when a seeded hash of its id, read as a number in [0, 1), falls
    below ``fraction`` (the first 13 hex digits of MD5('<seed>:<question_id>') / 16^13).
    The same seed keeps the same questions whatever the partitioning, every language
    gets its share, and no row travels anywhere to be sampled.
    """
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    best = ops.listed(ops.best_answer_score(q, a))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("question_id").cast("string")))
    u = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(16 ** 13)
    return best.where(u < fraction).select("question_id", "tag", F.col("best_score").cast("long").alias("best_score"))


STRATIFIED_QUESTION_SAMPLE_SQL = POSTS_SQL_PREFIX + f"""
SELECT question_id, tag, CAST(best_score AS BIGINT) AS best_score FROM best
WHERE tag IN ({LANGUAGE_LIST_SQL})
  AND CAST(('0x' || substr(md5('7:' || CAST(question_id AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.01
"""


def language_popularity_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed language: questions asked versus articles mentioning it, with ranks."""
    from quarry.operators.text import language_mentions
    from quarry.sources.articles import parse_articles, read_article_lines
    _, q, _ = _qa(spark, data_dir, _TAG_COLUMNS)
    asked = ops.listed(ops.questions_per_tag(q)).select(F.col("tag").alias("language"), "questions")
    arts = language_mentions(parse_articles(read_article_lines(spark, table_path(data_dir, "article_lines"))))
    langs = spark.createDataFrame([(v,) for v in LANGUAGES], "language string")
    both = (langs.join(F.broadcast(asked), "language", "left").join(F.broadcast(arts), "language", "left")
            .select("language", F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))
    from pyspark.sql import Window
    return both.select("language", "questions", "articles",
                       F.rank().over(Window.orderBy(F.desc("questions"))).cast("int").alias("question_rank"),
                       F.rank().over(Window.orderBy(F.desc("articles"))).cast("int").alias("article_rank"))


def posts_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the postings into an initially empty current-state table in two batches, the
    earlier half of the export period first; the final table equals :func:`posts_load`."""
    from quarry.operators.merge import merge_into, read_current
    posts = read_posts(spark, table_path(data_dir, "posts"))
    table = new_output_dir(spark, "posts_current_merged")
    first, last = posts.agg(F.min("exported_at"), F.max("exported_at")).first()
    if first is None:
        return posts.limit(0)
    later = F.col("exported_at") > F.lit(str(first + (last - first) / 2)).cast("timestamp_ntz")
    for batch in (posts.where(~later), posts.where(later)):
        merge_into(spark, table, batch, ["id"], "exported_at")
    return read_current(spark, table, ["id"], "exported_at")


QUESTION_ANSWER_GROUPS_SQL = POSTS_SQL_PREFIX + """
SELECT question_id, tag, list(struct_pack(answer_id := answer_id, score := answer_score) ORDER BY answer_id) AS answers
FROM pairs GROUP BY question_id, tag
"""

LANGUAGE_POPULARITY_COMPARE_SQL = POSTS_SQL_PREFIX + f"""
, langs AS (SELECT unnest([{LANGUAGE_LIST_SQL}]) AS language),
asked AS (SELECT tag AS language, count(*) AS questions FROM q GROUP BY tag),
arts AS (SELECT substr(line, strpos(line, '</title><text>') + 14,
                       length(line) - 16 - (strpos(line, '</title><text>') + 13)) AS text,
                row_number() OVER () AS aid FROM article_lines),
hits AS (SELECT DISTINCT aid, t AS language FROM (SELECT aid, unnest(string_split(text, ' ')) AS t FROM arts)
         WHERE t IN ({LANGUAGE_LIST_SQL})),
mentions AS (SELECT language, count(*) AS articles FROM hits GROUP BY language),
both_ AS (SELECT l.language, coalesce(a.questions, 0) AS questions, coalesce(m.articles, 0) AS articles
          FROM langs l LEFT JOIN asked a USING (language) LEFT JOIN mentions m USING (language))
SELECT language, questions, articles,
       CAST(rank() OVER (ORDER BY questions DESC) AS INTEGER) AS question_rank,
       CAST(rank() OVER (ORDER BY articles DESC) AS INTEGER) AS article_rank
FROM both_
"""


def language_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the best-answer scores of every two languages differ, and which scores higher."""
    _, q, a = _qa(spark, data_dir, _SCORE_COLUMNS)
    return languages.score_comparison(ops.best_answer_score(q, a))


LANGUAGE_SCORE_COMPARISON_SQL = POSTS_SQL_PREFIX + """
, h AS (SELECT x, y, count(*) AS n FROM vectors GROUP BY x, y),
sizes AS (SELECT x, count(*) AS size FROM vectors GROUP BY x),
scores AS (SELECT DISTINCT y FROM vectors),
upto AS (SELECT g.x, g.size, s.y, coalesce(h.n, 0) AS n,
                sum(coalesce(h.n, 0)) OVER (PARTITION BY g.x ORDER BY s.y) AS c
         FROM sizes g CROSS JOIN scores s LEFT JOIN h ON h.x = g.x AND h.y = s.y)
SELECT [{langs}][a.x // 50000 + 1] AS language_a, [{langs}][b.x // 50000 + 1] AS language_b,
       max(abs(a.c / a.size - b.c / b.size)) AS distance,
       sum(a.n * (b.c - b.n / 2)) / max(a.size) / max(b.size) AS a_higher
FROM upto a JOIN upto b ON a.y = b.y AND a.x < b.x GROUP BY a.x, b.x
""".replace("{langs}", LANGUAGE_LIST_SQL)


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of all questions that each language draws, and its change within a year."""
    _, q, _ = _qa(spark, data_dir, _TIME_COLUMNS)
    return languages.language_trends(q)


LANGUAGE_TRENDS_SQL = POSTS_SQL_PREFIX + f"""
, asked AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, tag FROM q),
grid AS (SELECT CAST(m AS DATE) AS month, language
         FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS m FROM asked),
              (SELECT unnest([{LANGUAGE_LIST_SQL}]) AS language)),
shares AS (SELECT language, month, (SELECT count(*) FROM asked a WHERE a.month = g.month AND a.tag = g.language) AS questions,
                  (SELECT count(*) FROM asked a WHERE a.month = g.month) AS total FROM grid g)
SELECT s.language, s.month, s.questions, s.questions / nullif(s.total, 0) AS share,
       s.questions / nullif(s.total, 0) - b.questions / nullif(b.total, 0) AS change
FROM shares s LEFT JOIN shares b ON b.language = s.language AND b.month = s.month - INTERVAL 12 MONTH
"""
