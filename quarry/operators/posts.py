"""Questions, answers and the joins and aggregates between them.

Every function takes the current-state postings (one row per post, see
:func:`latest_posts`) or frames derived from them, and returns a new DataFrame.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import lookup
from quarry.functions.constants import LANGUAGES, LANGUAGE_SPREAD
from quarry.operators.joins import hot_keys, join_unique_with_hot_keys
from quarry.operators.stats import exact_median
from quarry.session import ensure_checkpoint_dir
from quarry.sources.posts import POST_COLUMNS


def latest_posts(posts: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """One row per post id: the version with the latest ``exported_at``.

    Exact repeats collapse in the map-side partial aggregate, so the shuffle on ``id``
    carries at most one row per post and export from each task.  Only ``columns`` are
    carried through the shuffle.
    """
    rest = [c for c in columns if c != "id"]
    picked = F.max_by(F.struct(*rest), "exported_at").alias("_v")
    # Post ids are never null.  Saying so here keeps every branch built on this frame
    # identical below the shuffle (a join would otherwise add the filter to one side
    # only), so Spark reuses one shuffle of the postings for questions and answers.
    return posts.where(F.col("id").isNotNull()).groupBy("id").agg(picked).select(*[("id" if c == "id" else f"_v.{c}") for c in columns])


def _present(df: DataFrame, cols: dict[str, str]) -> list:
    return [F.col(src).alias(dst) for src, dst in cols.items() if src in df.columns]


def questions(latest: DataFrame) -> DataFrame:
    """Questions (post type 1): ``question_id`` plus whichever of ``tag, accepted_answer,
    question_created_at`` the current-state frame carries."""
    return latest.where(F.col("post_type") == 1).select(
        F.col("id").alias("question_id"),
        *_present(latest, {"tag": "tag", "accepted_answer": "accepted_answer", "created_at": "question_created_at"}))


def answers(latest: DataFrame) -> DataFrame:
    """Answers (post type 2 with a parent): ``answer_id, parent_id`` plus whichever of
    ``answer_score, answer_created_at`` the current-state frame carries."""
    return latest.where((F.col("post_type") == 2) & F.col("parent_id").isNotNull()).select(
        F.col("id").alias("answer_id"), "parent_id",
        *_present(latest, {"score": "answer_score", "created_at": "answer_created_at"}))


def split_posts(latest: DataFrame) -> DataFrame:
    """Questions keyed by their id and answers by their parent; other posts dropped."""
    q = F.col("post_type") == 1
    a = (F.col("post_type") == 2) & F.col("parent_id").isNotNull()
    return latest.where(q | a).select(
        "id",
        F.when(q, F.lit("question")).otherwise(F.lit("answer")).alias("role"),
        F.when(q, F.col("id")).otherwise(F.col("parent_id")).alias("join_key"))


# A question with more answers than this is joined through a broadcast of its row.
HOT_QUESTION_ANSWERS = 1_000_000

def join_answers_to_questions(qs: DataFrame, ans: DataFrame, hot_answers: int = HOT_QUESTION_ANSWERS) -> DataFrame:
    """Inner join of answers to their question (question ids are unique).

    Answers are counted per question (combined map-side); the questions with the most
    answers above ``hot_answers`` (at most ``MAX_HOT_KEYS``) are joined through a
    broadcast of just their rows, so no task receives all the answers of a very
    popular question.  Every other answer takes an ordinary shuffle join.  The inputs
    should come from checkpointed current-state postings, since the count runs first.
    """
    counts = ans.groupBy(F.col("parent_id").alias("question_id")).agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(counts, "question_id", "_n", hot_answers)
    many = ans.withColumnRenamed("parent_id", "question_id")
    joined = join_unique_with_hot_keys(many, qs, "question_id", hot)
    return joined.withColumn("parent_id", F.col("question_id"))


def question_answer_join(qs: DataFrame, ans: DataFrame, hot_answers: int = HOT_QUESTION_ANSWERS) -> DataFrame:
    """Every (question, answer) pair; unanswered questions and orphan answers drop out."""
    joined = join_answers_to_questions(qs, ans, hot_answers)
    wanted = ("question_id", "tag", "answer_id", "answer_score", "question_created_at", "answer_created_at",
              "accepted_answer")
    return joined.select(*[c for c in wanted if c in joined.columns])


def question_answer_groups(qs: DataFrame, ans: DataFrame) -> DataFrame:
    """Each answered question with the list of its ``(answer_id, score)``, by answer id.

    The answers are gathered by their question's id first, so each question then meets one
    row.  The list is the result: a very popular question yields one long row.
    """
    lists = ans.groupBy(F.col("parent_id").alias("question_id")).agg(
        F.sort_array(F.collect_list(F.struct("answer_id", F.col("answer_score").alias("score")))).alias("answers"))
    return qs.join(lists, "question_id").select("question_id", "tag", "answers")


def answer_stats(ans: DataFrame) -> DataFrame:
    """Per parent id: best answer score, number of answers and earliest answer time.

    Aggregated before any join, so a question with millions of answers reduces to one
    row in the map-side partial aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("answers")]
    if "answer_score" in ans.columns:
        aggs.insert(0, F.max("answer_score").alias("best_score"))
    if "answer_created_at" in ans.columns:
        aggs.append(F.min("answer_created_at").alias("first_answer_at"))
    return ans.groupBy("parent_id").agg(*aggs)


def best_answer_score(qs: DataFrame, ans: DataFrame, unanswered: bool = False) -> DataFrame:
    """Per answered question: ``question_id, tag, best_score, answers``.  With ``unanswered``
    the other questions are kept too, without a score or a number of answers."""
    st = answer_stats(ans)
    joined = qs.join(st, F.col("question_id") == F.col("parent_id"), "left" if unanswered else "inner")
    wanted = ("question_id", "tag", "best_score", "answers", "question_created_at", "first_answer_at")
    return joined.select(*[c for c in wanted if c in joined.columns])


def category_vectors(best: DataFrame, languages: Sequence[str] = LANGUAGES,
                     spread: int = LANGUAGE_SPREAD) -> DataFrame:
    """Answered questions whose tag is a listed language (exact match) as points
    ``(question_id, x, y)``: x = list position times ``spread``, y = best score."""
    if spread <= 0:
        raise ValueError("spread must be positive")
    pos = lookup(languages, "tag")
    return best.where(pos.isNotNull()).select(
        "question_id", (pos.cast("long") * spread).alias("x"), F.col("best_score").cast("long").alias("y"))


def vector_count_check(vectors: DataFrame, expected: int | None = None) -> DataFrame:
    """One row with the number of vectors; fails when ``expected`` is given and differs."""
    n = F.count(F.lit(1))
    if expected is None:
        return vectors.agg(n.alias("vectors"))
    checked = F.when(n != F.lit(expected), F.raise_error(
        F.concat(F.lit(f"expected {expected} vectors, found "), n.cast("string")))).otherwise(n)
    return vectors.agg(checked.cast("long").alias("vectors"))


def questions_per_tag(qs: DataFrame) -> DataFrame:
    """Questions per stored tag, answered or not; untagged questions give no row."""
    return qs.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))


def unanswered_questions_per_tag(qs: DataFrame, latest: DataFrame) -> DataFrame:
    """Questions no answer points to, per stored tag (NULL tag is its own row)."""
    parents = latest.where((F.col("post_type") == 2) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id")).distinct()
    return (qs.join(parents, "question_id", "left_anti")
              .groupBy("tag").agg(F.count(F.lit(1)).alias("unanswered")))


# Missing-parent sets up to this size are broadcast when looking for orphan answers.
MAX_BROADCAST_PARENTS = 1_000_000


def orphan_answers(latest: DataFrame) -> DataFrame:
    """Answers with no parent, or whose parent is not a question.

    The distinct parent ids that are not questions are found first (an aggregate, so a
    very popular parent is one row) and the answers then meet that set in a semi-join.
    The size check runs first, so ``latest`` should be checkpointed.
    """
    ans = latest.where(F.col("post_type") == 2).select(F.col("id").alias("answer_id"), "parent_id")
    qids = latest.where(F.col("post_type") == 1).select(F.col("id").alias("parent_id"))
    no_parent = ans.where(F.col("parent_id").isNull()).withColumn("reason", F.lit("no_parent"))
    linked = ans.where(F.col("parent_id").isNotNull())
    missing = linked.select("parent_id").distinct().join(qids, "parent_id", "left_anti")
    # Broadcast the missing parents when there are few (the usual case, checked), so a
    # missing parent with very many answers never lands in one task.
    if missing.limit(MAX_BROADCAST_PARENTS + 1).count() <= MAX_BROADCAST_PARENTS:
        missing = F.broadcast(missing)
    orphans = linked.join(missing, "parent_id", "left_semi").select(
        "answer_id", "parent_id", F.lit("missing_question").alias("reason"))
    return no_parent.select("answer_id", "parent_id", "reason").unionByName(orphans)


def answer_time_anomalies(pairs: DataFrame) -> DataFrame:
    """Pairs whose answer was created before its question, with the lead in whole seconds."""
    lead = F.timestamp_diff("SECOND", F.col("answer_created_at"), F.col("question_created_at"))
    return pairs.where(F.col("answer_created_at") < F.col("question_created_at")).select(
        "answer_id", "question_id", lead.cast("long").alias("lead_seconds"))


def listed(df: DataFrame, languages: Sequence[str] = LANGUAGES, col: str = "tag") -> DataFrame:
    """Rows whose ``col`` is exactly one of ``languages``."""
    return df.where(F.col(col).isin(list(languages)))


def accepted_answer_agreement(qs: DataFrame, ans: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per language: questions whose accepted answer is one of their answers, and how
    many of those accepted answers carry the best score (ties count as best).

    The accepted answer is found by its own (unique) id and the best score comes from
    the per-question answer aggregate, so no join ever meets all answers of one
    question.
    """
    q = listed(qs, languages).where(F.col("accepted_answer").isNotNull())
    acc = q.join(ans.select(F.col("answer_id").alias("accepted_answer"), F.col("parent_id").alias("_p"),
                            F.col("answer_score").alias("acc")),
                 "accepted_answer").where(F.col("_p") == F.col("question_id"))
    best = answer_stats(ans).select(F.col("parent_id").alias("question_id"), "best_score")
    per_q = acc.join(best, "question_id")
    return per_q.groupBy("tag").agg(
        F.count(F.lit(1)).alias("with_accepted"),
        F.count_if(F.col("acc") == F.col("best_score")).alias("accepted_best"),
    ).select("tag", "with_accepted", "accepted_best",
             (F.col("accepted_best") / F.col("with_accepted")).alias("share"))


def most_answered_questions(best: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions with the most answers, ties by question id."""
    top = best.orderBy(F.desc("answers"), F.asc("question_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("answers"), F.asc("question_id"))).alias("rank"),
                      "question_id", "tag", "answers")


# Bands of an answer score, as (label, lower bound inclusive), in ascending order.
SCORE_BANDS = (("negative", None), ("0", 0), ("1-4", 1), ("5-9", 5), ("10-99", 10), ("100+", 100))


def score_band(score: str = "answer_score"):
    c = F.col(score)
    expr = F.when(c < 0, F.lit("negative"))
    for (label, low), (_, nxt) in zip(SCORE_BANDS[1:], list(SCORE_BANDS[2:]) + [(None, None)]):
        expr = expr.when(c < nxt, F.lit(label)) if nxt is not None else expr.otherwise(F.lit(label))
    return expr


def answer_score_histogram(qs: DataFrame, ans: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Answers per language and score band.

    Answers are counted per (question, band) before they meet the questions, so the
    join sees at most six rows per question however many answers it has.
    """
    per_q = ans.groupBy("parent_id", score_band().alias("band")).agg(F.count(F.lit(1)).alias("n"))
    q = listed(qs, languages).select("question_id", "tag")
    return (q.join(per_q, F.col("question_id") == F.col("parent_id"))
            .groupBy("tag", "band").agg(F.sum("n").cast("long").alias("answers")))


def tag_answer_profile(best: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per language: questions, answered, answers, answer rate and median best score.

    ``best`` is :func:`best_answer_score` of all questions, ``unanswered`` ones too.  They are
    summed up per best score once, and all figures come from these few rows."""
    ensure_checkpoint_dir(best.sparkSession)
    scores = listed(best, languages).groupBy("tag", "best_score").agg(
        F.count(F.lit(1)).alias("questions"), F.count("answers").alias("answered"),
        F.coalesce(F.sum("answers"), F.lit(0)).alias("answers")).checkpoint()
    totals = scores.groupBy("tag").agg(*[F.sum(c).alias(c) for c in ("questions", "answered", "answers")])
    med = exact_median(scores, ["tag"], "best_score", "median_best", weight="answered")
    return totals.join(med, "tag", "left").select(
        "tag", "questions", "answered", "answers", (F.col("answered") / F.col("questions")).alias("answer_rate"), "median_best")


def first_answer_delay(best: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per language: answered questions and the exact median wait, in whole seconds,
    from the question to its earliest answer (negative when an answer came first)."""
    wait = F.timestamp_diff("SECOND", F.col("question_created_at"), F.col("first_answer_at")).cast("long")
    b = listed(best, languages).select("tag", wait.alias("wait"))
    n = b.groupBy("tag").agg(F.count(F.lit(1)).alias("answered"))
    return n.join(exact_median(b, ["tag"], "wait", "median_wait"), "tag").select("tag", "answered", "median_wait")
