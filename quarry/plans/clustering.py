"""The Q&A clustering job and its stages: seed draw, assignment, k-means and report.

Vectors are answered questions with a listed language: x = language slot, y = best
answer score.  The vectors are collapsed once to weighted distinct points and
checkpointed; every k-means round then aggregates that small frame, and only the
centroids (three per language) travel to the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import LANGUAGES, LANGUAGE_SPREAD
from quarry.operators import clustering as km
from quarry.operators import posts as ops
from quarry.operators.stats import exact_median
from quarry.plans.qa import POSTS_SQL_PREFIX, _vectors
from quarry.session import ensure_checkpoint_dir, new_output_dir


def _checkpointed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors, written once to the checkpoint folder: the seed draw, the weighted
    points and the final assignment all read them, and recomputing the post dedup and
    joins for each would cost more than writing three columns once."""
    ensure_checkpoint_dir(spark)
    return _vectors(spark, data_dir).checkpoint()


def _prepared(spark: SparkSession, data_dir: str):
    return _seeded(_checkpointed_vectors(spark, data_dir))


def _seeded(vectors: DataFrame):
    points = km.weighted_points(vectors).checkpoint()
    seeds = km.seed_centroids(km.sample_per_key(vectors))
    return vectors, points, seeds


def sample_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three seed vectors per language, drawn by a seeded hash of the question id."""
    return km.sample_per_key(_vectors(spark, data_dir))


SAMPLE_PER_KEY_SQL = POSTS_SQL_PREFIX + """
, ranked AS (SELECT x, question_id, y,
                    row_number() OVER (PARTITION BY x ORDER BY md5('50000:' || CAST(question_id AS VARCHAR)),
                                       question_id) - 1 AS rank
             FROM vectors)
SELECT x, CAST(rank AS INTEGER) AS rank, question_id, y FROM ranked WHERE rank < 3
"""


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its nearest seed centroid and the squared distance to it."""
    vectors, points, seeds = _prepared(spark, data_dir)
    return km.assign_vectors(vectors, points, seeds).select(
        "question_id", "x", "y", F.col("cluster").cast("int"), "distance")


NEAREST_CENTROID_SQL = SAMPLE_PER_KEY_SQL.replace(
    "SELECT x, CAST(rank AS INTEGER) AS rank, question_id, y FROM ranked WHERE rank < 3", """
, seeds AS (SELECT CAST(row_number() OVER (ORDER BY x, rank) - 1 AS INTEGER) AS cluster, x AS cx, y AS cy
            FROM ranked WHERE rank < 3),
d AS (SELECT v.question_id, v.x, v.y, s.cluster, (v.x - s.cx) * (v.x - s.cx) + (v.y - s.cy) * (v.y - s.cy) AS distance
      FROM vectors v, seeds s)
SELECT question_id, x, y, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance
FROM d GROUP BY question_id, x, y
""")


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means round from the seeds: points per centroid, new position and squared move."""
    _, points, seeds = _prepared(spark, data_dir)
    new, stats = km.update_round(points, seeds)
    moves = km.moved(seeds, new)
    rows = [(c.cluster, s["points"], c.x, c.y, m) for c, s, m in zip(new, stats, moves)]
    return spark.createDataFrame(rows, "cluster int, points long, x long, y long, moved long")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids of integer k-means from the seeds, with the number of rounds run."""
    _, points, seeds = _prepared(spark, data_dir)
    final, rounds = km.kmeans_fit(points, seeds)
    return spark.createDataFrame([(c.cluster, c.x, c.y, rounds) for c in final],
                                 "cluster int, x long, y long, rounds int")


def _final(spark: SparkSession, data_dir: str, expected: int | None = None):
    vectors, points, seeds = _prepared(spark, data_dir)
    if expected is not None:
        ops.vector_count_check(vectors, expected).collect()
    final, rounds = km.kmeans_fit(points, seeds)
    return vectors, points, final


def cluster_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per final cluster: size, most common language and its percent."""
    _, points, final = _final(spark, data_dir)
    return km.dominant_languages(points, final).select("cluster", "size", "language", "percent")


def cluster_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median best-answer score per final cluster."""
    _, points, final = _final(spark, data_dir)
    return km.cluster_medians(points, final)


def qa_score_clusters(spark: SparkSession, data_dir: str, expected_vectors: int | None = None) -> DataFrame:
    """The whole Q&A clustering job.

    Postings are read with their schema and reduced to their latest export; answered
    questions with a listed language become vectors (optionally count-checked); three
    seeds per language are drawn; k-means runs until settled or 122 rounds; each
    non-empty cluster is reported with its dominant language, share, size and median
    score.  The report is written as a table and returned ordered by median, then cluster.
    """
    return _written_report(spark, *_final(spark, data_dir, expected_vectors)[1:])


def report_of_posts(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """The report of :func:`qa_score_clusters` for postings with one row each."""
    ensure_checkpoint_dir(spark)
    vectors = ops.category_vectors(ops.best_answer_score(ops.questions(posts), ops.answers(posts))).checkpoint()
    _, points, seeds = _seeded(vectors)
    return _written_report(spark, points, km.kmeans_fit(points, seeds)[0])


def _written_report(spark: SparkSession, points: DataFrame, final: list) -> DataFrame:
    out = new_output_dir(spark, "qa_score_clusters")
    km.cluster_report(points, final).write.parquet(out)
    return spark.read.parquet(out).orderBy("median_score", "cluster")


def approx_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster report with approximate medians (rank error at most 1/10000 of the
    cluster size), for clusters with too many distinct scores for an exact median."""
    vectors, points, final = _final(spark, data_dir)
    dominant = km.dominant_languages(points, final)
    med = km.assign_vectors(vectors, points, final).groupBy("cluster").agg(
        F.percentile_approx("y", 0.5, 10000).cast("long").alias("median_score"))
    return dominant.join(med, "cluster").select("cluster", "language", "percent", "size", "median_score")


def kmeans_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's best scores clustered on their own into three groups."""
    vectors = _checkpointed_vectors(spark, data_dir)
    points = vectors.groupBy(F.col("x").alias("key"), "y").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    seed_rows = km.sample_per_key(vectors).select("x", "rank", "y").collect()
    seeds: dict = {}
    for r in sorted(seed_rows, key=lambda r: (r["x"], r["rank"])):
        seeds.setdefault(int(r["x"]), []).append(int(r["y"]))
    final, rounds = km.kmeans_1d_per_key(points, seeds)
    assigned = km.assign_1d(points, final)
    sizes = assigned.groupBy("key", "cluster").agg(F.sum("w").cast("long").alias("size"))
    med = exact_median(assigned, ["key", "cluster"], "y", "median_score", weight="w")
    grid = spark.createDataFrame(
        [(k, LANGUAGES[k // LANGUAGE_SPREAD], i, c, rounds[k]) for k, cs in final.items() for i, c in enumerate(cs)],
        "key long, tag string, cluster int, centroid long, rounds int")
    return (grid.join(sizes, ["key", "cluster"], "left").join(med, ["key", "cluster"], "left")
            .select("tag", "cluster", "centroid", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.col("median_score").cast("long").alias("median_score"), "rounds"))


def classic_seed_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed vectors drawn as the original reservoir draw does (a generator seeded with
    50,000 for every language), over each language's vectors in question-id order."""
    return km.reservoir_seed_draw(_vectors(spark, data_dir))


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its final cluster and squared distance to that centroid, for
    looking at the questions behind a cluster."""
    vectors, points, final = _final(spark, data_dir)
    return km.assign_vectors(vectors, points, final).select(
        "question_id", "x", "y", F.col("cluster").cast("int"), "distance")


# Integer k-means in SQL: a recursive query whose every step assigns the weighted points
# to the previous step's centroids, moves each centroid with points to the truncated
# mean and sums the squared moves; it stops after a step whose sum is below 20 or at
# step 122.  Then each vector's final cluster.
_KMEANS_SQL_BODY = """
, seeds AS (SELECT CAST(row_number() OVER (ORDER BY x, rank) - 1 AS INTEGER) AS cluster, x AS cx, y AS cy
            FROM ranked WHERE rank < 3),
pts AS (SELECT x, y, count(*) AS w FROM vectors GROUP BY x, y),
km AS (
  SELECT 0 AS round, cluster, cx AS x, cy AS y, CAST(NULL AS BIGINT) AS shift FROM seeds
  UNION ALL
  SELECT k.round + 1, k.cluster, coalesce(m.nx, k.x), coalesce(m.ny, k.y),
         CAST(sum((coalesce(m.nx, k.x) - k.x) * (coalesce(m.nx, k.x) - k.x)
                  + (coalesce(m.ny, k.y) - k.y) * (coalesce(m.ny, k.y) - k.y)) OVER () AS BIGINT)
  FROM km k
  LEFT JOIN (
    SELECT a.cluster, CAST(sum(a.x * a.w) AS BIGINT) // CAST(sum(a.w) AS BIGINT) AS nx,
           CAST(sum(a.y * a.w) AS BIGINT) // CAST(sum(a.w) AS BIGINT) AS ny
    FROM (SELECT p.x, p.y, p.w,
                 arg_min(c.cluster, ((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster)) AS cluster
          FROM pts p, km c GROUP BY p.x, p.y, p.w) a
    GROUP BY a.cluster) m ON m.cluster = k.cluster
  WHERE k.shift IS NULL OR (k.shift >= 20 AND k.round < 122)),
final AS (SELECT cluster, x AS cx, y AS cy, round FROM km WHERE round = (SELECT max(round) FROM km)),
assigned AS (
  SELECT v.question_id, v.x, v.y,
         arg_min(f.cluster, ((v.x - f.cx) * (v.x - f.cx) + (v.y - f.cy) * (v.y - f.cy), f.cluster)) AS cluster,
         min((v.x - f.cx) * (v.x - f.cx) + (v.y - f.cy) * (v.y - f.cy)) AS distance
  FROM vectors v, final f GROUP BY v.question_id, v.x, v.y),
dominant AS (
  SELECT cluster, arg_max(x, (n, -x)) AS top_x, max(n) AS top_n, sum(n) AS size
  FROM (SELECT cluster, x, count(*) AS n FROM assigned GROUP BY cluster, x) GROUP BY cluster),
ranked_y AS (SELECT cluster, y, row_number() OVER (PARTITION BY cluster ORDER BY y) AS r,
                    count(*) OVER (PARTITION BY cluster) AS n FROM assigned),
medians AS (SELECT cluster, CAST(trunc(sum(y) / count(*)) AS BIGINT) AS median_score FROM ranked_y
            WHERE r IN ((n + 1) // 2, n // 2 + 1) AND n > 0 GROUP BY cluster, n),
report AS (
  SELECT d.cluster, list_extract([{langs}], CAST(d.top_x // 50000 + 1 AS INTEGER)) AS language,
         100.0 * d.top_n / d.size AS percent, CAST(d.size AS BIGINT) AS size, m.median_score
  FROM dominant d JOIN medians m USING (cluster))
""".replace("{langs}", ", ".join(f"'{v}'" for v in LANGUAGES))

_KMEANS_SQL_PREFIX = "WITH RECURSIVE" + SAMPLE_PER_KEY_SQL.split(
    "SELECT x, CAST(rank AS INTEGER) AS rank, question_id, y FROM ranked WHERE rank < 3")[0].split("WITH", 1)[1] \
    + _KMEANS_SQL_BODY

KMEANS_FIT_SQL = _KMEANS_SQL_PREFIX + "SELECT cluster, cx AS x, cy AS y, CAST(round AS INTEGER) AS rounds FROM final"

CLUSTER_ASSIGNMENTS_SQL = _KMEANS_SQL_PREFIX + "SELECT question_id, x, y, cluster, distance FROM assigned"

CLUSTER_DOMINANT_CATEGORY_SQL = _KMEANS_SQL_PREFIX + "SELECT cluster, size, language, percent FROM report"

CLUSTER_MEDIAN_SQL = _KMEANS_SQL_PREFIX + "SELECT cluster, median_score FROM report"

QA_SCORE_CLUSTERS_SQL = _KMEANS_SQL_PREFIX + (
    "SELECT cluster, language, percent, size, median_score FROM report ORDER BY median_score, cluster")

CENTROID_UPDATE_SQL = _KMEANS_SQL_PREFIX + """
SELECT s.cluster, CAST(coalesce(n.points, 0) AS BIGINT) AS points, k.x, k.y,
       (k.x - s.cx) * (k.x - s.cx) + (k.y - s.cy) * (k.y - s.cy) AS moved
FROM seeds s JOIN km k ON k.cluster = s.cluster AND k.round = 1
LEFT JOIN (SELECT cluster, sum(w) AS points FROM (
             SELECT p.w, arg_min(c.cluster, ((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.cluster)) AS cluster
             FROM pts p, seeds c GROUP BY p.x, p.y, p.w) GROUP BY cluster) n ON n.cluster = s.cluster
"""


# Per-language 1-D k-means in SQL: three seeds per language, each language stepping
# until its own summed squared moves fall below 20 or 122 steps.
KMEANS_PER_LANGUAGE_SQL = "WITH RECURSIVE" + SAMPLE_PER_KEY_SQL.split(
    "SELECT x, CAST(rank AS INTEGER) AS rank, question_id, y FROM ranked WHERE rank < 3")[0].split("WITH", 1)[1] + """
, seeds AS (SELECT x, CAST(rank AS INTEGER) AS cluster, y AS c FROM ranked WHERE rank < 3),
pts AS (SELECT x, y, count(*) AS w FROM vectors GROUP BY x, y),
km AS (
  SELECT 0 AS round, x, cluster, c, CAST(NULL AS BIGINT) AS shift FROM seeds
  UNION ALL
  SELECT k.round + 1, k.x, k.cluster, coalesce(m.nc, k.c),
         CAST(sum((coalesce(m.nc, k.c) - k.c) * (coalesce(m.nc, k.c) - k.c)) OVER (PARTITION BY k.x) AS BIGINT)
  FROM km k
  LEFT JOIN (
    SELECT a.x, a.cluster, CAST(sum(a.y * a.w) AS BIGINT) // CAST(sum(a.w) AS BIGINT) AS nc
    FROM (SELECT p.x, p.y, p.w, arg_min(s.cluster, ((p.y - s.c) * (p.y - s.c), s.cluster)) AS cluster
          FROM pts p JOIN km s ON s.x = p.x GROUP BY p.x, p.y, p.w) a
    GROUP BY a.x, a.cluster) m ON m.x = k.x AND m.cluster = k.cluster
  WHERE k.shift IS NULL OR (k.shift >= 20 AND k.round < 122)),
final AS (SELECT x, cluster, c, round FROM km k
          WHERE round = (SELECT max(round) FROM km k2 WHERE k2.x = k.x)),
assigned AS (SELECT v.x, v.y, arg_min(f.cluster, ((v.y - f.c) * (v.y - f.c), f.cluster)) AS cluster
             FROM vectors v JOIN final f ON f.x = v.x GROUP BY v.question_id, v.x, v.y),
ranked_y AS (SELECT x, cluster, y, row_number() OVER (PARTITION BY x, cluster ORDER BY y) AS r,
                    count(*) OVER (PARTITION BY x, cluster) AS n FROM assigned),
medians AS (SELECT x, cluster, CAST(trunc(sum(y) / count(*)) AS BIGINT) AS median_score, max(n) AS size
            FROM ranked_y WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY x, cluster)
SELECT list_extract([""" + ", ".join(f"'{v}'" for v in LANGUAGES) + """], CAST(f.x // 50000 + 1 AS INTEGER)) AS tag,
       f.cluster, f.c AS centroid, CAST(coalesce(m.size, 0) AS BIGINT) AS size, m.median_score,
       CAST(f.round AS INTEGER) AS rounds
FROM final f LEFT JOIN medians m ON m.x = f.x AND m.cluster = f.cluster
"""


# The classic draw in SQL: java.util.Random(50000)'s states in 128-bit integers, one per
# draw; the vector at place p >= 3 (question-id order within its language) uses draw
# p - 2 and takes slot |nextInt| mod p when that is below 3; each slot keeps the last
# vector that took it.
CLASSIC_SEED_DRAW_SQL = "WITH RECURSIVE" + POSTS_SQL_PREFIX.split("WITH", 1)[1] + """
, placed AS (SELECT x, question_id, y, row_number() OVER (PARTITION BY x ORDER BY question_id) - 1 AS p
             FROM vectors),
lcg(k, s) AS (
  SELECT 0, CAST(xor(CAST(50000 AS BIGINT), CAST(25214903917 AS BIGINT)) AS HUGEINT)
  UNION ALL
  SELECT k + 1, (s * 25214903917 + 11) % 281474976710656 FROM lcg
  WHERE k < (SELECT max(p) - 2 FROM placed)),
draws AS (SELECT k, CAST((s // 65536) % 4294967296 AS BIGINT) AS u FROM lcg WHERE k > 0),
signed AS (SELECT k, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS v FROM draws),
slots AS (SELECT pl.x, pl.question_id, pl.y, pl.p,
                 CASE WHEN pl.p < 3 THEN pl.p
                      ELSE (CASE WHEN sg.v = -2147483648 THEN sg.v ELSE abs(sg.v) END) % pl.p END AS slot
          FROM placed pl LEFT JOIN signed sg ON sg.k = pl.p - 2)
SELECT x, CAST(slot AS INTEGER) AS rank, arg_max(question_id, p) AS question_id, arg_max(y, p) AS y
FROM slots WHERE slot >= 0 AND slot < 3 GROUP BY x, slot
"""
