"""Record-linkage jobs over comparison lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import MATCH_THRESHOLD
from quarry.operators import linkage as ops
from quarry.operators.graph import connected_components
from quarry.operators.match_mixture import fit_match_mixture, predict_unlabelled
from quarry.session import new_output_dir, table_path
from quarry.sources.linkage import parse_match_lines, read_match_lines, with_parsed_fields


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_match_lines(spark, table_path(data_dir, "match_lines"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_match_lines(_lines(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.match_score(_pairs(spark, data_dir))


# Parsed and scored data lines in SQL.
LINKAGE_SQL_PREFIX = """
WITH d AS (SELECT source_file, line_no, string_split(line, ',') AS p FROM match_lines
           WHERE NOT starts_with(line, '"id_1"')),
pairs AS (SELECT source_file, line_no, CAST(p[1] AS BIGINT) AS id_1, CAST(p[2] AS BIGINT) AS id_2,
                 [CAST(nullif(p[3], '?') AS DOUBLE), CAST(nullif(p[4], '?') AS DOUBLE),
                  CAST(nullif(p[5], '?') AS DOUBLE), CAST(nullif(p[6], '?') AS DOUBLE),
                  CAST(nullif(p[7], '?') AS DOUBLE), CAST(nullif(p[8], '?') AS DOUBLE),
                  CAST(nullif(p[9], '?') AS DOUBLE), CAST(nullif(p[10], '?') AS DOUBLE),
                  CAST(nullif(p[11], '?') AS DOUBLE)] AS scores,
                 upper(p[12]) = 'TRUE' AS matched
          FROM d),
scored AS (SELECT *, coalesce(scores[3], 0) + coalesce(scores[6], 0) + coalesce(scores[7], 0)
                     + coalesce(scores[8], 0) + coalesce(scores[9], 0) AS score FROM pairs),
flat AS (SELECT matched, unnest(range(0, 9)) AS pos, unnest(scores) AS v FROM pairs)
"""


def match_blocks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pairs with nine nullable scores and a match label; headers dropped."""
    return _pairs(spark, data_dir)


MATCH_BLOCKS_LOAD_SQL = LINKAGE_SQL_PREFIX + "SELECT source_file, line_no, id_1, id_2, scores, matched FROM pairs"


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's score: the sum of five field scores, missing counting as zero."""
    return _scored(spark, data_dir).select("source_file", "line_no", "id_1", "id_2", "matched", "score")


MATCH_SCORE_SQL = LINKAGE_SQL_PREFIX + "SELECT source_file, line_no, id_1, id_2, matched, score FROM scored"


def linkage_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole linkage job: pairs scoring at least 4, per match label."""
    return ops.threshold_label_counts(_scored(spark, data_dir), MATCH_THRESHOLD)


LINKAGE_THRESHOLD_COUNTS_SQL = LINKAGE_SQL_PREFIX + """
SELECT matched, count(*) AS pairs FROM scored WHERE score >= 4.0 GROUP BY matched
"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score position: count, mean, population stdev, max, min and missing."""
    return ops.column_stats(_pairs(spark, data_dir))


COLUMN_STATS_SQL = LINKAGE_SQL_PREFIX + """
SELECT CAST(pos AS INTEGER) AS pos, count(v) AS count, avg(v) AS mean, stddev_pop(v) AS stdev,
       max(v) AS max, min(v) AS min, count(*) FILTER (WHERE v IS NULL) AS missing
FROM flat GROUP BY pos
"""


def column_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-position statistics for matches and non-matches separately."""
    return ops.column_stats(_pairs(spark, data_dir), by=["matched"])


COLUMN_STATS_BY_LABEL_SQL = LINKAGE_SQL_PREFIX + """
SELECT matched, CAST(pos AS INTEGER) AS pos, count(v) AS count, avg(v) AS mean, stddev_pop(v) AS stdev,
       max(v) AS max, min(v) AS min, count(*) FILTER (WHERE v IS NULL) AS missing
FROM flat GROUP BY matched, pos
"""


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position: total missing, gap between label means and sum of label stdevs."""
    return ops.feature_separation(_pairs(spark, data_dir))


FEATURE_SEPARATION_SQL = LINKAGE_SQL_PREFIX + """
SELECT CAST(pos AS INTEGER) AS pos, count(*) FILTER (WHERE v IS NULL) AS missing,
       abs(avg(v) FILTER (WHERE matched) - avg(v) FILTER (WHERE NOT matched)) AS mean_gap,
       stddev_pop(v) FILTER (WHERE matched) + stddev_pop(v) FILTER (WHERE NOT matched) AS stdev_sum
FROM flat GROUP BY pos
"""


def linkage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs at or above each threshold 0, 0.5, ..., 5, per label."""
    return ops.threshold_sweep(_scored(spark, data_dir), [i / 2 for i in range(11)])


LINKAGE_THRESHOLD_SWEEP_SQL = LINKAGE_SQL_PREFIX + """
, t AS (SELECT unnest(range(0, 11)) / 2 AS threshold),
labels AS (SELECT DISTINCT matched FROM scored)
SELECT t.threshold, labels.matched,
       (SELECT count(*) FROM scored s WHERE s.matched = labels.matched AND s.score >= t.threshold) AS pairs
FROM t, labels
"""


def linkage_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison file: lines, headers, data lines, matches and mean score."""
    rows = with_parsed_fields(_lines(spark, data_dir)).select(
        "source_file", F.col("is_header").alias("h"), "matched", ops.pair_score().alias("score"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("h").alias("header_lines"),
        F.count_if(~F.col("h")).alias("data_lines"), F.count_if(F.col("matched")).alias("matched"),
        F.avg(F.when(~F.col("h"), F.col("score"))).alias("mean_score"))


LINKAGE_BLOCK_PROFILE_SQL = LINKAGE_SQL_PREFIX + """
, files AS (SELECT source_file, count(*) AS lines,
                   count(*) FILTER (WHERE starts_with(line, '"id_1"')) AS header_lines
            FROM match_lines GROUP BY source_file),
per AS (SELECT source_file, count(*) FILTER (WHERE matched) AS matched, avg(score) AS mean_score
        FROM scored GROUP BY source_file)
SELECT f.source_file, f.lines, f.header_lines, f.lines - f.header_lines AS data_lines,
       coalesce(p.matched, 0) AS matched, p.mean_score
FROM files f LEFT JOIN per p USING (source_file)
"""


def linkage_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records joined by pairs scoring at least 4 grouped transitively; each record's
    group id is the smallest record id in its group."""
    links = _scored(spark, data_dir).where(F.col("score") >= MATCH_THRESHOLD).select(
        F.col("id_1").alias("src"), F.col("id_2").alias("dst"))
    cc = connected_components(links)
    return cc.select(F.col("vertex").alias("record_id"), F.col("component").alias("group_id"))


def linkage_match_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn true matches from the nine scores and label every pair.

    Lines whose ``id_1`` is divisible by 10 are held out of training.  The fitted model
    is saved (to ``model_dir`` or a fresh folder below the shared folder) for reuse.
    """
    from quarry.operators.classifier import fit_match_model, predict_matches
    pairs = _pairs(spark, data_dir)
    train = pairs.where(F.col("id_1") % 10 != 0)
    model = fit_match_model(train)
    model.save(model_dir or new_output_dir(spark, "linkage_model"))
    return predict_matches(model, pairs).select("source_file", "line_no", "predicted", "probability")


# Entity groups in SQL: every record reachable over links scoring at least 4, and the
# smallest id among them.
LINKAGE_ENTITY_GROUPS_SQL = "WITH RECURSIVE" + LINKAGE_SQL_PREFIX.split("WITH", 1)[1] + """
, links AS (SELECT id_1 AS a, id_2 AS b FROM scored WHERE score >= 4.0
            UNION SELECT id_2, id_1 FROM scored WHERE score >= 4.0),
reach(record_id, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.record_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT record_id, min(other) AS group_id FROM reach GROUP BY record_id
"""


def linkage_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scoring partner of each record, where a record has only one true match."""
    return ops.one_to_one_links(_scored(spark, data_dir), MATCH_THRESHOLD)


def linkage_match_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each pair is a true match, learned from the scores alone."""
    pairs = _pairs(spark, data_dir).select("source_file", "line_no", "scores")
    return predict_unlabelled(fit_match_mixture(pairs), pairs).select("source_file", "line_no", "predicted", "probability")
