"""Connected components of an edge list, as rounds of DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import hot_keys, join_unique_with_hot_keys
from quarry.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u < v, each once, self-loops dropped."""
    return edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")) \
                .where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame, hot_degree: int) -> DataFrame:
    """Every vertex links each larger neighbour to the smallest vertex of its closed
    neighbourhood.

    As components settle into stars, a large component's centre gathers an edge to each
    of its members; vertices with more than ``hot_degree`` edges (counted in the same
    aggregate) are joined through a broadcast so that no task receives all their edges.
    """
    both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))
    stats = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count(F.lit(1)).alias("_deg"))
    stats = stats.checkpoint()
    m = stats.select("a", "m")
    hot = hot_keys(stats, "a", "_deg", hot_degree)
    return _canonical(join_unique_with_hot_keys(both.where(F.col("b") > F.col("a")), m, "a", hot).select(
        F.col("b").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame, hot_degree: int) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the smallest of them.  A hub
    with many smaller neighbours is joined as in :func:`_large_star`."""
    stats = e.groupBy("v").agg(F.min("u").alias("m"), F.count(F.lit(1)).alias("_deg")).checkpoint()
    m = stats.select("v", "m")
    hot = hot_keys(stats, "v", "_deg", hot_degree)
    return _canonical(join_unique_with_hot_keys(e, m, "v", hot).select(F.col("u").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("v").alias("src"), F.col("m").alias("dst"))))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex is either a centre (only ever ``u``) or a leaf with exactly
    one centre: then each component is one star around its smallest vertex."""
    roles = e.select(F.col("u").alias("x"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("v").alias("x"), F.lit(1).alias("leaf")))
    per = roles.groupBy("x").agg(F.sum("leaf").alias("leaf_edges"), F.min("leaf").alias("any_centre"))
    bad = per.where((F.col("leaf_edges") > 1) | ((F.col("leaf_edges") == 1) & (F.col("any_centre") == 0)))
    return bad.limit(1).count() == 0


# Vertices with more edges than this are joined through a broadcast (see _large_star).
HOT_DEGREE = 1_000_000


def connected_components(edges: DataFrame, max_rounds: int = 200, hot_degree: int = HOT_DEGREE) -> DataFrame:
    """Label every vertex of ``edges (src, dst)`` with the smallest vertex id of its
    component.  Returns ``(vertex, component)``; a vertex linked only to itself is a
    component of its own.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), which settles in O(log^2 n) rounds.
    Every round is a few aggregations and joins over the edge list, which is
    checkpointed to the shared checkpoint folder after each round so that the lineage
    stays short and a lost executor costs at most one round.  A hub vertex is combined
    map-side in the aggregations and takes a broadcast in the joins.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    e = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e, hot_degree), hot_degree).checkpoint()
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    roots = e.select(F.col("u").alias("vertex"), F.col("u").alias("component"))
    members = e.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    alone = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("vertex").agg(F.min("component").alias("component"))
