"""Integer k-means over (language, score) points and the cluster report.

Points are integer pairs ``(x, y)``.  Distances are exact 64-bit squared Euclidean
distances, ties go to the lower centroid index, and a centroid moves to the truncated
integer mean of its points.  The centroids are the only state that changes between
rounds: at most a few dozen rows, held on the driver and shipped inside the assignment
expression as a literal array, so assignment needs neither a join nor a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.constants import (
    CONVERGENCE, LANGUAGES, LANGUAGE_SPREAD, MAX_ROUNDS, SEED, SEEDS_PER_LANGUAGE,
)
from quarry.operators.stats import exact_median


@dataclass(frozen=True)
class Centroid:
    cluster: int
    x: int
    y: int


def sample_per_key(vectors: DataFrame, per_key: int = SEEDS_PER_LANGUAGE, seed: int = SEED,
                   key: str = "x") -> DataFrame:
    """Exactly ``per_key`` vectors per key, reproducible and independent of partitioning.

    Vectors are ordered by the hex MD5 of ``'<seed>:<question_id>'``, then by id, and
    the first ``per_key`` are kept with ``rank`` 0, 1, ....  A key with fewer vectors
    fails the job.  The row-number limit is applied inside each task before the
    shuffle, so a hot key ships only ``per_key`` rows per task.
    """
    order = Window.partitionBy(key).orderBy(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("question_id").cast("string"))), F.col("question_id"))
    top = vectors.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= per_key)
    counted = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    rank = F.when(F.col("_n") < per_key, F.raise_error(F.concat(
        F.lit(f"fewer than {per_key} vectors for {key} = "), F.col(key).cast("string"))
    )).otherwise(F.col("_rn") - 1)
    return counted.select(key, rank.cast("int").alias("rank"), "question_id", "y")


def seed_centroids(seeds: DataFrame) -> list[Centroid]:
    """Number the drawn seeds from 0 by ``(x, rank)`` and bring them to the driver.

    The seed frame holds at most ``per_key`` rows per language, so this is bounded.
    """
    rows = seeds.select("x", "rank", "y").orderBy("x", "rank").collect()
    return [Centroid(i, int(r["x"]), int(r["y"])) for i, r in enumerate(rows)]


def centroid_literal(centroids: Sequence[Centroid]) -> str:
    """The centroids as one SQL array literal of ``struct(i, cx, cy)``.

    Written as SQL text so the whole array is one constant: building it from thousands
    of Python column objects would cost a round trip to the JVM for each of them.
    """
    return "cast(array(" + ", ".join(
        f"named_struct('i', {int(c.cluster)}, 'cx', {int(c.x)}L, 'cy', {int(c.y)}L)" for c in centroids
    ) + ") AS array<struct<i:int,cx:bigint,cy:bigint>>)"


def nearest(centroids: Sequence[Centroid], x: str = "x", y: str = "y") -> Column:
    """``struct(distance, cluster)`` of the nearest centroid, ties to the lower index."""
    px, py = f"CAST(`{x}` AS BIGINT)", f"CAST(`{y}` AS BIGINT)"
    return F.expr(
        f"array_min(transform({centroid_literal(centroids)}, c -> struct("
        f"({px} - c.cx) * ({px} - c.cx) + ({py} - c.cy) * ({py} - c.cy) AS distance, c.i AS cluster)))")


def assign(df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared, exact) of each point's nearest centroid."""
    n = nearest(centroids)
    return df.withColumn("_near", n).withColumn("cluster", F.col("_near.cluster")) \
             .withColumn("distance", F.col("_near.distance")).drop("_near")


# Point-to-cluster tables up to this many rows are broadcast to the vectors.
MAX_BROADCAST_POINTS = 1_000_000


def assign_vectors(vectors: DataFrame, points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add ``cluster`` and ``distance`` to every vector by assigning each distinct point
    once and joining the vectors to that table on ``(x, y)``.

    The point table is bounded by languages x distinct scores and is broadcast after a
    size check, so the per-centroid distance expression runs once per distinct point
    rather than once per vector.
    """
    mapping = assign(points.select("x", "y"), centroids)
    if mapping.limit(MAX_BROADCAST_POINTS + 1).count() <= MAX_BROADCAST_POINTS:
        mapping = F.broadcast(mapping)
    return vectors.join(mapping, ["x", "y"])


def weighted_points(vectors: DataFrame) -> DataFrame:
    """Collapse vectors to distinct points with a multiplicity ``w``.

    Equal points always share a cluster, so sums weighted by ``w`` give the same
    centroids as the raw vectors.  The number of distinct points is bounded by the
    languages times the distinct scores, whatever the input size.
    """
    return vectors.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


def update_round(points: DataFrame, centroids: Sequence[Centroid]) -> tuple[list[Centroid], list[dict]]:
    """One k-means round over weighted points; returns new centroids and per-cluster sums."""
    sums = (assign(points, centroids)
            .groupBy("cluster")
            .agg(F.sum(F.col("x") * F.col("w")).alias("sx"), F.sum(F.col("y") * F.col("w")).alias("sy"),
                 F.sum("w").alias("n"))
            .collect())
    by = {int(r["cluster"]): r for r in sums}
    new = []
    for c in centroids:
        r = by.get(c.cluster)
        if r is None or not r["n"]:
            new.append(c)
        else:
            new.append(Centroid(c.cluster, _trunc_div(int(r["sx"]), int(r["n"])), _trunc_div(int(r["sy"]), int(r["n"]))))
    stats = [{"cluster": c.cluster, "points": int(by[c.cluster]["n"]) if c.cluster in by else 0} for c in centroids]
    return new, stats


def moved(old: Sequence[Centroid], new: Sequence[Centroid]) -> list[int]:
    return [(a.x - b.x) ** 2 + (a.y - b.y) ** 2 for a, b in zip(old, new)]


def kmeans_fit(points: DataFrame, seeds: Sequence[Centroid], max_rounds: int = MAX_ROUNDS,
               convergence: float = CONVERGENCE) -> tuple[list[Centroid], int]:
    """Run rounds until the summed squared centroid moves fall below ``convergence`` or
    ``max_rounds`` rounds have run.  ``points`` should be cached or checkpointed weighted
    points; every round starts from them, so the plan does not grow."""
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    cur = list(seeds)
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        nxt, _ = update_round(points, cur)
        shift = sum(moved(cur, nxt))
        cur = nxt
        if shift < convergence:
            break
    return cur, rounds


def dominant_languages(points: DataFrame, centroids: Sequence[Centroid],
                       languages: Sequence[str] = LANGUAGES, spread: int = LANGUAGE_SPREAD) -> DataFrame:
    """Per non-empty cluster: dominant language, its percent and size.

    ``points`` are weighted points ``(x, y, w)``.  The dominant language is the most
    frequent x (ties to the lower x).
    """
    per_x = assign(points, centroids).groupBy("cluster", "x").agg(F.sum("w").alias("cnt"))
    dom = per_x.groupBy("cluster").agg(
        F.max(F.struct(F.col("cnt"), (-F.col("x")).alias("nx"))).alias("top"),
        F.sum("cnt").alias("size"))
    names = F.array(*[F.lit(v) for v in languages])
    return dom.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.get(names, (-F.col("top.nx") / spread).cast("int")).alias("language"),
        (F.col("top.cnt") * 100.0 / F.col("size")).alias("percent"), F.col("size").cast("long").alias("size"))


def cluster_medians(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Exact median y of every non-empty cluster of weighted points ``(x, y, w)``."""
    med = exact_median(assign(points, centroids), ["cluster"], "y", "median_score", weight="w")
    return med.select(F.col("cluster").cast("int").alias("cluster"), F.col("median_score").cast("long").alias("median_score"))


def cluster_report(points: DataFrame, centroids: Sequence[Centroid],
                   languages: Sequence[str] = LANGUAGES, spread: int = LANGUAGE_SPREAD) -> DataFrame:
    """Per non-empty cluster: dominant language, its percent, size and exact median y."""
    return dominant_languages(points, centroids, languages, spread).join(cluster_medians(points, centroids), "cluster")


def kmeans_1d_per_key(points: DataFrame, seeds: dict, max_rounds: int = MAX_ROUNDS,
                      convergence: float = CONVERGENCE) -> tuple[dict, dict]:
    """Cluster each key's values on their own.

    ``points`` are ``(key, y, w)``; ``seeds`` maps a key to its list of starting
    centroids.  All keys advance together, one Spark job per round; a key stops after
    its first round whose summed squared moves fall below ``convergence``.
    Returns (centroids per key, rounds per key).
    """
    cur = {k: list(v) for k, v in seeds.items()}
    rounds = {k: 0 for k in seeds}
    active = set(seeds)
    for _ in range(max_rounds):
        if not active:
            break
        sums = (assign_1d(points.where(F.col("key").isin(list(active))), cur)
                .groupBy("key", "cluster").agg(F.sum(F.col("y") * F.col("w")).alias("sy"), F.sum("w").alias("n"))
                .collect())
        by = {(r["key"], int(r["cluster"])): r for r in sums}
        for k in list(active):
            new = []
            for i, c in enumerate(cur[k]):
                r = by.get((k, i))
                new.append(c if r is None else _trunc_div(int(r["sy"]), int(r["n"])))
            shift = sum((a - b) ** 2 for a, b in zip(cur[k], new))
            cur[k] = new
            rounds[k] += 1
            if shift < convergence:
                active.discard(k)
    return cur, rounds


def assign_1d(points: DataFrame, centroids: dict) -> DataFrame:
    """Add the nearest centroid index of each ``(key, y)`` among its key's centroids."""
    table = "cast(map(" + ", ".join(
        f"{int(k)}L, array({', '.join(f'{int(c)}L' for c in cs)})" for k, cs in centroids.items()
    ) + ") AS map<bigint,array<bigint>>)"
    near = F.expr(
        f"array_min(transform(element_at({table}, CAST(key AS BIGINT)), "
        f"(c, i) -> struct((CAST(y AS BIGINT) - c) * (CAST(y AS BIGINT) - c) AS d, i AS i))).i")
    return points.withColumn("cluster", near)


# java.util.Random's generator: seed' = (seed * 0x5DEECE66D + 0xB) mod 2^48, and
# nextInt() returns bits 47..16 of the new seed as a signed 32-bit integer.


def _make_java_next_ints():
    # Built inside a function so that the UDF below ships it to the Python workers by
    # value; the workers need not have this package installed.
    def java_next_ints(seed: int, k):
        """The ``k``-th value (1-based, one per array element) of ``nextInt()`` of
        ``java.util.Random(seed)``, found by jumping ahead ``k`` steps with modular affine
        powers, so any position is computed in 48 vectorised steps."""
        import numpy as np
        bits = 48
        mask = np.uint64((1 << bits) - 1)
        k = np.asarray(k, dtype=np.uint64)
        ra, rc = np.ones_like(k), np.zeros_like(k)
        ba = np.full_like(k, 0x5DEECE66D)
        bc = np.full_like(k, 0xB)
        with np.errstate(over="ignore"):
            for bit in range(bits):
                take = ((k >> np.uint64(bit)) & np.uint64(1)).astype(bool)
                ra, rc = np.where(take, (ba * ra) & mask, ra), np.where(take, (ba * rc + bc) & mask, rc)
                bc = (ba * bc + bc) & mask
                ba = (ba * ba) & mask
            s0 = np.uint64((seed ^ 0x5DEECE66D) & ((1 << bits) - 1))
            state = (ra * s0 + rc) & mask
        return (state >> np.uint64(16)).astype(np.uint32).view(np.int32)
    return java_next_ints


java_next_ints = _make_java_next_ints()


# Offset tables (partitions x keys rows) larger than this are shuffle-joined.
MAX_BROADCAST_OFFSETS = 1_000_000


def positions_within_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``pos``, the 0-based place of each row within its ``key`` when ordered by
    ``order`` (unique within a key), without gathering a key in one task.

    Rows are range-partitioned on ``(key, order)``, so a large key spreads over many
    partitions; each partition counts its rows per key, and a key's offset in a
    partition is the count in the partitions before it.  The offsets table has at most
    partitions x keys rows.
    """
    from quarry.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(key, order).sortWithinPartitions(key, order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    per = placed.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_pid", key, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if offsets.limit(MAX_BROADCAST_OFFSETS + 1).count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return (placed.join(offsets, ["_pid", key])
            .withColumn("pos", F.col("_before") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_before"))


def reservoir_seed_draw(vectors: DataFrame, per_key: int = SEEDS_PER_LANGUAGE, seed: int = SEED,
                        key: str = "x") -> DataFrame:
    """Replay the original per-language reservoir draw over each language's vectors in
    ascending question id order.

    The first ``per_key`` vectors fill slots 0, 1, ...; the vector at 0-based place
    p >= per_key then draws i = |nextInt| mod p from a generator seeded with ``seed``
    afresh for every language, and replaces slot i when i < per_key.  Place p uses the
    (p - per_key + 1)-th draw, so each vector's draw is computed on its own and a slot's
    final vector is the one with the largest place that drew it.  Returns
    ``(x, rank, question_id, y)`` with ``rank`` the slot.  A language with fewer than
    ``per_key`` vectors fails, as does a draw of |nextInt| that stays negative (which
    the original also cannot handle).
    """
    import numpy as np
    import pandas as pd

    jump = _make_java_next_ints()

    def draw_slot(pos):
        p = pos.to_numpy(dtype=np.int64)
        out = p.copy()
        late = p >= per_key
        if late.any():
            v = jump(seed, (p[late] - per_key + 1).astype(np.uint64)).astype(np.int64)
            a = np.where(v == np.iinfo(np.int32).min, v, np.abs(v))
            out[late] = np.fmod(a, p[late])
        return pd.Series(out)

    draw_slot.__annotations__ = {"pos": pd.Series, "return": pd.Series}
    slot = F.pandas_udf(draw_slot, "long")

    placed = positions_within_key(vectors.select(key, "question_id", "y"), key, "question_id")
    drawn = placed.withColumn("_slot", slot("pos"))
    drawn = drawn.withColumn("_slot", F.when(F.col("_slot") < 0, F.raise_error(
        F.lit("the reservoir draw produced a negative slot"))).otherwise(F.col("_slot")))
    kept = drawn.where(F.col("_slot") < per_key)
    picked = kept.groupBy(key, F.col("_slot").alias("rank")).agg(
        F.max_by(F.struct("question_id", "y"), "pos").alias("_v"), F.max("pos").alias("_p"))
    sizes = placed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    checked = picked.join(sizes, key).withColumn("rank", F.when(F.col("_n") < per_key, F.raise_error(
        F.concat(F.lit(f"fewer than {per_key} vectors for {key} = "), F.col(key).cast("string"))
    )).otherwise(F.col("rank")))
    return checked.select(key, F.col("rank").cast("int").alias("rank"), "_v.question_id", "_v.y")
