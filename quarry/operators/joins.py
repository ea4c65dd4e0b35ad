"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many hot keys are broadcast; the list is cut to the keys with the most
# rows, so the broadcast is bounded whatever the data.  Hot keys beyond it (each with
# fewer rows than every listed one) take the shuffle join.
MAX_HOT_KEYS = 10_000


def hot_keys(counts: DataFrame, key: str, count: str, threshold: int, max_hot: int = MAX_HOT_KEYS) -> list:
    """The at most ``max_hot`` keys of ``counts`` with the most rows above ``threshold``.

    ``counts`` should be cheap to evaluate (an aggregate over checkpointed data): the
    list is brought to the driver, bounded by ``max_hot``.
    """
    rows = counts.where(F.col(count) > threshold).orderBy(F.desc(count), F.asc(key)).limit(max_hot).collect()
    return [r[key] for r in rows]


def join_unique_with_hot_keys(many: DataFrame, one: DataFrame, key: str, hot: list) -> DataFrame:
    """``many.join(one, key)`` where ``key`` is unique in ``one`` and ``hot`` lists keys
    holding very many rows of ``many`` (at most ``MAX_HOT_KEYS``, see :func:`hot_keys`).

    Rows with a hot key meet a broadcast of the few matching rows of ``one``; all other
    rows take an ordinary shuffle join.  With no hot key this is the plain join.
    """
    if not hot:
        return many.join(one, key)
    spark = many.sparkSession
    hk = F.broadcast(spark.createDataFrame([(k,) for k in hot], many.select(key).schema))
    one_hot = F.broadcast(one.join(hk, key, "left_semi"))
    hot_part = many.join(hk, key, "left_semi").join(one_hot, key)
    cold_part = many.join(hk, key, "left_anti").join(one, key)
    return hot_part.unionByName(cold_part)
