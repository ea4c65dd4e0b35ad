"""The merge-on-read current-state table: any batch split, repeats and compaction give
the same rows as one pass over all input."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.merge import compact, merge_into, read_current
from quarry.operators.posts import latest_posts
from quarry.sources.posts import read_posts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_merge_any_split_equals_load(spark, sf0001, scratch, compact_every):
    posts = read_posts(spark, os.path.join(sf0001, "posts.parquet"))
    expected = _rows(latest_posts(posts))
    table = os.path.join(scratch, "t")
    batches = [posts.where(F.pmod(F.col("id"), 3) == i) for i in range(3)]
    for b in batches + [batches[1]]:  # the last one is merged twice
        merge_into(spark, table, b, ["id"], "exported_at", compact_every=compact_every)
    assert _rows(read_current(spark, table, ["id"], "exported_at").select(*posts.columns)) == expected
    compact(spark, table, ["id"], "exported_at")
    assert _rows(read_current(spark, table, ["id"], "exported_at").select(*posts.columns)) == expected


def test_equal_or_earlier_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    schema = "id long, v string, at int"
    merge_into(spark, table, spark.createDataFrame([(1, "a", 5), (2, "b", 5)], schema), ["id"], "at")
    # Made-up conflicting rows: same or earlier order value, different content.
    merge_into(spark, table, spark.createDataFrame([(1, "x", 5), (2, "y", 4), (3, "c", 1)], schema), ["id"], "at")
    merge_into(spark, table, spark.createDataFrame([(2, "z", 6)], schema), ["id"], "at")
    got = _rows(read_current(spark, table, ["id"], "at"))
    assert got == [(1, "a", 5), (2, "z", 6), (3, "c", 1)]
