"""URL rules looked up in Bloom filter cascades, with Spark expressions alone.

A Bloom filter never misses a listed key but also lets others through.  All keys that the
corpus can ask for are known, so those false positives are known too: a second filter
holds them, a third holds the listed keys that the second lets through, and so on until
none is left.  Asked for a key of the corpus, the cascade is exact, and needs no join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BITS_PER_KEY = 12
HASHES = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, is what follows the first ``://`` up to ``/``, ``?``, ``#``
    or the end, and the path what follows up to ``?``, ``#`` or the end.  Both are empty for
    a null URL or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_keys(host: Column, path: Column, labels: int, path_lengths: list[int]) -> Column:
    """Every rule, as ``host + path``, that could fit a URL, the longest first: the host and
    the domains above it, of up to ``labels`` parts, with the path's beginnings of the given
    lengths.  Of equally long rules the one with the longer host comes first."""
    parts = F.least(F.size(F.split(host, r"\.")), F.lit(labels))
    hosts = F.transform(F.sequence(F.lit(1), parts), lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    starts = F.filter(F.array(*[F.substring(path, 1, n) for n in path_lengths]), lambda p: F.length(p) > 0)
    starts = F.concat(starts, F.array(F.lit(""))) if 0 in path_lengths else starts
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (F.length(h) + F.length(p)).alias("size"), F.length(h).alias("host_size"), F.concat(h, p).alias("key")))))
    return F.transform(F.array_distinct(F.sort_array(keys, asc=False)), lambda k: k["key"])


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _bloom_filter(keys: DataFrame, level: int) -> Callable[[Column], Column] | None:
    """A test for the strings in ``keys.key``, or None if there are none.  The filter is a
    list of 64-bit words, ``BITS_PER_KEY`` bits for each key, held in the test itself."""
    count = keys.count()
    if not count:
        return None
    bits = 64 * -(-count * BITS_PER_KEY // 64)
    places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
    set_words = places.groupBy(F.expr("at div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("value")).collect()
    words = {r.word: r.value for r in set_words}
    stored = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")

    def test(key: Column) -> Column:
        found = F.lit(True)
        for at in _positions(key, level, bits):
            word = F.get(stored, F.floor(at / 64).cast("int"))
            found = found & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return found

    return test


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """An exact test for whether a key of ``universe`` is in ``listed``; both have a column
    ``key``, and repeated or null keys don't matter.

    ``universe`` must hold every key that the test will be asked for.  Each level's filter
    is sent to the tasks; the first grows with the list, the others shrink quickly."""
    ensure_checkpoint_dir(universe.sparkSession)
    marked = (listed.select("key", F.lit(1).alias("listed")).unionByName(universe.select("key", F.lit(0).alias("listed")))
              .where(F.col("key").isNotNull()).groupBy("key").agg(F.max("listed").alias("listed")).checkpoint())
    inside, outside = marked.where("listed = 1").select("key"), marked.where("listed = 0").select("key")
    tests = []
    while test := _bloom_filter(inside, len(tests)):
        tests.append(test)
        inside, outside = outside.where(test(F.col("key"))), inside

    def member(key: Column) -> Column:
        verdict = F.lit(len(tests) % 2 == 1)
        for level in reversed(range(len(tests))):
            verdict = F.when(tests[level](key), verdict).otherwise(F.lit(level % 2 == 1))
        return verdict

    return member


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``rules (host, path, verdict)`` allow or block.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's, and the longest that fits decides;
    one that is listed both ways blocks.  Without a fitting rule, ``rule`` is null and the
    verdict ``default``.  Rules with a null are skipped.  Null URLs have an empty host and
    path.  Repeated pages each get their row, other columns are ignored."""
    rules = rules.dropna(subset=["host", "path", "verdict"])
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).collect()[0]
    parsed = pages.select("page_id", "url").select("page_id", *[c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"))])
    if not shape.lengths:
        return parsed.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), shape.labels, shape.lengths)
    universe = parsed.select(F.explode(keys).alias("key")).distinct()
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    blocked = cascade(listed.where("verdict = 'block'"), universe)
    allowed = cascade(listed.where("verdict = 'allow'"), universe)
    rule = F.get(F.filter(keys, lambda k: blocked(k) | allowed(k)), F.lit(0))
    return parsed.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull(), default).when(blocked(F.col("rule")), "block").otherwise("allow").alias("verdict"))
