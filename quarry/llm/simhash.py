"""Near-duplicate documents by SimHash: 64-bit fingerprints compared exactly, in tiles."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import utf8
from quarry.operators.graph import connected_components
from quarry.session import ensure_checkpoint_dir

SEED = 42
SEGMENTS = 4          # a fingerprint's population count is taken of each 16-bit segment
TILE_ROWS = 1024      # fingerprints in a tile, on average at most


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle has one shingle, the whole sequence; one without words gives 0.
    A bit is set when it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[lo:lo + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs (doc_id, text)``; the 64 bits are
    stored in a signed long.  A null text counts as one without words."""

    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in utf8(texts)], np.uint64).view(np.int64))

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def _linking_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs ``(x, y)``, x from ``a`` and y from ``b``, that connect everything which the
    pairs within ``radius`` bits connect, but no more than ``len(a) + len(b)`` of them."""
    group = np.arange(len(b))
    out = []
    for lo in range(0, len(a), 64):
        near = np.bitwise_count(a[lo:lo + 64, None] ^ b[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            hits = np.flatnonzero(near[i])
            groups, first = np.unique(group[hits], return_index=True)
            out += [(a[lo + i], b[hits[f]]) for f in first]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return [(x, y) for x, y in out if x != y]


def near_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges ``(src, dst)`` that connect all distinct values of ``prints.fingerprint`` which
    differ in at most ``radius`` bits.

    Every pair of fingerprints is compared with exclusive-or and bit counts, except where
    population counts rule the pair out: two values within ``radius`` bits cannot have
    segment counts that differ by more than ``radius`` in total.  Fingerprints with equal
    counts form a class, classes are cut into tiles of about ``tile_rows``, and a tile
    meets only the tiles of classes near enough.  The number of classes is bounded (17 to
    the power of 4), so their sizes can be broadcast.  The comparisons still grow with the
    square of the number of distinct fingerprints."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
              for i in range(SEGMENTS)]
    # Counts are digits of 8 bits; a sum that leaves 0..16 in any digit names no class.
    code = sum((c.cast("long") * (256 ** i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    steps = sorted(sum(d * 256 ** i for i, d in enumerate(ds))
                   for ds in product(range(-radius, radius + 1), repeat=SEGMENTS) if sum(map(abs, ds)) <= radius)
    rows = prints.select("fingerprint", code.alias("class"))
    sizes = rows.groupBy("class").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    tiles = (rows.join(F.broadcast(sizes), "class")
             .groupBy("class", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int").alias("tile"))
             .agg(F.collect_list("fingerprint").alias("members"))).checkpoint()
    home = sizes.select(F.col("class").alias("home"), "tiles")
    visits = (tiles.select("class", "tile", F.col("members").alias("visitors"),
                           F.explode(F.array(*[F.col("class") + F.lit(s) for s in steps if s >= 0])).alias("home"))
              .join(F.broadcast(home), "home")
              .select("class", "tile", "visitors", "home",
                      F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("home_tile"))
              .where((F.col("home") != F.col("class")) | (F.col("home_tile") <= F.col("tile")))
              .select("home", "home_tile", "visitors"))
    pairs = visits.join(tiles.select(F.col("class").alias("home"), F.col("tile").alias("home_tile"), "members"),
                        ["home", "home_tile"])

    @F.arrow_udf("array<struct<src:long,dst:long>>")
    def compare(visitors: pa.Array, members: pa.Array) -> pa.Array:
        found = [_linking_pairs(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                 for a, b in zip(visitors, members)]
        flat = np.array([p for f in found for p in f], np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["src", "dst"]))

    return pairs.select(F.explode(compare("visitors", "members")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of near-duplicate documents of ``docs (doc_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` that links of at most ``radius`` differing
    bits lead to, the row's own included.  Texts without words share fingerprint 0 and are
    linked like any others.  Repeated rows and ids are allowed.  A null ``doc_id`` takes
    part in linking but never names a group; a group of nothing else has a null
    ``component_id``.  Other columns of ``docs`` are ignored; no documents give no rows.

    Copies meet in an aggregate before anything is compared, so a text that makes up a
    third of the corpus counts once.  The final join has only shuffled tables on both
    sides, which lets adaptive execution split the rows of such a text."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(near_links(distinct, radius)).join(
        distinct, F.col("vertex") == F.col("fingerprint")).select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    labels = (distinct.join(linked.join(smallest, "component").select("fingerprint", "smallest_id"),
                            "fingerprint", "left")
              .select("fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id"))).checkpoint()
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest
    ``doc_id``, and all columns as they are.

    Of rows that repeat a ``doc_id`` one is kept.  Rows without an id cannot be told apart
    and all stay."""
    groups = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle_words, radius)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, docs["doc_id"] == kept["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))
