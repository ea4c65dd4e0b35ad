"""SimHash groups against a plain all-pairs version."""

import random

import pytest
import xxhash

from quarry.llm.simhash import drop_near_duplicates, near_duplicates


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=3):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for g, (d, _) in zip(group, rows):
        if d is not None:
            first[g] = min(d, first.get(g, d))
    return sorted(((d, p, first.get(g)) for (d, _), p, g in zip(rows, prints, group)), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    out = []
    for i in range(0, 120, 4):
        base = rng.choices(words, k=400)
        out.append((i, " ".join(base)))
        for j in range(1, 4):
            base = list(base)
            base[rng.randrange(400)] = "Changed"
            out.append((i + j, "\t ".join(base)))
    out += [(500, None), (501, ""), (502, " \n "), (503, "Two words"), (504, "two WORDS"), (505, "É é à"),
            (506, "a " * 60_000), (3, out[3][1]), (None, out[8][1]), (None, "no id here at all")]
    rng.shuffle(out)
    return out


def test_groups_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "2 as fingerprint")
    got = near_duplicates(df).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == plain_groups(rows)


def test_one_document_of_each_group_stays(spark, rows):
    df = spark.createDataFrame([(d, t, d) for d, t in rows], "doc_id long, text string, component_id long")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = plain_groups([r for r in rows if r[0] is not None])
    assert sorted(d for d in ids if d is not None) == sorted({g for _, _, g in groups})
    assert ids.count(None) == 2


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).collect() == [] and drop_near_duplicates(df).collect() == []
