"""Document figures against plain counting, and the cascade against all rules at once."""

import random
import re
from collections import Counter

from quarry.llm.quality_rules import RULES, Document, document_quality, keep_good_documents, order_rules

SPACE = "\x20\x09-\x0D"


def plain(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    runs, hit = Counter(zip(words, words[1:], words[2:])), set()
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        hit |= {i, i + 1, i + 2} if runs[run] > 1 else set()
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{'o' * (i % 6)}rd{i}" for i in range(400)]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))
    return [None, "", " \n\t", "one", "a b c a b c", "é " * 60, prose(30), prose(30), prose(5).upper() + "!! " * 40, prose(8).replace(" ", "$$$ "),
            prose(9).replace(" ", " | "), (prose(1) + "\n") * 40, "x" * 100_000, prose(2000), prose(6) + "\u2003\x85 \x1c y", "for " * 300]


def test_figures_and_verdicts(spark):
    texts = made_up_texts()
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(0, texts[6], None), (None, texts[6], False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    got = document_quality(df).collect()
    for (doc, text, _), r in zip(rows, got, strict=True):
        d = Document((text or "").encode())
        assert tuple(r)[:7] == (doc, *plain(text)), text
        assert r.kept == (not r.base_failed and not any(rule.rejects(d) for rule in RULES))
    kept = keep_good_documents(df)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in got) > 3
    assert [got[i].kept for i in (6, 7, 8, 9, 10, 13)] == [True, True, False, False, False, True]


def test_rules_that_reject_come_first(spark):
    symbols = spark.createDataFrame([(i, "a$$$ b### c%%% " * 30 + str(i)) for i in range(30)], "doc_id long, text string")
    assert sorted(order_rules(symbols)) == list(range(len(RULES)))
    assert order_rules(symbols)[0] in (0, 5)
    assert document_quality(symbols.limit(0)).collect() == []
