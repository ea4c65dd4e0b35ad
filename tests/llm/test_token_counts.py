"""Cached token counts against the tokenizer itself; all texts are made up for the tests."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import token_counts

TEXTS = ["Some words here.", "Some words here.", None, "", " ", "<|endoftext|> inside", "naïve café 日本語 😀", "long " * 20_000, "a\x00b"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_tokens", F.lit("own")).repartition(3)


def expected(texts, model):
    tokenizer = Tokenizer.from_file(model)
    return [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]


@pytest.mark.parametrize("broadcast", [1_000_000, 1])
def test_only_new_contents_are_encoded(spark, scratch, model, monkeypatch, broadcast):
    monkeypatch.setattr(token_counts, "BROADCAST_CONTENTS", broadcast)
    cache = f"{scratch}/cache"
    stored = lambda: spark.read.parquet(cache).count()
    count = lambda texts: sorted(map(tuple, token_counts.count_tokens(table(spark, texts), cache, model).collect()))
    assert count(TEXTS) == expected(TEXTS, model)
    assert stored() == len({t or "" for t in TEXTS})
    more = TEXTS + ["new one", "new two", "new two", "new three"]
    assert count(more) == expected(more, model)
    assert count(more) == expected(more, model)
    assert stored() == len({t or "" for t in more})


def test_counts_belong_to_a_tokenizer(spark, scratch, model):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for path in (model, other, model):
        got = token_counts.count_tokens(table(spark, TEXTS), f"{scratch}/cache", path)
        assert sorted(map(tuple, got.collect())) == expected(TEXTS, path)


def test_counts_stored_twice_are_used_once(spark, scratch, model):
    token_counts.count_tokens(table(spark, TEXTS), f"{scratch}/cache", model)
    spark.read.parquet(f"{scratch}/cache").write.parquet(f"{scratch}/copy")
    spark.read.parquet(f"{scratch}/copy").write.mode("append").parquet(f"{scratch}/cache")
    assert sorted(map(tuple, token_counts.count_tokens(table(spark, TEXTS), f"{scratch}/cache", model).collect())) == expected(TEXTS, model)


def test_no_documents(spark, scratch, model):
    assert token_counts.count_tokens(table(spark, TEXTS).where("false"), f"{scratch}/cache", model).collect() == []


def library_count(model, text):
    return len(Tokenizer.from_str(model).encode(text, add_special_tokens=False))


def test_byte_level_texts_are_merged_by_rank(model):
    rng = random.Random(4)
    letters = [chr(i) for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    texts = [t or "" for t in TEXTS if "<|" not in (t or "")] + ["it's  \n\n x \n", "-" * 5000, "a" * 5000]
    texts += ["".join(rng.choices(letters, k=20)) for _ in range(300)]
    texts += ["".join(rng.choices("aeiourtnsl '\n\t0", k=40)) for _ in range(300)]
    own = token_counts._Counter(open(model, encoding="utf-8").read(), True)
    counts = [*map(own.count, texts)]
    assert "tokenizer" not in vars(own)      # the slower library was not needed
    assert counts == [len(e) for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("text", [" " * 1_100_000 + "x", "x" + "\n" * 600_000 + "x", "a <|endoftext|><|endoftext|> b", "<|endoftext|>"])
def test_long_gaps_and_special_tokens(model, text):
    spec = open(model, encoding="utf-8").read()
    assert token_counts._Counter(spec, True).count(text) == library_count(spec, text)


def test_which_models_merge_by_rank(model):
    """A merge that encoding never reaches, or two for one token, need the library."""
    spec = json.load(open(model, encoding="utf-8"))
    assert token_counts.merges_by_rank(json.dumps(spec))
    assert not token_counts.merges_by_rank(open(os.path.join(os.path.dirname(model), "word_bpe_49k.json"), encoding="utf-8").read())
    assert not token_counts.merges_by_rank(json.dumps(spec | {"pre_tokenizer": spec["pre_tokenizer"] | {"add_prefix_space": True}}))
    letters = [*token_counts.byte_letters()]
    for merges in (["b c", "a b", "ab c"], ["a b", "b c", "ab c", "a bc"]):
        vocab = {t: i for i, t in enumerate([*letters, *dict.fromkeys(m.replace(" ", "") for m in merges)])}
        edited = json.dumps(spec | {"added_tokens": [], "model": spec["model"] | {"vocab": vocab, "merges": merges}})
        assert not token_counts.merges_by_rank(edited)
        assert token_counts._Counter(edited, False).count("abc abcabc") == library_count(edited, "abc abcabc")
