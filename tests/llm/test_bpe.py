"""The tokenization automaton against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = [chr(i) for i in range(0x3000) if not 0xD800 <= i < 0xE000]
    return ([None, "", " ", "  a  b", "it's  \n\n x \n y", "<|endoftext|> a<|endoftext|>", "a " * 30_000, "-" * 5000]
            + ["".join(rng.choices(letters, k=20)) for _ in range(300)]
            + ["".join(rng.choices("aeiourtnsl '\n\t0", k=40)) for _ in range(300)])


def test_same_ids_and_text_as_the_library(spark, texts):
    library = Tokenizer.from_file(MODEL)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, "again", "x"), (None, "no id", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = bpe.decode(bpe.encode(df, MODEL), MODEL).collect()
    assert len(got) == len(rows)
    for (i, t, _), r in zip(rows, got):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert (r.doc_id, r.ids, r.decoded) == (i, ids, library.decode(ids, skip_special_tokens=False))


def test_bytes_that_are_no_text():
    codec = bpe.BytePairCodec(open(MODEL, encoding="utf-8").read())
    half = codec.encode("é")[:1]
    assert codec.decode(codec.automaton.encode(b"\xc3")) == "\ufffd" and codec.decode(half) in ("é", "\ufffd")
    assert codec.decode(np.empty(0, np.int32)) == ""


def test_merges_of_equal_tokens_go_from_left_to_right():
    pieces = {b"a": 0, b"b": 1, b"aa": 2, b"aaaa": 3, b"ab": 4}
    automaton = bpe.TokenAutomaton(pieces, [(b"a", b"a"), (b"aa", b"aa"), (b"a", b"b")])
    assert automaton.encode(b"aaaaaaa") == [3, 2, 0]
    assert automaton.encode(b"aaab") == [2, 4] and automaton.encode(b"aab") == [2, 1]


def test_no_rows(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_round_trip_is_encode_then_decode(spark, texts):
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    apart = bpe.decode(bpe.encode(df, MODEL), MODEL).orderBy("doc_id").collect()
    assert bpe.round_trip(df, MODEL).orderBy("doc_id").collect() == apart


def test_the_walk_starts_anew_when_it_has_many_states(monkeypatch):
    codec = bpe.BytePairCodec(open(MODEL, encoding="utf-8").read())
    words = [w.encode() for w in (" tokenization", " encoding", "ization", " unbelievable", "éè", " tokenization")]
    whole = [codec.automaton.encode(w) for w in words]
    monkeypatch.setattr(bpe, "MOST_STATES", 5)
    assert [codec.automaton.encode(w) for w in words] == whole
    assert len(codec.automaton.states) <= 5 + len(words[-1])
