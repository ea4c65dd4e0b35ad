"""Token files: exact round trips against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.token_files import WordEncoder, checksum, pack, read_token_files, unpack, with_starts, write_token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ranks_of_every_length_come_back():
    ranks = np.array([0, 1, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = pack(ranks[:n])
        assert len(control) == -(-n // 4) and unpack(control, data, n).tolist() == ranks[:n].tolist()
    assert len(pack(ranks[:3])[1]) == 3


def test_characters_of_all_scripts():
    with open(MODEL, encoding="utf-8") as f:
        own = WordEncoder(f.read())
    for c in [*range(0x3000), *range(0x3000, 0xD800, 97), *range(0xE000, 0x110000, 997)]:
        text = f"a{chr(c)}b {chr(c)}{chr(c)} 'S;{chr(c)}"
        assert own.encode(text) == own.tokenizer.encode(text, add_special_tokens=False).ids, hex(c)


@pytest.mark.parametrize("ids_per_file", [10**9, 20_000])
def test_documents_come_back_in_order(spark, scratch, ids_per_file):
    texts = [None, "", "Hello, World!!", "it's <|endoftext|> x<|startoftext|>", " é\u0301 \n\n ÀB 12 ", "word; 'tis <b>a</b>",
             "cafe\u0301 \u0130, don't! a0b, _x_", "a " * 50_000, "\x1cx\ty", "Hello, World!!"]
    rows = [(97 * i % 31, t, i) for i, t in enumerate(texts * 3)] + [(None, "no id", 0), (5, "twice", 0), (5, "twice", 0)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), f"{scratch}/t", MODEL, 1, ids_per_file)
    files = read_token_files(spark, f"{scratch}/t")
    got = with_starts(files).withColumn("crc", checksum("ids")).orderBy("start").collect()
    library = Tokenizer.from_file(MODEL)
    expected = sorted(((d is not None, d or 0, library.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _ in rows))
    assert [r.doc_id for r in got] == [d if known else None for known, d, _ in expected]
    assert sorted((r.doc_id or -1, r.ids) for r in got) == sorted((d if known and d else -1, i) for known, d, i in expected)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", MODEL, 1)
    assert with_starts(read_token_files(spark, f"{scratch}/t")).collect() == []
