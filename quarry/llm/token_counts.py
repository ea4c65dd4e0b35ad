"""Token counts remembered by content: every distinct text is tokenized once, ever."""

from __future__ import annotations

import hashlib
import json
import re
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import WORD_PATTERN, TokenAutomaton, byte_letters
from quarry.llm.texts import keep_latest, strings

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"

# Up to so many new contents (32 bytes each) are sent to all tasks, to find their texts.
BROADCAST_CONTENTS = 1_000_000


# tiktoken's search for words fails on a million white-space characters in a row, so texts of
# half that length with a long gap are left to the tokenizers library.
LONG_TEXT, LONG_GAP = 500_000, re.compile(r"\s{1000}")

BYTES = [bytes([b]) for b in range(256)]


def _merges(spec: dict) -> list[tuple[bytes, bytes]]:
    """The merges of a byte-level BPE model, in order."""
    letters = byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs]


def merges_by_rank(model: str) -> bool:
    """Whether a tokenizer's JSON describes plain byte-level BPE, where always joining the
    neighbours that make the earliest token gives the right tokens.

    Each token must then have one merge, and encoding must reach it.  Training ensures that;
    merges that were edited may not."""
    spec = json.loads(model)
    own, words = spec["model"], spec["pre_tokenizer"] or {}
    options = [v for k, v in own.items() if k not in ("type", "vocab", "merges")]
    if (own.get("type") != "BPE" or any(options) or spec["normalizer"] or words.get("type") != "ByteLevel"
            or words["add_prefix_space"] or not words.get("use_regex", True) or not byte_letters().keys() <= own["vocab"].keys()):
        return False
    merges = _merges(spec)
    made = {a + b for a, b in merges}
    pieces = {p: i for i, p in enumerate({*BYTES, *made}.union(*merges))}
    return len(made) == len(merges) == len(TokenAutomaton(pieces, merges).tokens) - len(BYTES)


class _Counter:
    """Counts the tokens of whole texts, without begin, end, truncation or padding.

    Where a model merges by rank, tiktoken finds the same tokens in a fraction of the time.
    The tokenizers library takes all other models, and texts with special tokens."""

    def __init__(self, model: str, by_rank: bool):
        self.model, self.merging = model, None
        if by_rank:
            spec = json.loads(model)
            self.special = [t["content"] for t in spec["added_tokens"]]
            ranks = {token: i for i, token in enumerate([*BYTES, *(a + b for a, b in _merges(spec))])}
            self.merging = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.model)
        tokenizer.no_truncation(), tokenizer.no_padding()
        return tokenizer

    def count(self, text: str) -> int:
        if self.merging and not any(s in text for s in self.special) and (len(text) < LONG_TEXT or not LONG_GAP.search(text)):
            return len(self.merging.encode_ordinary(text))
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])


def _known(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame | None:
    """The stored counts of a tokenizer, ``(content, n_tokens)`` with each content once, or
    None without a cache."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_dir: str, model_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs (doc_id, text)``.

    ``model_path`` names a tokenizer's JSON file, read by the driver.  ``cache_dir`` is a folder
    on shared storage, made on first use and kept for later runs.  It holds a count for each
    content (its SHA-256; a null text is the empty one) and tokenizer (that of its file), so
    another tokenizer or a new version of it doesn't meet old counts.

    Texts that the cache lacks are encoded once each, however many rows repeat them, and
    their counts are appended.  Runs at the same time may append the same counts; that
    changes no result.  Repeated rows and ids are kept; other columns are left out."""
    spark = docs.sparkSession
    with open(model_path, encoding="utf-8") as f:
        text = f.read()
    model, tokenizer = spark.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()
    by_rank = merges_by_rank(text)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        own = keep_latest(_Counter, model.value, by_rank)
        return pa.array(map(own.count, strings(texts)), pa.int64())

    filled = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", filled.alias("text"), F.unhex(F.sha2(filled, 256)).alias("content"))
    known, new = _known(spark, cache_dir, tokenizer), keyed
    if known is not None:
        missing = keyed.select("content").distinct().join(known, "content", "left_anti")
        few = missing.limit(BROADCAST_CONTENTS + 1).count() <= BROADCAST_CONTENTS
        # Few new texts are picked out where they are; many meet the missing ones below.
        new = keyed.join(F.broadcast(missing), "content", "left_semi") if few else keyed
    # Copies are dropped within each task first, so a text that fills the table moves as a few rows.
    once = new.groupBy("content").agg(F.first("text").alias("text"))
    if known is not None and not few:
        once = once.join(missing, "content", "left_semi")
    once.select("content", F.lit(tokenizer).alias("tokenizer"), n_tokens("text").alias("n_tokens")).write.mode(
        "append").parquet(cache_dir)

    sizes = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(_known(spark, cache_dir, tokenizer), "content").select("doc_id", "n_bytes", "n_tokens")
