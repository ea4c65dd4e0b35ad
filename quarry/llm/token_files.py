"""Token-id files for training: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank in the corpus, so that the most frequent ones take a single
byte.  Each document's ranks are written as two streams: control bytes, which hold the
lengths of four ranks each, and data bytes.  A reader looks the lengths of four ranks up
at once and needs no branch for each id.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.bpe import byte_letters
from quarry.llm.texts import keep_latest, strings, utf8

# Bytes of each of the four ranks that a control byte stands for (2 bits each, less one).
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
IDS_PER_FILE = 20_000_000      # what one task sorts and writes: 40 or 80 MB


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and data bytes of some ranks below 2^32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`pack` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


# Characters that Python and the tokenizers library lower-case or take for spaces in
# different ways.  Texts with any of them take the library's way.
UNLIKE = re.compile("[\x1C-\x1F\u0130\u03A3]")


class WordEncoder:
    """Whole texts by a BPE tokenizer that drops white space and marks the ends of words.

    A word's end is written as a space, which no word holds.  Merging a word's last letter with
    that space comes before all other merges, so plain byte-pair merging gives the same ids."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation(), self.tokenizer.no_padding()
        spec = json.loads(model)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        letters, end = byte_letters(), spec["model"]["end_of_word_suffix"]
        ranks = {bytes(letters[c] for c in p.removesuffix(end)) + b" " * p.endswith(end): i
                 for p, i in spec["model"]["vocab"].items() if p not in self.special}
        self.merging = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if not UNLIKE.search(text) and is_normalized("NFC", text) and not any(s in text for s in self.special):
            words = " ".join([*self.words.findall(text.lower()), ""])
            if words.isprintable():     # else it may hold letters newer than Python's Unicode tables
                return self.merging.encode_ordinary(words)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def id_type(model: str, end_id: int) -> str:
    """The array type code that holds every id of a tokenizer: 2 bytes each, or 4 where there are more."""
    spec = json.loads(model)
    ids = [end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]
    return "H" if max(ids) < 1 << 16 else "I"


def token_ids(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)``: every text of ``docs (doc_id, text)`` in tokens, then ``end_id``, as the
    bytes of an array of :func:`id_type`.

    ``model`` is a tokenizer's JSON; see :class:`WordEncoder` for its kind.  A null or empty
    text is ``end_id`` alone."""
    sent, kind = docs.sparkSession.sparkContext.broadcast(model), id_type(model, end_id)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = keep_latest(WordEncoder, sent.value)
        return pa.array((array(kind, own.encode(t) + [end_id]).tobytes() for t in strings(texts)), pa.binary())

    return docs.select("doc_id", encode("text").alias("ids"))


def id_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """``(id, n)``: how often each id stands in ``tokens (ids)``, arrays of type ``kind``.  Every
    task adds its own up first."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in utf8(batch.column(0)):
                own = np.bincount(np.frombuffer(ids, kind), minlength=len(total))
                own[:len(total)] += total
                total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, folder: str, model_path: str, end_id: int,
                      ids_per_file: int = IDS_PER_FILE) -> None:
    """Writes the tokens of ``docs (doc_id, text)`` below the new folder ``folder``.

    - ``ranks``: which id has which rank, the most frequent first (ties: smaller id).
    - ``tokens``: one row per document with ``doc_id``, ``n_tokens``, ``control`` and
      ``data``, in ascending ``doc_id`` order within and across the numbered files.
      Documents with a null id come first; repeated ones stand next to each other.

    The texts are tokenized once, into ``ids``, from which the frequencies are counted
    over the whole corpus.  The ranks are as many as the vocabulary has ids, so they fit
    into every task.  No documents give files without rows."""
    spark = docs.sparkSession
    with open(model_path, encoding="utf-8") as f:
        model = f.read()
    kind = id_type(model, end_id)
    token_ids(docs, model, end_id).write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    counts = sorted(id_counts(ids, kind).collect(), key=lambda r: (-r.n, r.id))
    order = [r.id for r in counts]
    spark.createDataFrame([*enumerate(order)], "rank int, id int").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(order, default=0) + 1, np.uint32)
    rank_of[order] = np.arange(len(order))
    ranks = spark.sparkContext.broadcast(rank_of)

    @F.arrow_udf("control:binary, data:binary")
    def packed(ids: pa.Array) -> pa.Array:
        rows = [pack(ranks.value[np.frombuffer(i, kind)]) for i in utf8(ids)]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)], ["control", "data"])

    files = max(1, -(-sum(r.n for r in counts) // ids_per_file))
    # Sorted first: finding the ranges of doc_id reads all that comes before.
    (ids.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
     .select("doc_id", (F.octet_length("ids") / array(kind).itemsize).cast("long").alias("n_tokens"), packed("ids").alias("packed"))
     .select("doc_id", "n_tokens", "packed.*")
     .write.parquet(f"{folder}/tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, row, doc_id, n_tokens, ids)`` from what :func:`write_token_files` wrote:
    every document's ids and its place, by file and row, in the order of the files."""
    table = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    ids = spark.sparkContext.broadcast(np.array([r.id for r in table], np.int32))

    @F.arrow_udf("array<int>")
    def unpacked(n: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        rows = [ids.value[unpack(c, d, k)] for k, c, d in zip(n.to_pylist(), control.to_pylist(), data.to_pylist())]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                        pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))

    return spark.read.parquet(f"{folder}/tokens").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"),
        "doc_id", "n_tokens", unpacked("n_tokens", "control", "data").alias("ids"))


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows (file, row, n_tokens, ...)`` with ``start``, the number of ids before each row.

    Rows are summed up within their file, and only one total for each file meets in one
    place.  All columns are shuffled, so leave ``ids`` out where they aren't needed."""
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    place = F.regexp_extract("file", r"part-(\d+)", 1).cast("int")
    before = totals.select("file", (F.sum("total").over(Window.orderBy(place, "file")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return (rows.withColumn("start", within).join(F.broadcast(before), "file")
            .withColumn("start", F.col("start") + F.col("before")).drop("before"))


def checksum(ids: str) -> F.Column:
    """The CRC-32 of a column of ids, written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(i.values.to_numpy().astype("<u4").tobytes()) for i in ids], pa.int64())

    return crc32(ids)
