"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and reads ``<name>.parquet`` from the folder:
``documents (doc_id, text, lang, ...)``, ``pages (page_id, url, html)``, ``benchmark
(item_id, text)`` and ``labels (doc_id, quality, toxic)``.  Each one works on the whole
table.  Texts, token ids and spans come from the operators; where they would make the
result very large, a query returns digests of them.  Tokenizer files are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, centroids, decontamination, html_text, language_id, phrases, quality_classifier,
                        quality_rules, simhash, token_counts, token_files, toxicity, url_filter)
from quarry.session import new_output_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in byte-level BPE tokens and back: counts and digests of both."""
    texts = bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's figures on words, symbols and repetition, and whether it is kept."""
    return quality_rules.document_quality(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select("doc_id", decontamination.benchmark_overlap(docs, _table(spark, data_dir, "benchmark")).alias("found"))
    found = F.col("found")
    return rows.select("doc_id", found["n_words"].alias("n_words"), decontamination.covered_words(found).alias("n_hit"),
                       F.size(found["item_ids"]).cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", found["item_ids"]), 256).alias("items_sha256"),
                       decontamination.contaminated(found).alias("contaminated"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files, reads them back and returns where each
    document starts, how many ids it has and their checksum."""
    folder = new_output_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_token_files(spark, folder)
    digests = rows.select("file", "row", "doc_id", "n_tokens", token_files.checksum("ids").alias("ids_crc32"))
    return token_files.with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


# Which URLs to allow or block: host, with its subdomains, and what the path starts with.
URL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def page_layout_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each page, with its blocks, lists and tables laid out."""
    return html_text.page_texts(_table(spark, data_dir, "pages"))


def _remainder(n: int) -> F.Column:
    """A fixed fold for each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language.  A third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(_remainder(3) != 1), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic.  A fifth of the documents is held out
    from learning."""
    scores = toxicity.score_documents(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "labels").where(_remainder(5) != 0))
    return scores.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected quality and whether it is good enough to keep.

    Grades are 0 for low quality, 1 for good but toxic and 2 for good documents.  A fifth of
    the documents is held out from learning."""
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0)
    graded = quality_classifier.grade_documents(_table(spark, data_dir, "documents"), labels.select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade")))
    return graded.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "expected_grade",
                         "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster and distance, with its cluster's centroid and inertia."""
    points = centroids.whole_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", dims=64, scale=64)
    found, final = centroids.cluster_vectors(points, k=16, rounds=3)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())   # a row for each centroid
    digests = centroids.centroid_digests(final)
    rows = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """The length of each document in bytes and tokens, and whether it is over ``limit`` tokens.

    Give a ``cache_dir`` to keep the counts for later runs; without one they are counted anew."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), cache_dir or new_output_dir(spark, "token_counts"),
                                        _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"), min_count=100, top=2000)
