"""Record-linkage comparison files: header lines plus one compared pair per data line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import nan_to_null
from quarry.functions.constants import MATCH_HEADER_PREFIX, MATCH_SCORE_NAMES

_FIELDS = 3 + len(MATCH_SCORE_NAMES)


def read_match_lines(spark: SparkSession, path: str) -> DataFrame:
    """The comparison lines table ``(source_file, line_no, line)``."""
    return spark.read.parquet(path).select("source_file", "line_no", "line")


def read_match_files(spark: SparkSession, glob: str) -> DataFrame:
    """Comparison CSV files read as text: ``(source_file, line)``, one row per line."""
    return spark.read.text(glob).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
        F.col("value").alias("line"))


def read_match_folder(spark: SparkSession, path: str) -> DataFrame:
    """Comparison files stored one folder per file (``source_file=<name>/``), as Spark
    writes them partitioned by file name: ``(source_file, line)``."""
    return spark.read.text(path).select("source_file", F.col("value").alias("line"))


def is_header(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.startswith(MATCH_HEADER_PREFIX)


# A number as Spark's string-to-double cast reads it, and a data line: two integer ids,
# nine scores that are numbers or '?', and a TRUE/FALSE label in any case.
_NUMBER = r"\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*"
_ID = r"\s*[+-]?\d{1,18}\s*"
DATA_LINE = rf"^{_ID},{_ID},(?:\?,|{_NUMBER},){{{len(MATCH_SCORE_NAMES)}}}(?i:true|false)$"


def with_parsed_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_header, id_1, id_2, scores, matched``; a malformed data line fails the job.

    A data line must match :data:`DATA_LINE`.  Header lines get NULL fields.  The check
    is one filter on the raw line, so it holds whichever columns a caller keeps and
    wherever the optimizer moves it.  The line is split once and the typed fields leave
    through a one-row generator: the optimizer cannot push a caller's filter on them
    (say ``score >= 4``) below it, which would copy the split into the filter once per
    field reference.
    """
    keep = list(lines.columns)
    hdr = is_header(line)
    bad = ~hdr & ~F.col(line).rlike(DATA_LINE)
    checked = lines.where(F.when(bad, F.raise_error(F.concat(F.lit("malformed comparison line: "), F.col(line))))
                          .otherwise(F.lit(True)))
    split = checked.select(*keep, hdr.alias("is_header"),
                           F.split(F.when(~hdr, F.col(line)), ",", -1).alias("_p"))
    raw = [F.get(F.col("_p"), i) for i in range(_FIELDS)]
    typed = split.select(
        *keep, "is_header",
        raw[0].try_cast("bigint").alias("_id1"),
        raw[1].try_cast("bigint").alias("_id2"),
        *[F.nullif(raw[i], F.lit("?")).try_cast("double").alias(f"_s{i}") for i in range(2, _FIELDS - 1)],
        (F.upper(raw[_FIELDS - 1]) == "TRUE").alias("_m"))
    fields = F.struct(
        F.col("_id1").alias("id_1"), F.col("_id2").alias("id_2"),
        F.when(~F.col("is_header"), F.array(*[nan_to_null(f"_s{i}") for i in range(2, _FIELDS - 1)])).alias("scores"),
        F.col("_m").alias("matched"))
    return typed.select(*keep, "is_header", F.inline(F.array(fields)))


def parse_match_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Typed pairs from comparison lines, header lines dropped wherever they stand.

    ``'?'`` (and NaN) become NULL scores; ``matched`` is TRUE/FALSE in any case.
    """
    return with_parsed_fields(lines).where(~F.col("is_header")).select(
        *keep, "id_1", "id_2", "scores", "matched")
