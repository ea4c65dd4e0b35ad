"""Article dump: one tagged article per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import ARTICLE_SEPARATOR, ARTICLE_TAIL, ARTICLE_TITLE_OFFSET


def read_article_lines(spark: SparkSession, path: str) -> DataFrame:
    """The dump as a table of lines (parquet)."""
    return spark.read.parquet(path).select("line")


def read_article_dump(spark: SparkSession, path: str) -> DataFrame:
    """The dump as a text file, one article per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_articles(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line into ``(title, text)``.

    The title runs from offset 14 to the first separator and the text from the separator
    to 16 characters before the end of the line.  A line without the separator fails.
    """
    c = F.col(line)
    sep = F.instr(c, ARTICLE_SEPARATOR)
    start = sep + F.lit(len(ARTICLE_SEPARATOR))
    text_len = F.length(c) - F.lit(ARTICLE_TAIL) - (start - 1)
    # The check filters the lines, so it also runs where the title or text isn't used.
    checked = F.when(sep == 0, F.raise_error(F.concat(F.lit("no title/text separator: "), F.substring(c, 1, 200)))
                     .cast("boolean")).otherwise(True)
    title = c.substr(F.lit(ARTICLE_TITLE_OFFSET + 1), sep - F.lit(ARTICLE_TITLE_OFFSET + 1))
    text = c.substr(start, F.greatest(text_len, F.lit(0)))
    return lines.where(checked).select(title.alias("title"), text.alias("text"))
