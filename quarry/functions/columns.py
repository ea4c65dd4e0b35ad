"""Typed parsing and arithmetic helpers built from Spark's own expressions."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(c: Column | str, dtype: str, what: str) -> Column:
    """Cast text to ``dtype``; NULL stays NULL and text that is not a number fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    c = _col(c)
    value = c.try_cast(dtype)
    return F.when(
        c.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), c, F.lit("'"))),
    ).otherwise(value)


def where_numeric(df: DataFrame, columns: Sequence[str], dtype: str, what: str, blank: bool = False) -> DataFrame:
    """``df``, failing the job on any row whose text in ``columns`` is no number of type ``dtype``,
    or is blank unless ``blank`` allows it.  ``what`` names a row in the message.

    The check filters the rows, so it also covers columns and rows that the job doesn't use."""
    cells = F.array(*[F.col(f"`{c}`") for c in columns])
    empty = lambda c: F.coalesce(F.trim(c) == "", F.lit(True))
    wrong = lambda c: c.try_cast(dtype).isNull() & (~empty(c) if blank else F.lit(True))
    first = F.get(F.filter(F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), cells.alias("cell")), lambda x: wrong(x.cell)), 0)
    message = F.when(empty(first.cell), F.concat(F.lit(f"empty {what} cell in "), first["name"])).otherwise(
        F.concat(F.lit("not a number in "), first["name"], F.lit(": '"), first.cell, F.lit("'")))
    return df.where(F.when(F.exists(cells, wrong), F.raise_error(message).cast("boolean")).otherwise(True))


def blank_as_zero(c: Column | str, dtype: str, what: str) -> Column:
    """Parse a number where an empty field means zero; other junk fails the job."""
    return F.coalesce(strict_number(F.nullif(_col(c), F.lit("")), dtype, what), F.lit(0).cast(dtype))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def balanced_sum(cols: Sequence[Column | str]) -> Column:
    """Sum many columns as a balanced tree of ``+``.

    A left-deep chain of thousands of additions overflows the JVM stack during code
    generation; a balanced tree has logarithmic depth and stays inside whole-stage codegen.
    """
    items = [_col(c) for c in cols]
    if not items:
        raise ValueError("nothing to sum")
    while len(items) > 1:
        nxt = [items[i] + items[i + 1] for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            nxt.append(items[-1])
        items = nxt
    return items[0]


def lookup(values: Iterable[str], c: Column | str) -> Column:
    """Zero-based position of ``c`` in ``values``, or NULL when absent (exact match)."""
    arr = F.array(*[F.lit(v) for v in values])
    pos = F.array_position(arr, _col(c))
    return F.when(pos > 0, pos - 1)

