"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(column: str = "text") -> Column:
    """The text, NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def number_table(values: list[float]) -> Column:
    """A constant array of numbers, short in the plan and folded to a literal."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The same keys are chosen on every run, and no shuffle or sort is needed.
    """
    total = df.count()
    if total <= rows:
        return df
    parts = 1 << 40
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts)) < int(parts * rows / total))
