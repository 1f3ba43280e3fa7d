"""Delimited and key/value text files read straight from disk.

These readers combine :func:`linework.sources.lines.read_text_lines` with
the line operators, for inputs that are plain files rather than line tables.
How malformed lines are handled is a choice:

* ``"quarantine"``: keep every line, typed columns NULL and ``reason`` set
  for the bad ones (split them with the helpers in
  :mod:`linework.operators.records`);
* ``"drop"``: keep valid lines only;
* ``"fail"``: fail the job at the first bad line, naming its file and line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import TAB
from linework.operators import records, tokens
from linework.sources.lines import read_text_lines

ON_ERROR = ("quarantine", "drop", "fail")


def read_lines_as_table(spark: SparkSession, paths: str | Sequence[str], relative_to: str | None = None) -> DataFrame:
    """Text files as a line table: ``file_name, line_no, line``."""
    return read_text_lines(spark, paths, relative_to).withColumnRenamed("value", "line")


def apply_on_error(parsed: DataFrame, layout: records.LineLayout, on_error: str) -> DataFrame:
    """Apply an ``on_error`` policy to the output of :func:`records.parse_lines`."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "quarantine":
        return parsed
    if on_error == "drop":
        return records.valid_records(parsed, layout)
    message = F.concat(
        F.lit("malformed line "), F.col("line_no").cast("string"), F.lit(" of "), F.col("file_name"),
        F.lit(": "), F.col("reason"),
    )
    checked = parsed.filter(F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return records.valid_records(checked, layout)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: records.LineLayout,
    on_error: str = "fail",
    relative_to: str | None = None,
) -> DataFrame:
    """Read delimited text files into the typed columns of ``layout``."""
    parsed = records.parse_lines(read_lines_as_table(spark, paths, relative_to), layout)
    return apply_on_error(parsed, layout, on_error)


def read_key_value(spark: SparkSession, paths: str | Sequence[str], sep: str = TAB, relative_to: str | None = None) -> DataFrame:
    """Read key/value text files as ``file_name, line_no, key, value`` (split at the first ``sep``)."""
    return tokens.key_value_split(read_lines_as_table(spark, paths, relative_to), sep=sep)
