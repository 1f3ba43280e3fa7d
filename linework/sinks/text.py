"""Text sinks: delimited lines, and lines routed to numbered outputs.

Output is written with Spark's text writer (never CSV: the CSV writer
quotes empty strings and trims spaces). An existing output folder is
replaced through Spark's ``overwrite`` save mode, after checking that none of
the job's input files lies inside it, because overwriting a folder the job is
still reading would delete its input first.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.text import TAB, format_line


class OutputOverlapsInput(ValueError):
    """The output location holds files the job reads."""


def _normalise(path: str, uri: bool) -> str:
    """Comparable form of a path: local paths absolute, URI escapes decoded."""
    if uri:
        path = unquote(path)
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    if "://" not in path:
        path = os.path.abspath(path)
    return path.rstrip("/")


def refuse_output_over_input(df: DataFrame, output: str) -> None:
    """Raise :class:`OutputOverlapsInput` when ``output`` contains one of ``df``'s input files."""
    out = _normalise(output, uri=False)
    for path in df.inputFiles():
        p = _normalise(path, uri=True)
        if p == out or p.startswith(out + "/"):
            raise OutputOverlapsInput(f"output {output!r} contains input file {path!r}")


def refuse_nested_outputs(*outputs: str | None) -> None:
    """Raise :class:`OutputOverlapsInput` when one output of a job lies in another, which would replace it."""
    places = [_normalise(o, uri=False) + "/" for o in outputs if o]
    for i, place in enumerate(places):
        for other in places[:i] + places[i + 1 :]:
            if place.startswith(other):
                raise OutputOverlapsInput(f"output {place!r} lies in output {other!r} of the same job")


def write_lines(
    df: DataFrame,
    output: str,
    columns: Sequence[str | Column],
    order_by: Sequence[str | Column] | None = None,
    sep: str = TAB,
) -> None:
    """Write ``columns`` as ``sep``-joined lines to ``output``, replacing it.

    With ``order_by`` the lines are globally sorted: Spark range-partitions
    the rows, so part files read in name order give the sorted sequence.
    NULL prints as ``null``.
    """
    refuse_output_over_input(df, output)
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(format_line(list(columns), sep).alias("value")).write.mode("overwrite").text(output)


def write_routed(
    df: DataFrame,
    output: str,
    columns: Sequence[str | Column],
    route: str | Column,
    order_by: Sequence[str | Column],
    sep: str = TAB,
) -> None:
    """Write each row to the output folder chosen by ``route``, sorted within it.

    Rows land in ``output/bucket=<route value>/``; inside each bucket the
    part files, read in name order, hold the rows sorted by ``order_by``.
    The rows are range-partitioned on ``(route, order_by)``, so a large
    bucket is spread over many tasks instead of one.
    """
    refuse_output_over_input(df, output)
    route = F.col(route) if isinstance(route, str) else route
    staged = df.withColumn("bucket", route)
    ranged = staged.repartitionByRange(F.col("bucket"), *[F.col(c) if isinstance(c, str) else c for c in order_by])
    ranged = ranged.sortWithinPartitions("bucket", *order_by)
    ranged.select("bucket", format_line(list(columns), sep).alias("value")).write.mode("overwrite").partitionBy("bucket").text(output)
