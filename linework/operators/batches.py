"""Line batches: runs of ``n`` consecutive lines of a file.

A batch is ``line_no div n`` within its file, so lines 0 and 1 form batch 0
and the last batch of a file may be short. Computing it needs the line's
position only, which line tables carry and :func:`linework.sources.lines.
read_text_lines` computes for plain files, so no shuffle is involved.
:func:`distribute_batches` then hands batches out as whole units of work:
every batch lands in one task, the way a fixed number of lines per task is
assigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_batches(lines: DataFrame, n: int = 2, line_col: str = "line", value_col: str = "value") -> DataFrame:
    """``file_name, line_no, batch, value`` for every line; ``batch = line_no div n``."""
    if n < 1:
        raise ValueError("a batch holds at least one line")
    return lines.select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / F.lit(n)).cast("bigint").alias("batch"),
        F.col(line_col).alias(value_col),
    )


def distribute_batches(batches: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-distribute batches so each ``(file_name, batch)`` is processed whole by one task."""
    if partitions is None:
        return batches.repartition("file_name", "batch")
    return batches.repartition(partitions, "file_name", "batch")
