"""Line sources: line tables in Parquet and plain text files on disk.

A *line table* is the normalised form every job here consumes: one row per
line with ``file_name``, ``line_no`` (zero-based within the file) and
``line``. Reading one is a Parquet scan, so only the columns a job needs are
read and filters reach the scan.

:func:`read_text_lines` builds the same shape from text files. Spark's text
reader has no line index, so lines are numbered without sending a whole file
to one task: every input split (``_metadata.file_block_start``) numbers its
own rows, and a small per-split table of row counts supplies each split's
offset within its file.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_TABLE_COLUMNS = ("file_name", "line_no", "line")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_line_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] = LINE_TABLE_COLUMNS) -> DataFrame:
    """Read the chosen columns of line table ``name``."""
    return read_table(spark, tables_dir, name).select(*columns)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _decoded_path() -> F.Column:
    """``_metadata.file_path`` without URI escaping (``%20`` back to a space; ``+`` kept)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


# Largest split table (one row per input split, about 100 bytes each) that is
# broadcast to the line numbering join: 1M splits, about 128 TB of 128 MB splits.
MAX_BROADCAST_SPLITS = 1_000_000


def _split_bound(spark: SparkSession, scan: DataFrame) -> int:
    """Upper bound on the number of input splits of ``scan``, from its planned tasks.

    A task packs splits up to ``maxPartitionBytes`` and charges each file at
    least ``openCostInBytes``, so it holds at most their ratio of splits.
    """
    max_bytes = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    open_cost = _bytes(spark.conf.get("spark.sql.files.openCostInBytes", "4m"))
    per_task = max(1, -(-max_bytes // max(open_cost, 1)))
    return scan.rdd.getNumPartitions() * per_task


def _bytes(text: str) -> int:
    text = text.strip().lower().rstrip("b")
    units = {"k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    relative_to: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read text files as ``(file_name, line_no, value)``, one row per line.

    ``paths`` may be a file, a folder, a pattern or a list of these. Blank
    lines are rows with value ``""``; LF, CRLF and CR all end a line.
    ``file_name`` is the path relative to ``relative_to``, by default the
    deepest folder that holds all inputs, so files of equal name in two
    input folders stay apart. ``line_no`` counts from 0 in each file.

    The per-split offsets are joined back to the lines. That table has one
    row per input split; it is broadcast when the planned scan bounds it by
    :data:`MAX_BROADCAST_SPLITS`, so the lines themselves are never
    shuffled. Beyond the bound Spark picks the join (adaptive execution
    still broadcasts it at run time if it turns out small).
    """
    paths = _as_list(paths)
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(paths).select(
        "value",
        _decoded_path().alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )

    # Rows of one split are contiguous and in file order inside a task, so
    # (_row - first _row of the split) is the index within the split.
    blocks = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))

    if _split_bound(spark, raw) <= MAX_BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    numbered = raw.join(blocks, ["_path", "_block"]).select(
        "_path", (F.col("_offset") + F.col("_row") - F.col("_first_row")).alias("line_no"), "value"
    )
    return numbered.select(_relative_name(spark, [relative_to] if relative_to else paths).alias("file_name"), "line_no", "value")


def _location(spark: SparkSession, path: str) -> tuple[str, str]:
    """The file system of ``path``, and the full path there of the folder that holds what it names."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = given.getFileSystem(spark._jsc.hadoopConfiguration())
    folder = system.makeQualified(given)
    while re.search(r"[*?\[{]", folder.toString()):
        folder = folder.getParent()
    if system.exists(folder) and system.getFileStatus(folder).isFile():
        folder = folder.getParent()
    return system.getUri().toString(), folder.toUri().getPath()


def _relative_name(spark: SparkSession, bases: list[str]) -> F.Column:
    """File names relative to the deepest folder common to ``bases``; full ones over several file systems."""
    systems, folders = zip(*[_location(spark, base) for base in bases])
    if len(set(systems)) > 1:
        return F.col("_path")
    folder = posixpath.commonpath(folders).rstrip("/") + "/"
    path = F.regexp_replace("_path", "^[^/:]+:(//[^/]*)?", "")
    return F.when(F.startswith(path, F.lit(folder)), F.substring(path, len(folder) + 1, 2**31 - 1)).otherwise(path)
