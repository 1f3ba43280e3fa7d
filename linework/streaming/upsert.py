"""A per-subscriber traffic totals table kept current as log files land.

Each micro-batch of landed lines is merged into the totals table:

1. lines already applied by an earlier version are dropped (the *applied lines*
   ledger keeps the line ranges of every file), and copies of the same
   ``(file_name, line_no)`` inside the batch collapse to one, so a re-delivered
   file adds nothing and a file that arrives in parts adds every part once;
2. the remaining lines are validated; invalid ones go to the quarantine;
3. the batch's per-subscriber sums are added to the previous totals of the
   subscribers it touches, and only those subscribers' new totals are
   written, as the next version of a changelog table
   (:mod:`linework.streaming.changelog`);
4. the batch's line ranges go to the ledger, and a commit row marks the
   version complete;
5. every ``COMPACT_EVERY`` versions a snapshot of the whole table is written
   after the commit, so that reading it stays bounded.

A batch therefore writes in proportion to what it touches, not to the size of
the table. The version is the one after the last commit, whoever made it, so
streams with different checkpoints and merges outside a stream can follow one
another. A batch that failed before its commit left a version that the next
one replaces; a batch that is replayed after its commit finds its lines in the
ledger and adds nothing. Only one writer may work on a table at a time.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from linework.operators import aggregates, records
from linework.plans.traffic import parse_traffic
from linework.streaming.changelog import BATCH_COLUMN, compact, read_current, write_batch
from linework.streaming.jobs import trigger_options

MEASURES = aggregates.TRAFFIC_MEASURES
# Versions between snapshots of the totals changelog.
COMPACT_EVERY = 24


def _paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("totals", "applied_lines", "quarantine", "commits")}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_version(spark: SparkSession, root: str) -> int | None:
    """Newest committed version."""
    commits = _read_or_none(spark, _paths(root)["commits"])
    if commits is None:
        return None
    return commits.agg(F.max(BATCH_COLUMN)).first()[0]


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals table as of the newest committed version."""
    version = last_version(spark, root)
    schema = "subscriber string, up_packets bigint, down_packets bigint, up_payload bigint, down_payload bigint"
    if version is None or _read_or_none(spark, _paths(root)["totals"]) is None:
        return spark.createDataFrame([], schema)
    return read_current(spark, _paths(root)["totals"], ["subscriber"], as_of=version).select("subscriber", *MEASURES)


def _add(left: str, right: str, name: str) -> F.Column:
    a, b = F.coalesce(F.col(left), F.lit(0)), F.coalesce(F.col(right), F.lit(0))
    total = F.try_add(a, b)
    return F.coalesce(total, F.raise_error(F.lit(f"64-bit overflow while adding {name}")).cast("bigint")).alias(name)


def _line_ranges(lines: DataFrame) -> DataFrame:
    """``(file_name, first_line, last_line)``: the runs of consecutive lines that ``lines`` holds of each file."""
    order = Window.partitionBy("file_name").orderBy("line_no")
    runs = lines.select("file_name", "line_no").distinct().withColumn("_run", F.col("line_no") - F.row_number().over(order))
    ranges = runs.groupBy("file_name", "_run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    return ranges.drop("_run")


def merge_landed(spark: SparkSession, lines: DataFrame, root: str) -> int:
    """Merge a batch of landed traffic lines into the table under ``root``; returns the new version.

    Lines that an earlier version has applied add nothing, so a batch may be
    merged again. The batch is parsed once and kept (memory, then disk) while
    it feeds the quarantine, the totals and the ledger; valid rows keep only
    their typed columns. Copies of a ``(file_name, line_no)`` are collapsed
    after parsing, on those narrow rows, so the de-duplication shuffle never
    carries whole log lines.
    """
    paths = _paths(root)
    previous = last_version(spark, root)
    version = 0 if previous is None else previous + 1
    lines = lines.select("file_name", "line_no", "line", "arrived_at")
    applied = _read_or_none(spark, paths["applied_lines"])
    if applied is not None:
        # Only the ranges of the batch's own files meet its lines; they are few,
        # and adaptive execution broadcasts them when they are small.
        known = applied.filter(F.col(BATCH_COLUMN) < version).withColumnRenamed("file_name", "_file")
        known = known.join(lines.select(F.col("file_name").alias("_file")).distinct(), "_file", "left_semi")
        done = (F.col("file_name") == F.col("_file")) & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
        lines = lines.join(known, done, "left_anti")
    parsed = parse_traffic(lines)
    kept = parsed.select(
        "file_name", "line_no", "subscriber", *MEASURES, "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        once = ["file_name", "line_no"]
        write_batch(records.quarantined(kept).dropDuplicates(once), version, paths["quarantine"])
        valid = kept.filter(F.col("reason").isNull()).select(*once, "subscriber", *MEASURES).dropDuplicates(once)
        batch_totals = aggregates.traffic_totals(valid)

        if previous is None or _read_or_none(spark, paths["totals"]) is None:
            # Nothing committed yet, or only batches without valid lines.
            merged = batch_totals
        else:
            # Previous totals of the touched subscribers only: the semi join is
            # pushed below the per-key aggregate of the changelog.
            before = read_current(spark, paths["totals"], ["subscriber"], as_of=previous)
            touched = before.join(batch_totals.select("subscriber"), "subscriber", "left_semi")
            new = batch_totals.select("subscriber", *[F.col(m).alias(f"_new_{m}") for m in MEASURES])
            joined = new.join(touched, "subscriber", "left")
            merged = joined.select("subscriber", *[_add(m, f"_new_{m}", m) for m in MEASURES])
        write_batch(merged, version, paths["totals"])
        write_batch(_line_ranges(kept), version, paths["applied_lines"])
        write_batch(spark.range(1).select(F.lit(True).alias("committed")), version, paths["commits"])
        if version > 0 and version % COMPACT_EVERY == 0:
            # Only a committed version is final; one that failed may be replaced.
            compact(spark, paths["totals"], ["subscriber"], upto=version)
    finally:
        kept.unpersist()
    return version


def start_traffic_totals_upsert(stream: DataFrame, checkpoint: str, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Merge every micro-batch of landed traffic lines into the totals table under ``root``."""

    def merge(batch: DataFrame, _: int) -> None:
        merge_landed(batch.sparkSession, batch, root)

    query = (
        stream.writeStream.queryName("traffic_totals_upsert")
        .foreachBatch(merge)
        .option("checkpointLocation", os.path.join(checkpoint, "upsert"))
        .trigger(**trigger_options(trigger))
        .start()
    )
    return [query]
