"""Subscriber sessions kept current over arriving log lines, however late they come.

Each micro-batch is parsed once. Its lines are summed up by subscriber and half-hour
slot (:mod:`linework.operators.sessions`) and stored as the batch's own partition, as
are its invalid and its late lines. Sessions are put together from the slots when
they are read, so a line that arrives days late simply adds to its slot, even if it
joins two sessions that seemed apart, and the stream needs no state that would have
to wait for such lines.

A batch that is replayed after a stop replaces its own partitions. Every
``COMPACT_EVERY`` batches all slots so far are merged into a snapshot, from which
readers start.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from linework.operators import records
from linework.operators.sessions import merged_slots, sessions, slots
from linework.streaming.changelog import BATCH_COLUMN, latest_snapshot, read_changes, refuse_new_checkpoint, snapshots_folder, write_batch
from linework.streaming.jobs import trigger_options

SUMS = ("up_payload", "down_payload", "late_lines")
SESSION_SCHEMA = (
    "subscriber string, started_ms bigint, ended_ms bigint, lines bigint, up_payload bigint, down_payload bigint, late_lines bigint"
)
#: A line is late when it arrives more than a day after its report time.
LATE_AFTER_MICROS = 86_400_000_000
COMPACT_EVERY = 50


def _is_late() -> Column:
    """Whether a line is late; in decimals, as any 64-bit number may be a report time."""
    reported = F.col("report_ms").cast("decimal(28,0)") * 1000
    return F.coalesce(F.unix_micros("arrived_at").cast("decimal(28,0)") - reported > LATE_AFTER_MICROS, F.lit(False))


def _all_slots(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """One row per subscriber and slot, from the newest snapshot (before ``upto``) and the batches after it."""
    snapshot = latest_snapshot(spark, table, None if upto is None else upto - 1)
    parts = read_changes(spark, table, after=snapshot)
    if upto is not None:
        parts = parts.where(F.col(BATCH_COLUMN) <= upto)
    parts = parts.drop(BATCH_COLUMN)
    if snapshot is not None:
        parts = parts.unionByName(spark.read.parquet(os.path.join(snapshots_folder(table), f"upto={snapshot}")))
    return merged_slots(parts, ["subscriber"], SUMS)


def start_subscriber_sessions(stream: DataFrame, checkpoint: str, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep sessions current under ``root``, with the tables ``slots``, ``late_lines`` and ``quarantine``."""
    table = os.path.join(root, "slots")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            refuse_new_checkpoint(spark, table)
        parsed = records.parse_lines(batch, records.TRAFFIC_EVENTS, keep=("file_name", "line_no", "arrived_at"))
        # Kept for the three tables below, so without the text of valid lines and fields that none of them needs.
        parsed = parsed.select(
            "file_name", "line_no", "arrived_at", "subscriber", "report_ms", "up_payload", "down_payload", "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), _is_late().cast("int").alias("late_lines"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = parsed.where("reason IS NULL")
            write_batch(records.quarantined(parsed), batch_id, os.path.join(root, "quarantine"))
            late = valid.where("late_lines = 1").select("file_name", "line_no", "arrived_at", "subscriber", "report_ms")
            write_batch(late, batch_id, os.path.join(root, "late_lines"))
            write_batch(slots(valid, ["subscriber"], SUMS), batch_id, table)
        finally:
            parsed.unpersist()
        if batch_id and batch_id % COMPACT_EVERY == 0:
            merged = _all_slots(spark, table, upto=batch_id)
            merged.write.mode("overwrite").parquet(os.path.join(snapshots_folder(table), f"upto={batch_id}"))

    query = (
        stream.writeStream.queryName("subscriber_sessions")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(checkpoint, "slots"))
        .trigger(**trigger_options(trigger))
        .start()
    )
    return [query]


def current_subscriber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions as of the last batch; ``late_lines`` says how many of a session's lines came late."""
    table = os.path.join(root, "slots")
    try:
        spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return sessions(_all_slots(spark, table), ["subscriber"], SUMS)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, arrived_at, subscriber, report_ms`` of every line that came late."""
    return spark.read.parquet(os.path.join(root, "late_lines")).drop(BATCH_COLUMN)
