"""Changelog tables: exactly-once output of running aggregates.

A streaming aggregate in ``update`` mode emits, per micro-batch, the rows
whose values changed. :func:`changelog_writer` appends them to a Parquet
table partitioned by ``batch_id``, overwriting only that batch's partition.
If a batch is replayed after a failure (same id, same input, same state
version), it rewrites the same partition, so the table never holds a batch
twice. :func:`read_current` gives the current value of every key: the row
from the latest batch that touched it.

Without care, reading the current view costs more with every batch, because
a key's history keeps growing. :func:`compact` therefore writes the current
view as of batch ``M`` into ``<table>/_snapshots/upto=M`` (a folder Spark's
listing of the table skips), and readers combine the newest snapshot with
the batches after it only; older batch partitions are pruned by a partition
filter and never read. Compaction runs inside the stream every
``compact_every`` batches when the writer is asked to.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "upto"


def write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write ``batch`` as partition ``batch_id`` of ``table``, replacing only that partition.

    An empty batch replaces it too, so nothing stays of an attempt that failed.
    """
    batch.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH_COLUMN}={batch_id}"))


def refuse_new_checkpoint(spark: SparkSession, table: str) -> None:
    """Fail when a stream begins at batch 0 over a table that has later batches.

    Its batches would replace the table's own, so either the stream must go on
    from its old checkpoint or the table must be a new one.
    """
    try:
        newest = read_changes(spark, table).agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return
    if newest:
        raise ValueError(f"table {table!r} has batches up to {newest}, but the stream starts with a new checkpoint")


def changelog_writer(table: str, keys: Sequence[str] = (), compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows to ``table``.

    With ``compact_every``, every that many batches the current view is also
    written as a snapshot (see :func:`compact`), keyed by ``keys``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            refuse_new_checkpoint(batch.sparkSession, table)
        write_batch(batch, batch_id, table)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, table, keys, upto=batch_id)

    return write


def snapshots_folder(table: str) -> str:
    return os.path.join(table, "_snapshots")


def latest_snapshot(spark: SparkSession, table: str, as_of: int | None = None) -> int | None:
    try:
        snapshots = spark.read.parquet(snapshots_folder(table))
    except AnalysisException:
        return None
    if as_of is not None:
        snapshots = snapshots.filter(F.col(SNAPSHOT_COLUMN) <= as_of)
    return snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]


def read_changes(spark: SparkSession, table: str, after: int | None = None) -> DataFrame:
    """Rows of a changelog table with their ``batch_id``, optionally only batches after ``after``."""
    changes = spark.read.parquet(table)
    return changes if after is None else changes.filter(F.col(BATCH_COLUMN) > after)


def _latest_rows(
    spark: SparkSession, table: str, keys: Sequence[str], as_of: int | None, newest_snapshot: int | None
) -> tuple[DataFrame, list[str]]:
    """Latest row per key (with the ``batch_id`` that wrote it) as of batch ``as_of``, and the value columns."""
    upto = latest_snapshot(spark, table, newest_snapshot)
    changes = read_changes(spark, table, after=upto)
    if as_of is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) <= as_of)
    if upto is not None:
        snapshot = spark.read.parquet(snapshots_folder(table)).filter(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
        changes = snapshot.unionByName(changes)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("_latest")
    grouped = changes.groupBy(*keys).agg(latest) if keys else changes.agg(latest)
    rows = grouped.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*values, BATCH_COLUMN]])
    return rows, values


def read_current(
    spark: SparkSession, table: str, keys: Sequence[str], as_of: int | None = None, schema: str | None = None
) -> DataFrame:
    """Current value per key: the row written by the latest batch for that key.

    Starts from the newest snapshot, if any, and reads only the batches
    written after it. With ``as_of`` the view is the one right after that
    batch: later batches and snapshots are ignored. With no ``keys`` the
    table holds one logical row (a global aggregate). A table that no batch
    has written to yet reads as empty when its ``schema`` is given.
    """
    if schema is not None:
        try:
            spark.read.parquet(table)
        except AnalysisException:
            return spark.createDataFrame([], schema)
    rows, values = _latest_rows(spark, table, keys, as_of, newest_snapshot=as_of)
    return rows.select(*keys, *values)


def compact(spark: SparkSession, table: str, keys: Sequence[str], upto: int | None = None) -> int:
    """Write the current view as of batch ``upto`` (default: the newest) as a snapshot; returns ``upto``.

    The snapshot rows keep the batch id that last changed each key, so
    readers combine them with later batches exactly as with the changes
    they replace. The view is built from the newest snapshot before ``upto``
    plus the batches after it, never from an earlier snapshot of ``upto``
    itself, so a replayed batch may compact again.
    """
    if upto is None:
        upto = read_changes(spark, table).agg(F.max(BATCH_COLUMN)).first()[0]
    rows, _ = _latest_rows(spark, table, keys, upto, newest_snapshot=upto - 1)
    (
        rows.withColumn(SNAPSHOT_COLUMN, F.lit(upto).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(snapshots_folder(table))
    )
    return upto
