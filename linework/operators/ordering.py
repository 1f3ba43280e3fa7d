"""Sorting operators: de-duplicating sorts and a skew-safe secondary sort.

``sort_distinct`` is ``distinct`` (partial aggregation, then a hash
exchange) followed by a global ``orderBy`` (range exchange and sort).

``secondary_sort`` numbers the rows of each group in order. The direct form,
``row_number().over(Window.partitionBy(group).orderBy(order))``, sends a
whole group to one task; with one group holding a large share of all rows
that task would carry it alone. Instead the rows are range-partitioned on
the full sort key, so a large group is cut across many partitions, numbered
inside each ``(partition, group)`` piece, and shifted by the number of rows
of the same group in earlier partitions. Those shifts come from a summary
with one row per partition, which is the only data broadcast.

Partition numbers only mean something while every reader sees the same
partitions, so the partitioned rows are written to the session's checkpoint
folder once, with their partition number, and read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.sinks.checkpoints import checkpointed


def sort_distinct(df: DataFrame, columns: Sequence[str], descending: bool = False) -> DataFrame:
    """Distinct rows of ``columns`` in ascending (or descending) order of all columns."""
    order: list[Column] = [F.col(c).desc() if descending else F.col(c).asc() for c in columns]
    return df.select(*columns).distinct().orderBy(*order)


def secondary_sort(
    df: DataFrame,
    group: str,
    order: str,
    tiebreak: Sequence[str] = (),
    position: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows within each ``group`` by ``order`` (1-based), keeping duplicates.

    ``tiebreak`` columns make the order total so that equal ``order`` values
    can also be spread over partitions; rows equal in ``order`` still take
    consecutive positions. Output: ``group``, ``position``, ``order``.

    The rows are cut into ``partitions`` ranges (by default
    ``spark.sql.shuffle.partitions``). The per-partition summary is two linear
    aggregates over the stored rows, and only the numbering itself sorts.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, order, *tiebreak]
    ranged = df.select(*keys).repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id())
    ranged = checkpointed(ranged)

    # One row per partition: its first and last group, and how many rows the
    # last group has in it.
    bounds = ranged.groupBy("_part").agg(F.min(group).alias("head_group"), F.max(group).alias("tail_group"))
    tails = (
        ranged.join(F.broadcast(bounds), "_part")
        .filter(F.col(group) == F.col("tail_group"))
        .groupBy("_part")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tail_count"))
    )
    summary = bounds.join(tails, "_part")
    # Rows of a group in the run of partitions that end with it, up to here.
    same_tail = Window.partitionBy("tail_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("tail_run", F.sum("tail_count").over(same_tail))
    in_order = Window.orderBy("_part")
    carry = summary.select(
        "_part",
        "head_group",
        F.when(F.lag("tail_group").over(in_order) == F.col("head_group"), F.lag("tail_run").over(in_order))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("carry"),
    )

    piece = Window.partitionBy("_part", group).orderBy(order, *tiebreak)
    local = ranged.withColumn("_pos", F.row_number().over(piece))
    shifted = local.join(F.broadcast(carry), "_part")
    pos = F.col("_pos") + F.when(F.col(group) == F.col("head_group"), F.col("carry")).otherwise(F.lit(0))
    return shifted.select(group, pos.cast("bigint").alias(position), order)
