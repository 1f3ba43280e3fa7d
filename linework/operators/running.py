"""Running totals over a whole table, added up in parallel.

A window without a partition would send every row to one task. Here the rows are
cut into ranges of their order, each range is added up by itself, and the totals of
the ranges before it are added to its rows. Only one row per range is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.sinks.checkpoints import checkpointed


def running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column], partitions: int | None = None) -> DataFrame:
    """``df`` with a column for each of ``totals``: its sum over the row and all rows before it, in 38 digits.

    ``order`` must tell all rows apart. The ranges are stored once, in the session's
    checkpoint folder, so that all steps see the same ones.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = {name: value.cast("decimal(28,0)") for name, value in totals.items()}
    ranged = checkpointed(df.withColumns(values).repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(*[F.sum(name).alias(f"_all_{name}") for name in totals])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("_range", *[F.coalesce(F.sum(f"_all_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in totals])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = {name: F.sum(name).over(within) for name in totals}
    shifted = ranged.withColumns(added).join(F.broadcast(carried), "_range")
    return shifted.select(*df.columns, *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in totals])
