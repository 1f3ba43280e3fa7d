"""Grouped aggregates: traffic totals, trade totals and grouped minima.

Each is a single ``groupBy().agg()``. Spark runs it as a partial aggregate
in every map task, a hash exchange on the key, and a final aggregate, so a
key holding a large share of the rows (one subscriber, id ``7``, first value
``1``) is reduced to one row per task before the shuffle.

Sums fail the job on 64-bit overflow whatever the ANSI setting
(:func:`linework.functions.numbers.sum_or_fail`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import sum_or_fail

TRAFFIC_MEASURES = ("up_packets", "down_packets", "up_payload", "down_payload")


def traffic_totals(records: DataFrame, key: str = "subscriber", measures: Sequence[str] = TRAFFIC_MEASURES) -> DataFrame:
    """Sum each measure per ``key``: ``(subscriber, up_packets, down_packets, up_payload, down_payload)``."""
    return records.groupBy(key).agg(*[sum_or_fail(m, m).alias(m) for m in measures])


def route_by_length(key: str | Column, length: int = 11) -> Column:
    """Output bucket: 0 when ``key`` has exactly ``length`` characters (code points), else 1."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(F.length(key) == length, F.lit(0)).otherwise(F.lit(1)).cast("int")


def trade_totals(trades: DataFrame) -> DataFrame:
    """Per text id: ``total`` amount and number of ``trades``."""
    return trades.groupBy("id").agg(
        sum_or_fail("amount", "trade amounts").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
    )


def group_min(records: DataFrame, key: str = "first", value: str = "second", out: str | None = None) -> DataFrame:
    """Smallest ``value`` per ``key``: ``(key, out)``, ``out`` defaulting to ``min_<value>``."""
    out = out or f"min_{value}"
    return records.groupBy(key).agg(F.min(value).alias(out))


def group_min_by_second(records: DataFrame) -> DataFrame:
    """Smallest ``first`` per ``second``, minimum written first: ``(min_first, second)``."""
    return group_min(records, key="second", value="first").select("min_first", "second")
