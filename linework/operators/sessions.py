"""Sessions: runs of events of one key without a gap of more than ``gap_ms``.

Time is cut into slots as long as the gap. Two events of one slot can't be
further apart than that, so a key's events in a slot always belong together and
are summed up where they lie, without a sort. A key that holds a large share of
all events therefore shrinks to one row per slot and task before it is shuffled.
Only the slots are then put in order to find the gaps, of which a key has at
most as many as the log is long: 48 a day with a gap of half an hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.numbers import sum_or_fail
from linework.operators.running import running_totals

#: Half an hour of silence ends a session.
GAP_MS = 1_800_000


def slot_of(time: str, gap_ms: int = GAP_MS) -> Column:
    """The number of the slot that holds ``time``, also for times before 1970."""
    return F.expr(f"({time} div {gap_ms}) - CASE WHEN {time} % {gap_ms} < 0 THEN 1 ELSE 0 END")


def slots(events: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), time: str = "report_ms", gap_ms: int = GAP_MS) -> DataFrame:
    """Events summed up by ``keys`` and slot: ``slot, started_ms, ended_ms, lines`` and the ``sums``, in 38 digits."""
    return events.groupBy(*keys, slot_of(time, gap_ms).alias("slot")).agg(
        F.min(time).alias("started_ms"),
        F.max(time).alias("ended_ms"),
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in sums],
    )


def merged_slots(parts: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """One row per key and slot from several results of :func:`slots`."""
    return parts.groupBy(*keys, "slot").agg(
        F.min("started_ms").alias("started_ms"),
        F.max("ended_ms").alias("ended_ms"),
        F.sum("lines").alias("lines"),
        *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in sums],
    )


def sessions(slotted: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), gap_ms: int = GAP_MS) -> DataFrame:
    """``keys, started_ms, ended_ms, lines`` and the ``sums`` of every session, from one row per key and slot.

    A sum outside 64 bits fails the job.
    """
    order = Window.partitionBy(*keys).orderBy("slot")
    # In decimals, because times at both ends of 64 bits are further apart than fits into them.
    silence = F.col("started_ms").cast("decimal(20,0)") - F.lag("ended_ms").over(order).cast("decimal(20,0)")
    begins = slotted.withColumn("_begins", F.coalesce((silence > gap_ms).cast("int"), F.lit(1)))
    numbered = begins.withColumn("_session", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("started_ms").alias("started_ms"),
        F.max("ended_ms").alias("ended_ms"),
        F.sum("lines").cast("bigint").alias("lines"),
        *[sum_or_fail(c, c).alias(c) for c in sums],
    ).drop("_session")


def peaks(intervals: DataFrame, key: str, start: str = "started_ms", end: str = "ended_ms") -> DataFrame:
    """``key, sessions, peak, peak_ms``: the most intervals open at once, and when that was first so.

    Both ends belong to an interval. Starts and ends are counted per instant and added up
    in order of time by a running total over all tasks. A key's starts and ends
    cancel out, so each key begins at zero and no task needs to hold a whole key.
    """
    ends = F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col(end).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    instants = intervals.select(key, F.inline(ends)).groupBy(key, "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    running = running_totals(instants, [F.col(key), F.col("at")], {"left_open": F.col("opened") - F.col("closed")})
    open_now = F.col("left_open") + F.col("closed")
    # The complement of a time falls as the time rises, so the greatest pair is the earliest peak.
    best = F.max(F.struct(open_now.cast("bigint").alias("peak"), F.bitwise_not("at").alias("early"))).alias("best")
    found = running.groupBy(key).agg(F.sum("opened").cast("bigint").alias("sessions"), best)
    return found.select(key, "sessions", "best.peak", F.bitwise_not("best.early").alias("peak_ms"))
