"""Proportionate interleaving of sources towards target weights, by Pfair scheduling.

The corpus is cut into a given number of blocks of equal length, and each source's
documents form a queue of blocks. Block ``i`` (from 0) of a source with a part ``w`` of
all weight is released at slot ``i / w``, rounded down, and due by slot ``(i + 1) / w``,
rounded up. Every slot goes to the released block that is due first. Since the weights
add up to one, no block is ever late, so at every point each source is less than one
block away from its exact weight, for as long as all sources last.

The timetable depends on the weights and the number of blocks only, not on the size
of the corpus. It is worked out once, in whole numbers, and joined to the documents.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.columns import whole_text

#: Parts into which each source's queue is split to number its blocks without one long window.
QUEUE_PARTS = 1024


def timetable(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, list[int]]:
    """The slot of each of a source's ``blocks``, in their order.

    When a source has run out, its slots close up and the others go on in their own
    proportions. Sources without weight come after all others and weigh the same.
    """
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0}
    total = sum(exact.values())
    slots: dict[str, list[int]] = {s: [] for s in weights}
    # What each block of a source takes of the time, as a fraction of whole numbers.
    steps = {s: (total / w).as_integer_ratio() for s, w in exact.items()}
    waiting = [(0, s) for s in sorted(exact) if blocks[s]]
    released: list[tuple[int, str]] = []
    time = taken = 0
    while waiting or released:
        if not released:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            _, source = heapq.heappop(waiting)
            step, parts = steps[source]
            heapq.heappush(released, (-(-(len(slots[source]) + 1) * step // parts), source))
        _, source = heapq.heappop(released)
        slots[source].append(taken)
        if len(slots[source]) < blocks[source]:
            step, parts = steps[source]
            heapq.heappush(waiting, (len(slots[source]) * step // parts, source))
        time, taken = time + 1, taken + 1
    rest = [s for s in weights if s not in exact]
    if rest:
        last = timetable(dict.fromkeys(rest, 1.0), blocks)
        slots |= {s: [taken + slot for slot in last[s]] for s in rest}
    return slots


def _source_key(column: Column) -> Column:
    """A text for every source that keeps a NULL source apart from an empty one."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    blocks: int = 50_000,
    flatten: float = 0.7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give every document its place in the mixture: ``doc_id, source, n_chars, block, slot, place``.

    ``slot`` orders blocks, ``place`` (characters of the source before the document)
    orders the documents of a block. A document belongs to the block in which it begins.
    The corpus is cut into about ``blocks`` blocks; more of them mix more finely, and the
    timetable, which is broadcast, has a row for each.

    ``weights`` maps sources to target weights by length; without it a source weighs its
    length to the power ``flatten``, which lifts small sources. A source missing from
    ``weights`` has weight 0 and comes after the others. ``on_target`` is true up to the
    slot at which the first source runs out; after it the others go on in their own
    proportions, so no document is lost.

    A NULL source is a source of its own, a NULL text has length 0, repeated rows
    keep their own places, an empty table gives no rows. Columns named in ``keep``
    stay with their rows, so no join by an id is needed to place documents whose
    ids are NULL or repeated. The number of sources
    must fit the driver; nothing else is collected.
    """
    queue = docs.select(
        "doc_id",
        "source",
        F.length(whole_text()).cast("long").alias("n_chars"),
        _source_key(F.col("source")).alias("key"),
        F.xxhash64("doc_id").alias("shuffled"),
        *keep,
    ).withColumn("part", F.pmod("shuffled", F.lit(QUEUE_PARTS)))
    parts = queue.groupBy("key", "part").agg(F.sum("n_chars").alias("part_chars"))
    lengths = {r.key: r.chars for r in parts.groupBy("key").agg(F.sum("part_chars").alias("chars")).collect()}
    if weights is None:
        wanted = {key: max(chars, 1) ** flatten for key, chars in lengths.items()}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items()}
        wanted = {key: given.get(key, 0.0) for key in lengths}
    block_chars = max(1, -(-sum(lengths.values()) // blocks))
    slots = timetable(wanted, {key: chars // block_chars + 1 for key, chars in lengths.items()})
    end = min((slots[key][-1] for key, weight in wanted.items() if weight > 0), default=-1)

    entries = json.dumps([{"key": key, "slots": taken} for key, taken in slots.items()])
    lists = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(entries), "array<struct<key:string,slots:array<long>>>")))
    places = lists.select("key", F.posexplode("slots").alias("block", "slot"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("key", "part", F.coalesce(F.sum("part_chars").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("key", "part").orderBy("shuffled", "doc_id", "n_chars")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    return (
        queue.join(starts, ["key", "part"])
        .withColumn("place", F.col("part_start") + F.coalesce(F.sum("n_chars").over(within), F.lit(0)))
        .withColumn("block", F.expr(f"place div {block_chars}"))
        .join(F.broadcast(places), ["key", "block"])
        .withColumn("on_target", F.col("slot") <= end)
        .select("doc_id", "source", "n_chars", "block", "slot", "place", "on_target", *keep)
    )
