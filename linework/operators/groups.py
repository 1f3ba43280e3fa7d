"""Connected groups: which values hang together through links of any length.

Links are rewritten in rounds until each value points at the least one of its
group: first every value hands its least neighbour to its larger neighbours,
then every value ties its smaller neighbours to the least of them. Each round
works on the whole table of links at once and halves long chains, so the number
of rounds grows with the logarithm of the longest chain. Every round is stored
in the session's checkpoint folder, which keeps the plan short and lets lost
executors resume from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.skew import lookup
from linework.sinks.checkpoints import checkpointed


def _least_neighbours(links: DataFrame) -> DataFrame:
    """``(a, least, n)``: the least value linked to each ``a``, and its number of links."""
    return links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))


def _round(links: DataFrame) -> DataFrame:
    """One round over distinct stored links with ``a > b``; groups stay as they are."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbours(both).withColumn("least", F.least("a", "least"))
    handed = lookup(both, least, "a", "n", 2 * links.count()).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    handed = checkpointed(handed.distinct())
    tied = lookup(handed, _least_neighbours(handed), "a", "n", handed.count())
    ends = F.explode(F.array("a", "b")).alias("a")
    return checkpointed(tied.select(ends, F.col("least").alias("b")).where("a != b").distinct())


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(value, group_id)``: every value of ``links`` and the least value of its group.

    Columns ``a`` and ``b`` link two values, in either order. A value linked only to
    itself is a group of one. Links with a NULL link nothing and name no value.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    values = links.select(F.explode(F.array("a", "b")).alias("value")).distinct()
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = checkpointed(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        links, before = _round(links), now
    found = links.select(F.col("a").alias("value"), F.col("b").alias("group_id"))
    return values.join(found, "value", "left").select("value", F.coalesce("group_id", "value").alias("group_id"))


def with_members(groups: DataFrame) -> DataFrame:
    """``groups`` of :func:`connected_groups` with ``members``, the number of values in each group."""
    groups = checkpointed(groups)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("members"))
    return lookup(groups, sizes.withColumn("n", F.col("members")), "group_id", "n", groups.count())
