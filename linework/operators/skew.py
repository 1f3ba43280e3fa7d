"""Joining rows to one row per key when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent when it holds more than one in so many rows; so there are fewer of them.
FREQUENT_SHARE = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """``rows`` inner-joined to ``table``, which has one row per ``key``, without sending a frequent key to one task.

    ``table`` says in ``weight`` how many of the ``total`` rows have its key. The
    frequent keys, of which there are fewer than ``FREQUENT_SHARE``, are broadcast and
    meet their rows where those lie; only the other rows are shuffled. Both inputs
    are read twice, so they should be stored. ``weight`` is not in the result.
    """
    many = F.col(weight) > total / FREQUENT_SHARE
    frequent = F.broadcast(table.where(many).drop(weight))
    others = rows.join(F.broadcast(table.where(many).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(table.where(~many).drop(weight), key))
