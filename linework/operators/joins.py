"""Joins: path tagging, the two-file id join and the users-to-trades outer join.

The two-file join is written as one grouped aggregate rather than a join:
both kinds of line are keyed by id, and a single ``groupBy(id)`` takes the
greatest name payload and the greatest value payload at once. That is one
shuffle instead of two, and partial aggregation collapses a hot id before it
is exchanged, where a sort-merge join would have to bring all of its rows
into one task.

The users-to-trades join aggregates each side by id first (one row per id on
both sides) and then runs a full outer join, which therefore never meets a
hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_TAG = "file1"
VALUE_TAG = "file2"
TAGS = (NAME_TAG, VALUE_TAG)


def tag_by_path(path: str | Column, tags: Sequence[str] = TAGS) -> Column:
    """The last of ``tags`` whose text occurs in ``path``; a path with no tag fails the job."""
    path = F.col(path) if isinstance(path, str) else path
    expr: Column | None = None
    for tag in reversed(tags):
        cond = path.contains(tag)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    failure = F.raise_error(F.concat(F.lit("input path matches no tag: "), path)).cast("string")
    return expr.otherwise(failure)


def tag_lines(lines: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Label every row by the kind of file it came from: ``tag, file_name, line_no, line``.

    The check for untagged paths also sits in a filter, so it fires even
    when a caller later drops the ``tag`` column and column pruning removes
    the expression that computes it.
    """
    path = F.col("file_name")
    tagged = F.lit(False)
    for tag in tags:
        tagged = tagged | path.contains(tag)
    failure = F.raise_error(F.concat(F.lit("input path matches no tag: "), path)).cast("boolean")
    checked = lines.filter(F.when(tagged, F.lit(True)).otherwise(failure))
    return checked.select(tag_by_path("file_name", tags).alias("tag"), "file_name", "line_no", "line")


def cogroup_payloads(tagged: DataFrame, key: str = "id", payload: str = "payload") -> DataFrame:
    """Per key: greatest name payload and greatest value payload (byte order).

    ``tagged`` has ``tag``, ``key`` and ``payload`` columns. An id seen on only
    one side gets NULL on the other.
    """
    return tagged.groupBy(key).agg(
        F.max(F.when(F.col("tag") == NAME_TAG, F.col(payload))).alias("name"),
        F.max(F.when(F.col("tag") == VALUE_TAG, F.col(payload))).alias("value"),
    )


def matched(cogrouped: DataFrame) -> DataFrame:
    """Keep ids that have both a name and a value."""
    return cogrouped.filter(F.col("name").isNotNull() & F.col("value").isNotNull())


def require_matched(cogrouped: DataFrame, key: str = "id") -> DataFrame:
    """Fail the job, naming the id, when an id lacks a partner on either side.

    The check sits in a filter so that column pruning can never drop it.
    """
    side = F.when(F.col("name").isNull(), F.lit("a value but no name")).otherwise(F.lit("a name but no value"))
    unmatched = F.col("name").isNull() | F.col("value").isNull()
    message = F.concat(F.lit("join id "), F.col(key).cast("string"), F.lit(" has "), side)
    return cogrouped.filter(F.when(unmatched, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def latest_user_names(users: DataFrame) -> DataFrame:
    """One row per non-null user id as decimal text: the greatest non-null name (NULL if none)."""
    return (
        users.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("string").alias("id"))
        .agg(F.max("name").alias("name"))
    )


def users_with_totals(users_by_id: DataFrame, totals: DataFrame) -> DataFrame:
    """Full outer join of users and per-id trade totals on the text id.

    No user: name ``""``. No trades: total ``0``. A user whose name is NULL
    keeps NULL. Output: ``id, name, total``.
    """
    joined = users_by_id.withColumn("_user", F.lit(True)).join(totals.select("id", "total"), "id", "full")
    name = F.when(F.col("_user").isNull(), F.lit("")).otherwise(F.col("name"))
    return joined.select("id", name.alias("name"), F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))
