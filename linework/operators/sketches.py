"""Approximate aggregates in bounded memory: distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task keeps a fixed-size sketch, sketches merge after the shuffle, and a
per-day sketch can be unioned into an overall one without reading the data
twice. With ``lg_k = 14`` the relative standard error is about 0.8 %, so the
5 % tolerance is more than six standard errors away.

Heavy hitters use Spark's frequent-items sketches (``approx_top_k_accumulate``),
which track a bounded number of tokens and are merged in the same two steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
#: Sets of scan tasks whose sketches are merged before the last step.
MERGE_GROUPS = 256


def _never_empty(column: str) -> Column:
    """The value as text with a letter in front, because sketches leave out empty strings."""
    return F.concat(F.lit("v"), F.col(column).cast("string"))


def approx_distinct(df: DataFrame, column: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row: estimated number of distinct values of ``column``, the empty string included.

    Sketches are merged in groups of scan tasks first, so the last task gets
    few of them however many tasks there are.
    """
    groups = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")
    sketches = df.select(_never_empty(column).alias("_v"), groups).groupBy("_group").agg(
        F.hll_sketch_agg("_v", lg_k).alias("_sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return sketches.agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(alias))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_by(df: DataFrame, group: str, column: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``column`` values per ``group`` plus one overall row with ``group`` NULL.

    One pass: sketches per group and per set of scan tasks, merged to one per
    group, then the union of those for the overall row. The per-group table
    has one row per group value.
    """
    tasks = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_tasks")
    parts = df.select(group, _never_empty(column).alias("_v"), tasks).groupBy(group, "_tasks").agg(
        F.hll_sketch_agg("_v", lg_k).alias("_part")
    )
    per_group = parts.groupBy(group).agg(F.hll_union_agg("_part").alias("_sketch"))
    no_group = F.lit(None).cast(df.schema[group].dataType).alias(group)
    overall = per_group.agg(F.hll_union_agg("_sketch").alias("_sketch")).select(no_group, "_sketch")
    both = per_group.unionByName(overall)
    return both.select(group, F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("bigint").alias(alias))


def heavy_hitters(tokens: DataFrame, column: str = "token", tracked: int = 100_000, report_share: float = 0.00075) -> DataFrame:
    """Tokens whose estimated count is at least ``report_share`` of all tokens.

    With the defaults every token with a true share of at least 0.1 % is
    reported, none below 0.05 %, and each estimate is within 0.01 % of the
    number of tokens. Tokens and their number are counted in one pass. An
    empty table gives no rows.
    """
    groups = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")
    parts = tokens.select(F.col(column).alias("_token"), groups).groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(_token, {tracked})").alias("_part"), F.count(F.lit(1)).alias("_n")
    )
    # Grouped by a constant, because the sketches can't be combined when there are none.
    merged = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(_part, {tracked})").alias("_sketch"), F.sum("_n").alias("_total")
    )
    most = int(2 / report_share)  # more tokens than this can't reach the share, even if overestimated
    found = merged.select("_total", F.expr(f"inline(approx_top_k_estimate(_sketch, {most}))").alias("token", "n"))
    return found.where(F.col("n") >= F.lit(report_share) * F.col("_total")).select("token", F.col("n").cast("bigint").alias("n"))
