"""Minima, de-duplicating sorts and the skew-safe secondary sort."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from linework.operators import aggregates, ordering

PAIRS_GIVEN = [(3, 3), (3, 2), (3, 1), (2, 2), (2, 1), (1, 1)]
PAIRS_ADDED = [(10, 5), (2, 7), (2, 7), (2, 5), (-1, 7), (4294967298, 7)]


def pairs(spark, rows):
    return spark.createDataFrame(rows, "first bigint, second bigint")


def test_sort_distinct_ascending(spark):
    assert [tuple(r) for r in ordering.sort_distinct(pairs(spark, PAIRS_GIVEN), ["first", "second"]).collect()] == sorted(PAIRS_GIVEN)
    got = [tuple(r) for r in ordering.sort_distinct(pairs(spark, PAIRS_ADDED), ["first", "second"]).collect()]
    assert got == [(-1, 7), (2, 5), (2, 7), (10, 5), (4294967298, 7)]


def test_sort_distinct_descending_triples(spark):
    rows = [(3, 3, 3), (3, 2, 4), (3, 2, 6), (2, 2, 1), (2, 1, 2), (1, 1, 5)]
    df = spark.createDataFrame(rows + rows[:2], "first bigint, second bigint, third bigint")
    got = [tuple(r) for r in ordering.sort_distinct(df, ["first", "second", "third"], descending=True).collect()]
    assert got == [(3, 3, 3), (3, 2, 6), (3, 2, 4), (2, 2, 1), (2, 1, 2), (1, 1, 5)]


def test_group_minima(spark):
    given, added = pairs(spark, PAIRS_GIVEN), pairs(spark, PAIRS_ADDED)
    assert sorted(tuple(r) for r in aggregates.group_min(given).collect()) == [(1, 1), (2, 1), (3, 1)]
    assert sorted(tuple(r) for r in aggregates.group_min(added).collect()) == [(-1, 7), (2, 5), (10, 5), (4294967298, 7)]
    assert sorted(tuple(r) for r in aggregates.group_min_by_second(given).collect()) == [(1, 1), (2, 2), (3, 3)]
    assert sorted(tuple(r) for r in aggregates.group_min_by_second(added).collect()) == [(-1, 7), (2, 5)]


def brute_force_positions(df):
    w = Window.partitionBy("first").orderBy("second", "file_name", "line_no")
    return sorted(tuple(r) for r in df.select("first", F.row_number().over(w).cast("bigint").alias("position"), "second").collect())


def test_secondary_sort_matches_window_with_a_hot_group_over_many_partitions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        first = 1 if i % 3 == 0 else rng.randint(-5, 40)  # one group holds a third of the rows
        second = rng.choice([rng.randint(-(2**63), 2**63 - 1), rng.randint(0, 5)])
        rows.append(("f", i, first, second))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, first bigint, second bigint").repartition(13)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = sorted(tuple(r) for r in ordering.secondary_sort(df, "first", "second", ("file_name", "line_no")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == brute_force_positions(df)


def test_secondary_sort_keeps_duplicates(spark):
    df = spark.createDataFrame([("f", i, f, s) for i, (f, s) in enumerate(PAIRS_ADDED)], "file_name string, line_no bigint, first bigint, second bigint")
    got = sorted(tuple(r) for r in ordering.secondary_sort(df, "first", "second", ("file_name", "line_no")).collect())
    assert [r for r in got if r[0] == 2] == [(2, 1, 5), (2, 2, 7), (2, 3, 7)]


def test_secondary_sort_with_one_and_with_many_range_partitions(spark):
    rows = [("f", i, 1 if i % 2 else i % 7, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, first bigint, second bigint")
    expected = brute_force_positions(df)
    for parts in (1, 50, 400):
        got = sorted(tuple(r) for r in ordering.secondary_sort(df, "first", "second", ("file_name", "line_no"), partitions=parts).collect())
        assert got == expected, parts
