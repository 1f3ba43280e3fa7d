"""Outputs that would destroy inputs are refused, and results don't depend on row order or hidden settings."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from linework.functions import sum_or_fail
from linework.operators.ordering import secondary_sort
from linework.operators.sketches import approx_distinct, approx_distinct_by
from linework.plans import pairs, traffic, words
from linework.sinks.text import OutputOverlapsInput


def _copy(spark, data_root, workdir, table):
    folder = os.path.join(workdir, "tables")
    spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_jobs_refuse_to_replace_their_input(spark, data_root, workdir):
    tables = _copy(spark, data_root, workdir, "traffic_lines")
    before = spark.read.parquet(f"{tables}/traffic_lines.parquet").count()
    with pytest.raises(OutputOverlapsInput):
        traffic.traffic_records(spark, tables, output=tables)
    with pytest.raises(OutputOverlapsInput):
        traffic.traffic_totals(spark, tables, quarantine=tables)
    with pytest.raises(OutputOverlapsInput):
        traffic.traffic_totals(spark, tables, output=f"{workdir}/out", quarantine=f"{workdir}/out/bad")
    assert spark.read.parquet(f"{tables}/traffic_lines.parquet").count() == before
    assert not os.path.exists(f"{workdir}/out")


def test_sums_only_fail_when_the_total_overflows(spark):
    top = 2**63 - 1
    for values in itertools.permutations((top, 1, -5)):
        rows = spark.createDataFrame([(v,) for v in values], "v bigint").coalesce(1)
        assert rows.agg(sum_or_fail("v", "values")).first()[0] == top - 4
    with pytest.raises(Exception, match="overflow while summing values"):
        spark.createDataFrame([(top,), (1,)], "v bigint").agg(sum_or_fail("v", "values")).collect()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_does_not_depend_on_exchange_reuse(spark, reuse):
    rows = spark.range(3000).select((F.col("id") % 7 % 3).alias("g"), (F.col("id") * 37 % 1000).alias("v"), "id")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = secondary_sort(rows, "g", "v", tiebreak=("id",), partitions=13).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = []
    for g, group in itertools.groupby(sorted((r.g, r.v) for r in rows.collect()), key=lambda r: r[0]):
        expected += [(g, i, v) for i, (_, v) in enumerate(group, 1)]
    assert sorted(map(tuple, got)) == expected


def test_distinct_estimates_count_the_empty_string(spark):
    rows = spark.createDataFrame([("x", ""), ("x", "a"), ("y", ""), ("y", None)], "g string, v string")
    assert approx_distinct(rows, "v", "n").first().n == 2
    assert {r.g: r.n for r in approx_distinct_by(rows, "g", "v", "n").collect()} == {"x": 2, "y": 1, None: 2}


def test_needle_count_is_always_reported(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    counts = words.word_count_needle(spark, tables)
    counts.collect()
    assert counts.observation.get["needle_lines"] == words.needle_line_count(spark, tables).first().lines


def test_pairs_are_numbered_once_each(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    numbered = pairs.pairs_secondary_sort(spark, tables)
    assert numbered.count() == numbered.select("first", "position").distinct().count() > 0
