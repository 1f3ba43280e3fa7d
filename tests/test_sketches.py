"""Approximate aggregates: distinct counts within tolerance, heavy hitters within their bounds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linework.operators import sketches
from linework.plans import traffic, words
from linework.operators import tokens as token_ops
from linework.sources.lines import read_line_table


def test_approx_distinct_tokens_within_five_percent(spark, sf001):
    estimate = words.approx_distinct_tokens(spark, sf001).first().distinct_tokens
    exact = token_ops.explode_tokens(read_line_table(spark, sf001, "word_lines", ["line"])).distinct().count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_subscribers_per_day_within_five_percent(spark, sf001):
    got = {r.day: r.subscribers for r in traffic.approx_distinct_subscribers(spark, sf001).collect()}
    valid = traffic.parse_traffic(traffic.read_traffic(spark, sf001)).filter("reason IS NULL")
    per_day = valid.groupBy(sketches.utc_date("arrived_at").alias("day")).agg(F.countDistinct("subscriber").alias("n"))
    exact = {r.day: r.n for r in per_day.collect()}
    exact[None] = valid.select("subscriber").distinct().count()
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def check_heavy_hitters(result, exact, k_share=0.0001):
    total = sum(exact.values())
    reported = {r.token: r.n for r in result.collect()}
    for token, n in reported.items():
        assert abs(n - exact[token]) <= k_share * total
        assert exact[token] >= 0.0005 * total
    for token, c in exact.items():
        if c >= 0.001 * total:
            assert token in reported


def test_heavy_tokens_on_real_text(spark, sf001):
    toks = token_ops.explode_tokens(read_line_table(spark, sf001, "word_lines", ["line"]))
    exact = {r.token: r["count"] for r in toks.groupBy("token").count().collect()}
    check_heavy_hitters(words.approx_heavy_tokens(spark, sf001), exact)


def test_heavy_hitters_with_small_summaries_on_a_skewed_stream(spark):
    rng = random.Random(3)
    values = [f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(v,) for v in values], "token string").repartition(7)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    # 200 tracked tokens take a table of 512 entries, whose estimates may overcount by 3.5 / 512 of all tokens.
    result = sketches.heavy_hitters(df, tracked=200, report_share=0.01)
    total = len(values)
    error = 3.5 / 512 * total
    reported = {r.token: r.n for r in result.collect()}
    for token, n in reported.items():
        assert exact[token] <= n <= exact[token] + error
    for token, c in exact.items():
        if c >= 0.01 * total:
            assert token in reported


def test_heavy_hitters_with_empty_partitions(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "token string").repartition(20)
    got = {r.token: r.n for r in sketches.heavy_hitters(df, tracked=10, report_share=0.5).collect()}
    assert got == {"a": 2}


def test_distinct_estimates_of_empty_input_are_zero(spark):
    empty = spark.createDataFrame([], "day date, token string")
    assert sketches.approx_distinct(empty, "token", "n").first().n == 0
    assert sketches.heavy_hitters(empty).collect() == []
    rows = sketches.approx_distinct_by(empty, "day", "token", "n").collect()
    assert [(r.day, r.n) for r in rows] == [(None, 0)]
