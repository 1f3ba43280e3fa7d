"""Property tests: counts add up, and results do not depend on how input is partitioned."""

from __future__ import annotations

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linework.functions.text import WHITESPACE
from linework.operators import aggregates, ordering, tokens

LINE = st.text(alphabet=" \t\x0b\x0cabAB,hé", max_size=12)


def model_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = re.split("[" + re.escape(WHITESPACE) + "]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, max_size=30), st.integers(min_value=1, max_value=9))
def test_word_count_matches_model_under_any_partitioning(spark, lines, partitions):
    df = spark.createDataFrame([(s,) for s in lines], "line string").repartition(partitions)
    got = {r.token: r.n for r in tokens.word_count(df).collect()}
    expected = collections.Counter(t for s in lines for t in model_tokens(s))
    assert got == dict(expected)
    assert sum(got.values()) == sum(len(model_tokens(s)) for s in lines)


PAIR = st.tuples(st.integers(min_value=-3, max_value=3), st.sampled_from([-(2**63), -1, 0, 2**32, 2**32 + 1, 2**63 - 1]))


@settings(max_examples=10, deadline=None)
@given(st.lists(PAIR, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_minima_sorts_and_positions_match_models(spark, pairs, partitions):
    rows = [("f", i, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, first bigint, second bigint").repartition(partitions)
    minima = {r.first: r.min_second for r in aggregates.group_min(df).collect()}
    assert minima == {a: min(b for x, b in pairs if x == a) for a, _ in pairs}
    assert [tuple(r) for r in ordering.sort_distinct(df, ["first", "second"]).collect()] == sorted(set(pairs))
    positions = sorted(tuple(r) for r in ordering.secondary_sort(df, "first", "second", ("file_name", "line_no")).collect())
    expected = []
    for a in sorted({a for a, _ in pairs}):
        for pos, b in enumerate(sorted(b for x, b in pairs if x == a), start=1):
            expected.append((a, pos, b))
    assert positions == sorted(expected)


FIELD = st.sampled_from(["", "7", "+7", "-0", "007", " 7", "7 ", "7.0", "1e3", "0x1F", "７", "-", "NaN",
                         "9223372036854775807", "9223372036854775808", "-9223372036854775808", "a\x0bb", "s"])


def model_reason(line: str, width: int, numeric: list[int]) -> str | None:
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if line == "":
        fields = [""]
    if len(fields) < width:
        return "too_few_fields"
    for pos in numeric:
        text = fields[pos]
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            return "bad_number"
    return None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=12), min_size=1, max_size=40))
def test_traffic_validation_matches_model(spark, rows):
    from linework.operators import records

    lines = ["\t".join(fields) for fields in rows]
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.reason, r.subscriber, r.up_packets, r.down_payload) for r in records.parse_lines(df, records.TRAFFIC).collect()}
    for i, line in enumerate(lines):
        reason = model_reason(line, 10, [6, 7, 8, 9])
        assert got[i][0] == reason, (line, got[i])
        if reason is None:
            fields = line.split("\t")
            assert got[i][1:] == (fields[1], int(fields[6]), int(fields[9]))


KV_LINE = st.text(alphabet="ab \t#", max_size=10)


@settings(max_examples=10, deadline=None)
@given(st.lists(KV_LINE, min_size=1, max_size=40))
def test_key_value_split_matches_partition(spark, lines):
    from linework.operators import tokens as token_ops

    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.key, r.value) for r in token_ops.key_value_split(df).collect()}
    assert got == {i: (s.partition("\t")[0], s.partition("\t")[2]) for i, s in enumerate(lines)}
