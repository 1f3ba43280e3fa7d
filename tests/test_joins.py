"""Path tagging, the two-file id join and the users-to-trades outer join."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from linework.operators import joins, records
from linework.plans.trades import join_users_trades

# Made-up names and values for a small join.
FILE1 = [("1", "Ines Okafor"), ("2", "Bo Lindqvist"), ("3", "Tamar Reyes")]
FILE2 = [("1", "310"), ("2", "27"), ("3", "604")]


def join_lines(spark, file1, file2, extra=()):
    rows = [("in/file1", i, f"{a}\t{b}") for i, (a, b) in enumerate(file1)]
    rows += [("in/file2", i, f"{a}\t{b}") for i, (a, b) in enumerate(file2)]
    rows += list(extra)
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def cogroup(lines):
    tagged = joins.tag_lines(lines)
    parsed = records.parse_lines(tagged, records.JOIN_INPUT, keep=("tag", "file_name", "line_no"))
    return joins.cogroup_payloads(parsed.filter("reason IS NULL"))


def names_values(df):
    return [(r.name, r.value) for r in df.orderBy("id").collect()]


def test_given_join(spark):
    result = joins.require_matched(cogroup(join_lines(spark, FILE1, FILE2)))
    assert names_values(result) == [("Ines Okafor", "310"), ("Bo Lindqvist", "27"), ("Tamar Reyes", "604")]


def test_numeric_ids_duplicates_and_markers(spark):
    file2 = [("01", "#310"), ("2", "27"), ("2", "28"), ("3", "604\tmore")]
    result = joins.require_matched(cogroup(join_lines(spark, FILE1, file2)))
    assert names_values(result) == [("Ines Okafor", "#310"), ("Bo Lindqvist", "28"), ("Tamar Reyes", "604")]


def test_unmatched_id_fails_naming_it_or_is_dropped(spark):
    lines = join_lines(spark, FILE1 + [("4", "solo")], FILE2)
    with pytest.raises(Exception, match="join id 4 has a name but no value"):
        joins.require_matched(cogroup(lines)).collect()
    assert names_values(joins.matched(cogroup(lines))) == [("Ines Okafor", "310"), ("Bo Lindqvist", "27"), ("Tamar Reyes", "604")]


def test_untagged_path_fails_naming_it(spark):
    lines = join_lines(spark, FILE1, FILE2, extra=[("in/other.txt", 0, "1\tx")])
    with pytest.raises(Exception, match="in/other.txt"):
        joins.tag_lines(lines).collect()


def test_later_tag_wins(spark):
    lines = spark.createDataFrame([("file1/file2.txt", 0, "1\tv")], "file_name string, line_no bigint, line string")
    assert joins.tag_lines(lines).first().tag == "file2"


def test_join_quarantine_reasons(spark):
    extra = [("in/file1", 10, "x1\tname"), ("in/file1", 11, "7\t"), ("in/file2", 12, " 7\t1"), ("in/file2", 13, "7.0\t1"), ("in/file2", 14, "")]
    lines = join_lines(spark, [], [], extra=extra)
    bad = records.quarantined(records.parse_lines(lines, records.JOIN_INPUT))
    assert {r.line_no: r.reason for r in bad.collect()} == {10: "bad_id", 11: "too_few_fields", 12: "bad_id", 13: "bad_id", 14: "too_few_fields"}


def test_every_user_and_every_traded_id_gets_one_row(spark):
    # Made up: each case is the users with an id, the trades with it, and the row that must come out.
    cases = {
        "40": (["Zoë Ayling"], [-15, 4, -2], ("Zoë Ayling", -13)),  # refunds outweigh trades
        "41": (["Zoë Ayling"], [], ("Zoë Ayling", 0)),  # a namesake who never traded
        "52": (["Bram", "bram", "Abel"], [600], ("bram", 600)),  # several names: the last in byte order
        "63": ([None], [1], (None, 1)),
        "040": ([], [77], ("", 77)),  # ids are compared as text
        "63 ": ([], [2, 2], ("", 4)),
    }
    users = [(int(i), name) for i, (names, _, _) in cases.items() for name in names] + [(None, "no id")]
    trades = [(i, amount) for i, (_, amounts, _) in cases.items() for amount in amounts]
    got = join_users_trades(
        spark.createDataFrame(users, "id int, name string"), spark.createDataFrame(trades, "id string, amount bigint")
    ).collect()
    assert {r.id: (r.name, r.total) for r in got} == {i: row for i, (_, _, row) in cases.items()}
    assert len(got) == len(cases)


def test_trade_sum_overflow_fails(spark):
    users = spark.createDataFrame([], "id int, name string")
    trades = spark.createDataFrame([("7", 2**63 - 1), ("7", 1)], "id string, amount bigint")
    with pytest.raises((PySparkException, AnalysisException, Exception), match="overflow"):
        join_users_trades(users, trades).collect()


def test_users_export_prints_null_and_keeps_every_row(spark, workdir):
    import os

    from linework.plans.trades import export_users

    # Made-up users, including a NULL name, a NULL id and a repeated id.
    users = spark.createDataFrame([(1, "Priya"), (5, None), (None, "x"), (1, "Priya\tB")], "id int, name string")
    out = os.path.join(workdir, "users")
    export_users(users, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(["1\tPriya", "5\tnull", "null\tx", "1\tPriya\tB"])


def test_untagged_path_fails_even_when_the_tag_is_not_selected(spark):
    lines = join_lines(spark, FILE1, FILE2, extra=[("in/other.txt", 0, "1\tx")])
    with pytest.raises(Exception, match="in/other.txt"):
        joins.tag_lines(lines).select("line_no").count()
