"""Traffic log validation, totals, routing and the records/quarantine split."""

from __future__ import annotations

import datetime
import os

import pytest

from linework.operators import aggregates, records
from linework.plans import traffic
from linework.sinks.tables import read_outcome, write_outcomes
from linework.sinks.text import write_routed

# Made-up log rows in the log's layout: fields 0 and 2 to 5 are filler.
LOG = [
    ("10000000001", "1", "2", "100", "200"),
    ("10000000001", "3", "4", "300", "400"),
    ("0042", "5", "6", "50", "60"),
    ("abcdefghijk", "+7", "008", "70", "80"),
]


def log_lines(spark, rows, extra=()):
    lines = ["\t".join(["x", s, "x", "x", "x", "x", *m, "200"]) for s, *m in rows] + list(extra)
    when = datetime.datetime(2026, 3, 2, 6, 0)
    return spark.createDataFrame([("kpi/a.log", i, line, when) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string, arrived_at timestamp")


def totals_of(spark, df):
    valid = traffic.parse_traffic(df).filter("reason IS NULL")
    return {r.subscriber: tuple(r)[1:] for r in aggregates.traffic_totals(valid).collect()}


def test_totals_and_routing(spark, workdir):
    df = log_lines(spark, LOG)
    assert totals_of(spark, df) == {"10000000001": (4, 6, 400, 600), "0042": (5, 6, 50, 60), "abcdefghijk": (7, 8, 70, 80)}
    valid = traffic.parse_traffic(df).filter("reason IS NULL")
    totals = aggregates.traffic_totals(valid).withColumn("bucket", aggregates.route_by_length("subscriber"))
    out = os.path.join(workdir, "routed")
    write_routed(totals, out, list(traffic.TOTAL_COLUMNS), "bucket", ["subscriber"])
    bucket0 = [r.value for r in spark.read.text(os.path.join(out, "bucket=0")).collect()]
    assert bucket0 == ["10000000001\t4\t6\t400\t600", "abcdefghijk\t7\t8\t70\t80"]
    assert [r.value for r in spark.read.text(os.path.join(out, "bucket=1")).collect()] == ["0042\t5\t6\t50\t60"]
    back = traffic.read_traffic_bucket(spark, out, 0)
    assert sorted(tuple(r) for r in back.collect()) == [("10000000001", 4, 6, 400, 600), ("abcdefghijk", 7, 8, 70, 80)]


def test_validation_reasons(spark):
    extra = [
        "#header", "", "1\t2\t3",
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "3", "4"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "3", "4", "", ""]),
        "\t".join(["x", "s", "x", "x", "x", "x", " 1", "2", "3", "4", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1.5", "2", "3", "4", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "-", "3", "4", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "99999999999999999999", "4", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "3", "４", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "3", "", "y"]),
        "\t".join(["x", "s", "x", "x", "x", "x", "1", "2", "3", "4", "", "", ""]),
    ]
    df = log_lines(spark, [], extra)
    reasons = {r.line_no: r.reason for r in records.quarantined(traffic.parse_traffic(df)).collect()}
    # Lines 3, 4 and 11 keep ten fields once trailing empty fields are dropped.
    assert reasons == {0: "too_few_fields", 1: "too_few_fields", 2: "too_few_fields",
                       5: "bad_number", 6: "bad_number", 7: "bad_number", 8: "bad_number", 9: "bad_number",
                       10: "bad_number"}


def test_overflow_fails(spark):
    big = str(2**63 - 1)
    df = log_lines(spark, [("s", big, "1", "1", "1"), ("s", "1", "1", "1", "1")])
    with pytest.raises(Exception, match="overflow"):
        totals_of(spark, df)


def test_records_and_quarantine_hold_every_row_once(spark, workdir):
    df = log_lines(spark, LOG, extra=["#header", ""])
    parsed = traffic.parse_traffic(df)
    out = os.path.join(workdir, "validated")
    write_outcomes(parsed, out, traffic.RECORD_COLUMNS, traffic.QUARANTINE_COLUMNS)
    recs = read_outcome(spark, out, "record", traffic.RECORD_COLUMNS)
    bad = read_outcome(spark, out, "quarantine", traffic.QUARANTINE_COLUMNS)
    assert recs.count() == 4 and bad.count() == 2
    seen = sorted([r.line_no for r in recs.collect()] + [r.line_no for r in bad.collect()])
    assert seen == list(range(6))
