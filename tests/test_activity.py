"""Sessions, peaks, running totals, quantiles and spelling suggestions against plain versions; all log lines are made up."""

from __future__ import annotations

import datetime
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linework.operators import search
from linework.operators.running import running_totals
from linework.operators.sessions import GAP_MS, peaks, sessions, slots
from linework.plans import activity
from linework.streaming import jobs
from linework.streaming import sessions as arriving


def plain_sessions(events):
    """``events`` of ``(key, time, amount)``."""
    by_key = defaultdict(list)
    for key, time, amount in events:
        by_key[key].append((time, amount))
    out = []
    for key, rows in by_key.items():
        rows.sort()
        for i, (time, amount) in enumerate(rows):
            if i == 0 or time - rows[i - 1][0] > GAP_MS:
                out.append([key, time, time, 0, 0])
            out[-1][2], out[-1][3], out[-1][4] = time, out[-1][3] + 1, out[-1][4] + amount
    return sorted(map(tuple, out))


def made_up_events(seed):
    rng = random.Random(seed)
    times = [rng.randrange(-40, 40) * GAP_MS // 4 + rng.choice([-1, 0, 1]) for _ in range(300)]
    events = [(rng.choice(["hot", "hot", "hot", "a", "b", ""]), t, rng.randrange(-9, 9)) for t in times]
    return events + [("ends", -(2**63), 1), ("ends", 2**63 - 1, 1), ("edge", -GAP_MS, 2**62), ("edge", 0, 2**62 - 1), ("far", 0, 0), ("far", GAP_MS + 1, 0)]


@pytest.mark.parametrize("seed", range(3))
def test_sessions_match_a_plain_scan(spark, seed):
    events = made_up_events(seed)
    df = spark.createDataFrame(events, "key string, report_ms long, amount long").repartition(5)
    got = sessions(slots(df, ["key"], ["amount"]), ["key"], ["amount"])
    assert sorted(map(tuple, got.collect())) == plain_sessions(events)


def test_a_session_sum_outside_64_bits_fails(spark):
    df = spark.createDataFrame([("a", 0, 2**62), ("a", GAP_MS, 2**62)], "key string, report_ms long, amount long")
    with pytest.raises(Exception, match="64-bit overflow"):
        sessions(slots(df, ["key"], ["amount"]), ["key"], ["amount"]).collect()


def test_peaks_match_counting_at_every_start(spark):
    rng = random.Random(4)
    spans = [(rng.choice("xxxy"), t, t + rng.choice([0, 1, 5, 30])) for t in (rng.randrange(-50, 50) for _ in range(200))]
    spans += [("z", -(2**63), 2**63 - 1), ("z", 2**63 - 1, 2**63 - 1)]
    got = peaks(spark.createDataFrame(spans, "host string, started_ms long, ended_ms long"), "host")
    expected = []
    for host in "xyz":
        mine = [(a, b) for h, a, b in spans if h == host]
        peak, at = max((sum(a <= t <= b for a, b in mine), -t) for t, _ in mine)
        expected.append((host, len(mine), peak, -at))
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_running_totals_over_any_ranges(spark, partitions):
    values = random.Random(7).choices(range(-5, 9), k=120)
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int").repartition(4)
    got = running_totals(df, [F.desc("i")], {"sum": F.col("v"), "place": F.lit(1)}, partitions).collect()
    assert {r.i: (r["sum"], r.place) for r in got} == {i: (sum(values[i:]), len(values) - i) for i in range(len(values))}
    assert running_totals(df.limit(0), [F.col("i")], {"sum": F.col("v")}).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_quantiles_stay_within_half_a_percent(spark, data_root, workdir, scale):
    kept = f"{workdir}/summaries"
    rows = activity.traffic_payload_quantiles(spark, f"{data_root}/{scale}", summaries=kept, quarantine=f"{workdir}/bad").collect()
    lines = activity.valid_lines(spark, f"{data_root}/{scale}", activity.records.TRAFFIC_HOSTS)
    payloads = defaultdict(list)
    for arrived, payload in lines.select("arrived_at", F.col("up_payload") + F.col("down_payload")).collect():
        day = arrived.astimezone(datetime.timezone.utc).date() if arrived.tzinfo else arrived.date()
        payloads["day", day].append(payload)
        payloads["month", day.replace(day=1)].append(payload)
    assert {(r.period, r.starts) for r in rows} == set(payloads) and len(rows) == len(payloads)
    for r in rows:
        found = payloads[r.period, r.starts]
        assert r.lines == len(found) and r.median <= r.p95 <= r.p99
        for q, v in ((0.5, r.median), (0.95, r.p95), (0.99, r.p99)):
            assert v in found
            assert sum(x < v for x in found) <= (q + 0.005) * len(found)
            assert sum(x <= v for x in found) >= (q - 0.005) * len(found)
    assert spark.read.parquet(kept).count() == sum(r.period == "day" for r in rows)


def test_suggestions_match_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 4))) for _ in range(150)} | {"x" * 100, "x" * 101, "x" * 99 + "y", "ab", "ba"}
    counts = {w: rng.randint(1, 12) for w in sorted(words)}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = []
    for a, n in counts.items():
        best = min(((-m, b.encode(), b) for b, m in counts.items() if m > n and near(a, b)), default=None)
        if best:
            expected.append((a, n, best[2], -best[0]))
    got = search.suggestions(spark.createDataFrame(list(counts.items()), "token string, n long"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def log_rows(name, times, arrived_ms):
    """Made-up log lines of one subscriber, the last of them invalid."""
    arrived = datetime.datetime.fromtimestamp(arrived_ms / 1000, datetime.timezone.utc)
    lines = ["\t".join([str(t), "s", "m", "m", "h", "x", "1", "1", "2", "3", "200"]) for t in times] + ["#end"]
    return [(name, i, line, arrived) for i, line in enumerate(lines)]


def test_late_lines_join_sessions_across_restarts_and_snapshots(spark, workdir, monkeypatch):
    monkeypatch.setattr(arriving, "COMPACT_EVERY", 2)
    root, landing, checkpoint = (os.path.join(workdir, p) for p in ("table", "landing", "checkpoint"))
    day, slot = 86_400_000, GAP_MS
    start = 20_000 * day
    files = [
        ([start, start + 2 * slot], start + slot),  # two sessions at first
        ([start + 5 * slot], start + day),
        ([start + slot], start + 3 * day),  # late: joins the two
        ([start + 5 * slot + 1], start + 5 * slot + 1 + day),  # exactly a day is not late
    ]
    events = Counter()
    for phase, (times, arrived) in enumerate(files):
        rows = spark.createDataFrame(log_rows(f"f{phase}", times, arrived), jobs.TRAFFIC_SCHEMA)
        rows.write.parquet(f"{landing}/{phase}")
        stream = jobs.line_stream(spark, f"{landing}/*", jobs.TRAFFIC_SCHEMA)
        jobs.await_all(arriving.start_subscriber_sessions(stream, checkpoint, root))
        events.update(times)
        got = arriving.current_subscriber_sessions(spark, root).drop("late_lines", "down_payload").collect()
        assert sorted(map(tuple, got)) == plain_sessions([("s", t, 2) for t in events.elements()])
    assert [r.late_lines for r in arriving.current_subscriber_sessions(spark, root).orderBy("started_ms").collect()] == [1, 0]
    assert [(r.file_name, r.report_ms) for r in arriving.late_lines(spark, root).collect()] == [("f2", start + slot)]
    assert spark.read.parquet(f"{root}/quarantine").count() == len(files)


def test_a_batch_keeps_only_what_its_tables_need(spark, workdir, monkeypatch):
    kept, write = set(), arriving.write_batch

    def traced(rows, *where):
        cached = rows._jdf.queryExecution().withCachedData().toString()
        kept.update(re.findall(r"\w+(?=#)", re.search(r"InMemoryRelation \[(.*?)\]", cached)[1]))
        write(rows, *where)

    monkeypatch.setattr(arriving, "write_batch", traced)
    spark.createDataFrame(log_rows("f", [0, 1], 5), jobs.TRAFFIC_SCHEMA).write.parquet(f"{workdir}/landing")
    stream = jobs.line_stream(spark, f"{workdir}/landing", jobs.TRAFFIC_SCHEMA)
    jobs.await_all(arriving.start_subscriber_sessions(stream, f"{workdir}/checkpoint", f"{workdir}/table"))
    assert kept == {"file_name", "line_no", "arrived_at", "subscriber", "report_ms", "up_payload", "down_payload", "reason", "line", "late_lines"}
    bad = spark.read.parquet(f"{workdir}/table/quarantine").select("file_name", "line_no", "line", "reason").collect()
    assert [tuple(r) for r in bad] == [("f", 2, "#end", "too_few_fields")]


def test_sessions_before_the_first_batch_are_empty(spark, workdir):
    assert arriving.current_subscriber_sessions(spark, workdir + "/none").count() == 0
