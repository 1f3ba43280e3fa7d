"""Streaming jobs: restarts neither lose nor repeat input; replays are idempotent."""

from __future__ import annotations

import datetime
import os

import pytest

from linework.operators import tokens
from linework.plans import traffic
from linework.streaming import jobs, upsert
from linework.streaming.changelog import read_changes


def land(spark, rows, landing, phase, schema=jobs.LINE_SCHEMA):
    path = os.path.join(landing, f"phase-{phase}")
    spark.createDataFrame(rows, schema).repartition(2, "file_name").write.parquet(path)


def run(spark, landing, start, schema=jobs.LINE_SCHEMA):
    stream = jobs.line_stream(spark, os.path.join(landing, "*"), schema, max_files_per_trigger=1)
    jobs.await_all(start(stream))


def word_rows(prefix, lines):
    return [(f"{prefix}-{i % 3}.txt", i, line) for i, line in enumerate(lines)]


def test_word_count_survives_a_restart(spark, workdir):
    landing, ckpt, table = (os.path.join(workdir, p) for p in ("landing", "ckpt", "counts"))
    first = word_rows("a", ["the cat", "the  dog", "", "hello hello"])
    second = word_rows("b", ["the end", "\t", "cat"])
    land(spark, first, landing, 0)
    run(spark, landing, lambda s: jobs.start_word_count(s, ckpt, table))
    land(spark, second, landing, 1)
    run(spark, landing, lambda s: jobs.start_word_count(s, ckpt, table))
    run(spark, landing, lambda s: jobs.start_word_count(s, ckpt, table))  # nothing new: nothing changes
    got = {r.token: r.n for r in jobs.current_word_count(spark, table).collect()}
    batch = spark.createDataFrame(first + second, jobs.LINE_SCHEMA)
    assert got == {r.token: r.n for r in tokens.word_count(batch).collect()}


def test_needle_count_and_unpivot_stream(spark, workdir):
    landing, ckpt, table, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "count", "rows"))
    # Made-up lines around the word hello.
    land(spark, word_rows("a", ["hello", "Hello", "shellow hello"]), landing, 0)
    run(spark, landing, lambda s: jobs.start_needle_line_count(s, ckpt, table))
    land(spark, word_rows("b", ["no", "hellohello"]), landing, 1)
    run(spark, landing, lambda s: jobs.start_needle_line_count(s, ckpt, table))
    assert jobs.current_needle_line_count(spark, table).first().lines == 3

    kv_landing, kv_ckpt = os.path.join(workdir, "kv"), os.path.join(workdir, "kv_ckpt")
    land(spark, word_rows("k", ["a\tb\tc", "solo"]), kv_landing, 0)
    run(spark, kv_landing, lambda s: jobs.start_key_value_unpivot(s, kv_ckpt, out))
    land(spark, word_rows("l", ["", "k\t"]), kv_landing, 1)
    run(spark, kv_landing, lambda s: jobs.start_key_value_unpivot(s, kv_ckpt, out))
    got = sorted(r.token for r in spark.read.parquet(out).collect())
    assert got == sorted(["a", "b\tc", "solo", "", "", "", "k", ""])


def test_changelog_replay_rewrites_the_same_batch(spark, workdir):
    from linework.streaming.changelog import read_current, write_batch

    table = os.path.join(workdir, "t")
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "token string, n bigint"), 0, table)
    write_batch(spark.createDataFrame([("a", 5)], "token string, n bigint"), 1, table)
    write_batch(spark.createDataFrame([("a", 5)], "token string, n bigint"), 1, table)
    assert read_changes(spark, table).count() == 3
    assert sorted(tuple(r) for r in read_current(spark, table, ["token"]).collect()) == [("a", 5), ("b", 2)]


def test_snapshots_keep_the_current_view_and_bound_what_is_read(spark, workdir):
    from linework.streaming.changelog import changelog_writer, compact, read_current

    table = os.path.join(workdir, "t")
    write = changelog_writer(table, ["token"], compact_every=2)
    history = [[("a", 1), ("b", 2)], [("a", 5)], [("c", 1)], [("b", 9)], [("a", 6)]]
    expected = {}
    for batch_id, rows in enumerate(history):
        write(spark.createDataFrame(rows, "token string, n bigint"), batch_id)
        expected.update(dict(rows))
        assert {r.token: r.n for r in read_current(spark, table, ["token"]).collect()} == expected
    # Snapshots were taken after batches 2 and 4; a replay of batch 4 rewrites the same snapshot.
    snapshots = spark.read.parquet(os.path.join(table, "_snapshots"))
    assert sorted({r.upto for r in snapshots.collect()}) == [2, 4]
    assert compact(spark, table, ["token"], upto=4) == 4
    assert {r.token: r.n for r in read_current(spark, table, ["token"]).collect()} == expected
    assert read_changes(spark, table).count() == 6


def test_global_changelog_with_snapshots(spark, workdir):
    from linework.streaming.changelog import changelog_writer, read_current

    table = os.path.join(workdir, "g")
    write = changelog_writer(table, [], compact_every=1)
    for batch_id, lines in enumerate([3, 5, 8]):
        write(spark.createDataFrame([(lines,)], "lines bigint"), batch_id)
    assert read_current(spark, table, []).first().lines == 8


def traffic_rows(file_name, lines, day):
    when = datetime.datetime(2026, 3, day, 1, 0)
    return [(file_name, i, line, when) for i, line in enumerate(lines)]


def log_line(subscriber, a, b, c, d):
    return "\t".join(["0", subscriber, "m", "m", "h", "s", str(a), str(b), str(c), str(d), "200"])


def test_upsert_ignores_redelivered_files_and_replays(spark, workdir):
    root, landing, ckpt = (os.path.join(workdir, p) for p in ("table", "landing", "ckpt"))
    f1 = traffic_rows("kpi/f1.log", [log_line("s1", 1, 1, 1, 1), log_line("s2", 2, 2, 2, 2), "#bad"], 1)
    f2 = traffic_rows("kpi/f2.log", [log_line("s1", 10, 10, 10, 10), log_line("s1", 10, 10, 10, 10)], 2)
    land(spark, f1 + f1, landing, 0, jobs.TRAFFIC_SCHEMA)  # the same file twice in one arrival
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    land(spark, f2 + f1, landing, 1, jobs.TRAFFIC_SCHEMA)  # f1 delivered again later
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    expected = {"s1": (21, 21, 21, 21), "s2": (2, 2, 2, 2)}
    assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == expected

    # Merging an applied batch once more changes nothing.
    batch = spark.read.parquet(os.path.join(landing, "phase-1"))
    upsert.merge_landed(spark, batch, root)
    assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == expected
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantined.count() == 1


def test_traffic_records_stream_splits_rows_once(spark, workdir):
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "validated"))
    rows = traffic_rows("kpi/a.log", [log_line("s1", 1, 2, 3, 4), "", log_line("s2", "x", 2, 3, 4)], 1)
    land(spark, rows[:2], landing, 0, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: jobs.start_traffic_records(s, ckpt, out), jobs.TRAFFIC_SCHEMA)
    land(spark, rows[2:], landing, 1, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: jobs.start_traffic_records(s, ckpt, out), jobs.TRAFFIC_SCHEMA)
    table = spark.read.parquet(out)
    assert sorted((r.outcome, r.line_no) for r in table.collect()) == [("quarantine", 1), ("quarantine", 2), ("record", 0)]
    assert set(traffic.RECORD_COLUMNS) <= set(table.columns)


def test_a_batch_that_crashes_after_writing_is_replayed_without_double_counting(spark, workdir):
    from linework.streaming.changelog import changelog_writer

    landing, ckpt, table = (os.path.join(workdir, p) for p in ("landing", "ckpt", "counts"))
    rows = word_rows("a", ["x y", "x"])
    land(spark, rows, landing, 0)
    write = changelog_writer(table)

    def crash_after_write(batch, batch_id):
        write(batch, batch_id)
        raise RuntimeError("simulated crash before the batch commits")

    def start(writer):
        stream = jobs.line_stream(spark, os.path.join(landing, "*"))
        return (
            tokens.word_count(stream).writeStream.outputMode("update").foreachBatch(writer)
            .option("checkpointLocation", os.path.join(ckpt, "changelog")).trigger(availableNow=True).start()
        )

    failed = start(crash_after_write)
    with pytest.raises(Exception):
        failed.awaitTermination()
    jobs.await_all([start(write)])
    land(spark, word_rows("b", ["y"]), landing, 1)
    jobs.await_all(jobs.start_word_count(jobs.line_stream(spark, os.path.join(landing, "*")), ckpt, table))
    assert {r.token: r.n for r in jobs.current_word_count(spark, table).collect()} == {"x": 2, "y": 2}


def test_batch_merges_without_a_stream_are_safe_to_rerun(spark, workdir):
    root = os.path.join(workdir, "table")
    f1 = spark.createDataFrame(traffic_rows("kpi/f1.log", [log_line("s1", 1, 1, 1, 1)], 1), jobs.TRAFFIC_SCHEMA)
    f2 = spark.createDataFrame(traffic_rows("kpi/f2.log", [log_line("s1", 2, 2, 2, 2)], 2), jobs.TRAFFIC_SCHEMA)
    assert upsert.merge_landed(spark, f1, root) == 0
    assert upsert.merge_landed(spark, f1, root) == 1
    assert upsert.merge_landed(spark, f2.unionByName(f1), root) == 2
    assert [tuple(r) for r in upsert.current_totals(spark, root).collect()] == [("s1", 3, 3, 3, 3)]


def test_upsert_recovers_from_a_crash_before_the_commit_row(spark, workdir, monkeypatch):
    root, landing, ckpt = (os.path.join(workdir, p) for p in ("table", "landing", "ckpt"))
    f1 = traffic_rows("kpi/f1.log", [log_line("s1", 1, 1, 1, 1)], 1)
    f2 = traffic_rows("kpi/f2.log", [log_line("s1", 5, 5, 5, 5), log_line("s2", 1, 1, 1, 1)], 2)
    land(spark, f1, landing, 0, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)

    real_write = upsert.write_batch

    def crash_on_commit(df, batch_id, table):
        if table.endswith("commits"):
            raise RuntimeError("simulated crash before the commit row")
        real_write(df, batch_id, table)

    land(spark, f2, landing, 1, jobs.TRAFFIC_SCHEMA)
    monkeypatch.setattr(upsert, "write_batch", crash_on_commit)
    with pytest.raises(Exception):
        run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == {"s1": (1, 1, 1, 1)}

    monkeypatch.setattr(upsert, "write_batch", real_write)
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    expected = {"s1": (6, 6, 6, 6), "s2": (1, 1, 1, 1)}
    assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == expected


@pytest.mark.parametrize("other", ["valid lines", "invalid lines"])
@pytest.mark.parametrize("failing", ["applied_lines", "commits"])
def test_a_version_that_failed_leaves_nothing_behind(spark, workdir, monkeypatch, failing, other):
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 1)
    root = os.path.join(workdir, "table")
    a, b = (spark.createDataFrame(traffic_rows(f"kpi/{n}.log", [log_line("s", v, v, v, v)], 1), jobs.TRAFFIC_SCHEMA) for n, v in (("a", 1), ("b", 10)))
    line = log_line("s", 100, 100, 100, 100) if other == "valid lines" else "#bad"
    c = spark.createDataFrame(traffic_rows("kpi/c.log", [line], 1), jobs.TRAFFIC_SCHEMA)
    upsert.merge_landed(spark, a, root)
    real_write = upsert.write_batch

    def crash(df, batch_id, table):
        if table.endswith(failing):
            raise RuntimeError("simulated crash")
        real_write(df, batch_id, table)

    monkeypatch.setattr(upsert, "write_batch", crash)
    with pytest.raises(RuntimeError):
        upsert.merge_landed(spark, b, root)
    monkeypatch.setattr(upsert, "write_batch", real_write)
    # Another file takes the version that failed; then the first one is merged again.
    more = 100 if other == "valid lines" else 0
    for batch, total in ((c, 1 + more), (b, 11 + more), (b, 11 + more)):
        upsert.merge_landed(spark, batch, root)
        assert [tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()] == [(total,) * 4]


def test_upsert_writes_only_touched_subscribers_and_snapshots(spark, workdir, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)
    root = os.path.join(workdir, "table")
    files = [
        traffic_rows(f"kpi/f{i}.log", [log_line(f"s{i % 3}", 1, 2, 3, 4), log_line("hot", i, i, i, i)], 1 + i % 5)
        for i in range(6)
    ]
    expected = {}
    for version, rows in enumerate(files):
        assert upsert.merge_landed(spark, spark.createDataFrame(rows, jobs.TRAFFIC_SCHEMA), root) == version
        i = version
        for sub, add in ((f"s{i % 3}", (1, 2, 3, 4)), ("hot", (i, i, i, i))):
            expected[sub] = tuple(a + b for a, b in zip(expected.get(sub, (0, 0, 0, 0)), add))
        assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == expected
    totals = os.path.join(root, "totals")
    assert spark.read.parquet(totals).filter("batch_id = 5").count() == 2
    assert sorted({r.upto for r in spark.read.parquet(os.path.join(totals, "_snapshots")).collect()}) == [2, 4]
    # Merging the last file once more leaves the totals unchanged.
    upsert.merge_landed(spark, spark.createDataFrame(files[5], jobs.TRAFFIC_SCHEMA), root)
    assert {r.subscriber: tuple(r)[1:] for r in upsert.current_totals(spark, root).collect()} == expected


def test_stream_join_waits_for_a_late_partner(spark, workdir):
    landing, ckpt, table, bad = (os.path.join(workdir, p) for p in ("landing", "ckpt", "cogroup", "bad"))
    # Made-up names and values.
    land(spark, [("in/file1-a.txt", 0, "7\tIlse"), ("in/file2-a.txt", 0, "8\t80"), ("in/file2-a.txt", 1, "x\t1")], landing, 0)
    run(spark, landing, lambda s: jobs.start_two_file_join(s, ckpt, table, bad))
    assert jobs.current_two_file_join_matched(spark, table).count() == 0
    land(spark, [("in/file2-b.txt", 0, "007\t70"), ("in/file1-b.txt", 0, "+8\tEmil")], landing, 1)
    run(spark, landing, lambda s: jobs.start_two_file_join(s, ckpt, table, bad))
    got = sorted(tuple(r) for r in jobs.current_two_file_join_matched(spark, table).collect())
    assert got == [(7, "Ilse", "70"), (8, "Emil", "80")]
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["bad_id"]


def test_stream_minima_and_two_source_weights(spark, workdir):
    landing, ckpt, table, bad = (os.path.join(workdir, p) for p in ("landing", "ckpt", "minima", "bad"))
    land(spark, [("p.txt", 0, "1\t5"), ("p.txt", 1, "2\t9"), ("p.txt", 2, "1\tx")], landing, 0)
    run(spark, landing, lambda s: jobs.start_group_min_second(s, ckpt, table, bad))
    land(spark, [("p.txt", 3, "1\t-4"), ("p.txt", 4, "2\t+10"), ("p.txt", 5, "1\t5")], landing, 1)
    run(spark, landing, lambda s: jobs.start_group_min_second(s, ckpt, table, bad))
    assert sorted(tuple(r) for r in jobs.current_group_min_second(spark, table).collect()) == [(1, -4), (2, 9)]

    kv, csv = os.path.join(workdir, "kv"), os.path.join(workdir, "csv")
    ckpt2, counts = os.path.join(workdir, "ckpt2"), os.path.join(workdir, "counts")
    for phase, (kv_rows, csv_rows) in enumerate([([("k", 0, "a\tb")], [("c", 0, "a,,b,")]), ([("k", 1, "solo")], [("c", 1, "")])]):
        land(spark, kv_rows, kv, phase)
        land(spark, csv_rows, csv, phase)
        streams = (jobs.line_stream(spark, os.path.join(kv, "*")), jobs.line_stream(spark, os.path.join(csv, "*")))
        jobs.await_all(jobs.start_token_count_two_sources(*streams, ckpt2, counts))
    got = {r.token: r.n for r in jobs.current_token_counts(spark, counts).collect()}
    assert got == {"a": 2, "b": 2, "": 3, "solo": 1}


def test_upsert_starting_with_a_batch_of_invalid_lines(spark, workdir):
    root = os.path.join(workdir, "table")
    bad = spark.createDataFrame(traffic_rows("kpi/bad.log", ["#header", ""], 1), jobs.TRAFFIC_SCHEMA)
    good = spark.createDataFrame(traffic_rows("kpi/good.log", [log_line("s1", 1, 1, 1, 1)], 2), jobs.TRAFFIC_SCHEMA)
    assert upsert.merge_landed(spark, bad, root) == 0
    assert upsert.current_totals(spark, root).count() == 0
    assert upsert.merge_landed(spark, good, root) == 1
    assert [tuple(r) for r in upsert.current_totals(spark, root).collect()] == [("s1", 1, 1, 1, 1)]


def test_current_views_of_tables_without_batches_are_empty(spark, workdir):
    missing = os.path.join(workdir, "never-written")
    assert jobs.current_word_count(spark, missing).count() == 0
    assert jobs.current_traffic_totals(spark, missing).columns == ["subscriber", "up_packets", "down_packets", "up_payload", "down_payload"]
    assert jobs.current_two_file_join_matched(spark, missing).count() == 0
    assert [tuple(r) for r in jobs.current_needle_line_count(spark, missing).collect()] == [(0,)]


def test_routed_export_of_the_running_totals(spark, workdir):
    from linework.operators import aggregates
    from linework.sinks.text import write_routed

    landing, ckpt, table, bad = (os.path.join(workdir, p) for p in ("landing", "ckpt", "totals", "bad"))
    rows = traffic_rows("kpi/a.log", [log_line("10000000001", 1, 2, 3, 4), log_line("0042", 5, 6, 7, 8),
                                      log_line("10000000001", 1, 1, 1, 1), "#x"], 1)
    land(spark, rows, landing, 0, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: jobs.start_traffic_totals(s, ckpt, table, bad), jobs.TRAFFIC_SCHEMA)
    out, expected_out = os.path.join(workdir, "routed"), os.path.join(workdir, "expected")
    jobs.export_traffic_totals_routed(spark, table, out)
    batch = spark.createDataFrame(rows, jobs.TRAFFIC_SCHEMA)
    totals = aggregates.traffic_totals(traffic.parse_traffic(batch).filter("reason IS NULL"))
    write_routed(totals.withColumn("bucket", aggregates.route_by_length("subscriber")), expected_out,
                 ["subscriber", *aggregates.TRAFFIC_MEASURES], route="bucket", order_by=["subscriber"])
    for bucket in (0, 1):
        got = [r.value for r in spark.read.text(os.path.join(out, f"bucket={bucket}")).collect()]
        assert got == [r.value for r in spark.read.text(os.path.join(expected_out, f"bucket={bucket}")).collect()]


def test_upsert_applies_every_line_once_across_parts_merges_and_checkpoints(spark, workdir):
    root, landing, ckpt = (os.path.join(workdir, p) for p in ("table", "landing", "ckpt"))
    # Made-up log lines; one file arrives in two parts.
    rows = traffic_rows("kpi/f1.log", [log_line("s1", n, n, n, n) for n in (1, 2, 4, 8)], 1)
    other = traffic_rows("kpi/f2.log", [log_line("s2", 5, 5, 5, 5)], 2)
    later = traffic_rows("kpi/f3.log", [log_line("s1", 100, 100, 100, 100)], 3)

    def totals():
        return {r.subscriber: r.up_packets for r in upsert.current_totals(spark, root).collect()}

    upsert.merge_landed(spark, spark.createDataFrame(other, jobs.TRAFFIC_SCHEMA), root)
    land(spark, rows[:2], landing, 0, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    assert totals() == {"s1": 3, "s2": 5}
    upsert.merge_landed(spark, spark.createDataFrame(rows[1:3], jobs.TRAFFIC_SCHEMA), root)
    land(spark, rows[2:], landing, 1, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt, root), jobs.TRAFFIC_SCHEMA)
    assert totals() == {"s1": 15, "s2": 5}
    land(spark, later, landing, 2, jobs.TRAFFIC_SCHEMA)
    run(spark, landing, lambda s: upsert.start_traffic_totals_upsert(s, ckpt + "-new", root), jobs.TRAFFIC_SCHEMA)
    assert totals() == {"s1": 115, "s2": 5}


def test_changelog_refuses_a_new_checkpoint_over_a_kept_table(spark, workdir):
    landing, ckpt, table = (os.path.join(workdir, p) for p in ("landing", "ckpt", "counts"))
    for phase in range(2):
        land(spark, word_rows(f"p{phase}", ["a b"]), landing, phase)
        run(spark, landing, lambda s: jobs.start_word_count(s, ckpt, table))
    with pytest.raises(Exception, match="new checkpoint"):
        run(spark, landing, lambda s: jobs.start_word_count(s, ckpt + "-new", table))
