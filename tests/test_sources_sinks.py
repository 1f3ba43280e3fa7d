"""Text files in and out: line numbering across splits, exact text output, overwrite guards."""

from __future__ import annotations

import os

import pytest

from linework.operators.batches import line_batches
from linework.sinks.text import OutputOverlapsInput, write_lines
from linework.sources.lines import read_text_lines
from oracle import physical_plan


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_lines_are_numbered_within_each_file_across_many_splits(spark, workdir):
    folder = os.path.join(workdir, "in")
    write_file(os.path.join(folder, "numbers.txt"), "".join(f"{i}\n" for i in range(20000)))
    write_file(os.path.join(folder, "sub dir", "small+one.txt"), "l0\nl1\nl2\n\nl4\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbers = [r for r in rows if r.file_name == "numbers.txt"]
    assert len(numbers) == 20000 and all(int(r.value) == r.line_no for r in numbers)
    small = sorted((r.line_no, r.value) for r in rows if r.file_name == "sub dir/small+one.txt")
    assert small == [(0, "l0"), (1, "l1"), (2, "l2"), (3, ""), (4, "l4")]


def test_equal_file_names_in_several_inputs_stay_apart(spark, workdir):
    for folder in "AB":
        write_file(os.path.join(workdir, folder, "sub", "x.txt"), f"{folder}0\n{folder}1\n")

    def names(paths):
        return {(r.file_name, r.line_no, r.value) for r in read_text_lines(spark, paths).collect()}

    both = {(f"{f}/sub/x.txt", i, f"{f}{i}") for f in "AB" for i in range(2)}
    a, b = os.path.join(workdir, "A"), os.path.join(workdir, "B")
    assert names([a, b]) == names([f"file://{a}", f"file:{b}"]) == names(f"{workdir}/*/sub/x.txt") == both
    relative = os.path.relpath(a)
    assert names(f"./{relative}") == names(f"{a}/sub/../") == {("sub/x.txt", i, f"A{i}") for i in range(2)}
    assert names(f"{a}/sub/x.txt") == {("x.txt", i, f"A{i}") for i in range(2)}


def test_line_batches_of_two(spark, workdir):
    path = os.path.join(workdir, "in", "a.txt")
    write_file(path, "l0\nl1\nl2\n\nl4\n")
    lines = read_text_lines(spark, [path]).withColumnRenamed("value", "line")
    got = sorted((r.line_no, r.batch) for r in line_batches(lines, 2).collect())
    assert got == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2)]


def test_crlf_and_blank_lines(spark, workdir):
    path = os.path.join(workdir, "in", "b.txt")
    write_file(path, "a\r\n\r\n b \n")
    rows = sorted((r.line_no, r.value) for r in read_text_lines(spark, path).collect())
    assert rows == [(0, "a"), (1, ""), (2, " b ")]


def test_write_lines_is_exact_ordered_and_replaces(spark, workdir):
    out = os.path.join(workdir, "out")
    df = spark.createDataFrame([("b", 2), ("", 1), ("a b", None), ("B", 3)], "token string, n bigint")
    write_lines(df, out, ["token", "n"], order_by=["token"])
    write_lines(df.limit(0).unionByName(df.filter("n = 3")), out, ["token", "n"], order_by=["token"])
    assert [r.value for r in spark.read.text(out).collect()] == ["B\t3"]
    write_lines(df, out, ["token", "n"], order_by=["token"])
    assert [r.value for r in spark.read.text(out).collect()] == ["\t1", "B\t3", "a b\tnull", "b\t2"]


def test_refuses_output_over_input(spark, workdir):
    folder = os.path.join(workdir, "data")
    write_file(os.path.join(folder, "x.txt"), "a\n")
    df = spark.read.text(folder)
    with pytest.raises(OutputOverlapsInput):
        write_lines(df, folder, ["value"])
    assert open(os.path.join(folder, "x.txt"), encoding="utf-8").read() == "a\n"


def test_read_delimited_strictness_and_policies(spark, workdir):
    from linework.operators.records import PAIRS
    from linework.sources.delimited import read_delimited, read_key_value

    good = os.path.join(workdir, "good", "pairs.txt")
    write_file(good, "+1\t02\n1\t2\textra\n")
    assert [tuple(r)[2:] for r in read_delimited(spark, good, PAIRS).collect()] == [(1, 2), (1, 2)]

    for bad_line in ["1", "1\t", "", "1\tx", "1\t2.0", "1\t 2", "1\t9223372036854775808"]:
        path = os.path.join(workdir, "bad", f"{abs(hash(bad_line))}.txt")
        write_file(path, "3\t4\n" + bad_line + "\n")
        with pytest.raises(Exception, match="malformed line 1"):
            read_delimited(spark, path, PAIRS).collect()
        assert [tuple(r)[2:] for r in read_delimited(spark, path, PAIRS, on_error="drop").collect()] == [(3, 4)]

    kv = os.path.join(workdir, "kv", "a.txt")
    write_file(kv, "a\tb\tc\nsolo\n\n\tv\nk\t\n")
    got = sorted((r.line_no, r.key, r.value) for r in read_key_value(spark, kv).collect())
    assert got == [(0, "a", "b\tc"), (1, "solo", ""), (2, "", ""), (3, "", "v"), (4, "k", "")]


def test_refuses_relative_output_over_input(spark, workdir, monkeypatch):
    folder = os.path.join(workdir, "rel data")
    write_file(os.path.join(folder, "x.txt"), "a\n")
    monkeypatch.chdir(workdir)
    with pytest.raises(OutputOverlapsInput):
        write_lines(spark.read.text(folder), "rel data", ["value"])


def test_line_numbers_without_the_split_broadcast(spark, workdir, monkeypatch):
    from linework.sources import lines as line_source

    folder = os.path.join(workdir, "in")
    write_file(os.path.join(folder, "n.txt"), "".join(f"{i}\n" for i in range(3000)))
    monkeypatch.setattr(line_source, "MAX_BROADCAST_SPLITS", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_text_lines(spark, folder)
        rows = df.collect()
        plan = physical_plan(df)
    finally:
        for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    assert "BroadcastHashJoin" not in plan
    assert len(rows) == 3000 and all(int(r.value) == r.line_no for r in rows)


def test_compressed_files_are_numbered_too(spark, workdir):
    import gzip

    folder = os.path.join(workdir, "gz")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.txt.gz"), "wt", encoding="utf-8", newline="") as handle:
        handle.write("".join(f"{i}\n" for i in range(5000)))
    write_file(os.path.join(folder, "b.txt"), "x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbers = [r for r in rows if r.file_name == "a.txt.gz"]
    assert len(numbers) == 5000 and all(int(r.value) == r.line_no for r in numbers)
    assert sorted((r.line_no, r.value) for r in rows if r.file_name == "b.txt") == [(0, "x"), (1, "y")]
