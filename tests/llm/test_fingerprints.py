"""Sketches recover exactly the passages in which texts differ, and each document meets its successor."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linework.llm import fingerprints as fp
from linework.llm.columns import whole_text
from linework.sinks.checkpoints import checkpointed


def _text(rng, sentences):
    return " ".join(f"Sentence {rng.randrange(10**9)} here." for _ in range(sentences))


@pytest.mark.parametrize("size", [8, 64])
def test_difference_recovers_the_changed_passages(spark, size):
    rng = random.Random(size)
    rows = []
    for changed in (0, 1, 3, size // 2):
        a = [_text(rng, 1) for _ in range(100)]
        b = a[changed:] + [_text(rng, 1) for _ in range(changed)]
        rows.append((changed, "\n".join(a), "\n".join(b)))
    df = spark.createDataFrame(rows, "pair long, a string, b string")
    pairs = df.select("pair", fp.passages(F.col("a")).alias("a"), fp.passages(F.col("b")).alias("b"))
    found = {(r.pair, r.digest, r.n) for r in fp.differing(pairs.withColumn("size", F.lit(size))).collect()}
    expected = set()
    for r in pairs.collect():
        assert len(set(r.a) - set(r.b)) == r.pair
        expected |= {(r.pair, key, 1) for key in set(r.a) - set(r.b)}
        expected |= {(r.pair, key, -1) for key in set(r.b) - set(r.a)}
    assert found == expected


@pytest.mark.parametrize("cells", [fp.CELLS_PER_PASSAGE, (0.02, 1), (0.02, 0.03)])
def test_likeness_equals_the_share_of_common_passages(spark, monkeypatch, cells):
    """Also where the first sketch, or even the largest, is too small."""
    monkeypatch.setattr(fp, "CELLS_PER_PASSAGE", cells)
    monkeypatch.setattr(fp, "STORED_SIZE", 100)
    rng = random.Random(2)
    base = [_text(rng, 1) for _ in range(900)]
    texts = ["", "", "One.", "One.", "\n".join(base), "\n".join(base[:600]), "\n".join(base[:600] + base[-5:]), "x" * 5000]
    rows = [(i, text, texts[(i + 1) % len(texts)]) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "pair long, a string, b string")
    pairs = df.select("pair", fp.passages(F.col("a")).alias("a"), fp.passages(F.col("b")).alias("b"))
    found = {r.pair: r.likeness for r in fp.likeness(pairs).collect()}
    assert len(found) == len(texts)
    for r in pairs.collect():
        a, b = set(r.a), set(r.b)
        assert found[r.pair] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_each_comparison_shuffles_its_pairs_once(spark, monkeypatch):
    shuffles = []

    def kept(df):
        out = checkpointed(df)
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        shuffles.append(plan.count(" Exchange ") - plan.count("ReusedExchange"))
        return out

    monkeypatch.setattr(fp, "checkpointed", kept)
    monkeypatch.setattr(fp, "CELLS_PER_PASSAGE", (0.02, 1))
    a, b = (F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.xxhash64("pair", i, F.lit(side))) for side in "ab")
    pairs = spark.range(20).select(F.col("id").alias("pair")).select("pair", a.alias("a"), F.when(F.col("pair") < 5, b).otherwise(a).alias("b"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables of any size
    try:
        found = fp.likeness(pairs)
        assert {r.pair: r.likeness for r in found.collect()} == {i: float(i >= 5) for i in range(20)}
        assert shuffles == [1, 1]
        assert " Exchange " not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pairs_without_digests_or_with_null_numbers(spark):
    rows = [(None, [1, 2], [2, 3]), (1, [], []), (2, None, None), (3, [5], [])]
    found = fp.likeness(spark.createDataFrame(rows, "pair long, a array<bigint>, b array<bigint>")).collect()
    assert {r.pair: r.likeness for r in found} == {None: 1.0, 1: 1.0, 2: None, 3: 0.0}


def test_one_line_stays_like_its_half_edited_version(spark):
    rng = random.Random(3)
    kept, old, new = _text(rng, 4), _text(rng, 4), _text(rng, 4)
    df = spark.createDataFrame([(0, f"{kept} {old}", f"{kept} {new}")], "pair long, a string, b string")
    pairs = df.select("pair", fp.passages(F.col("a")).alias("a"), fp.passages(F.col("b")).alias("b"))
    assert fp.likeness(pairs).first().likeness == pytest.approx(4 / 12)


def test_equal_texts_have_equal_fingerprints(documents):
    docs = documents([(1, "One.\nTwo."), (2, "One.\nTwo."), (3, "One."), (4, None), (5, "")])
    rows = docs.orderBy("doc_id").select(fp.fingerprint(fp.passages(whole_text())).alias("f")).collect()
    one, same, other, null, empty = [r.f for r in rows]
    assert one == same != other and null == empty == ""


def test_next_document_over_many_slices(documents, monkeypatch):
    monkeypatch.setattr(fp, "SLICE_ROWS", 3)
    rng = random.Random(4)
    for extra in ([], [(None, "null id")]):
        ids = rng.sample(range(-1000, 10**6), 100)
        rows = [(i, f"text {i}") for i in ids] + [(ids[0], "text again")] + extra
        ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        expected = {b[1]: a[1] for a, b in zip(ordered[1:] + ordered[:1], ordered)}
        got = fp.with_next(documents(rows).select("doc_id", whole_text().alias("text")), ["text"]).collect()
        assert len(got) == len(rows)
        assert {r.text: r.next_text for r in got} == expected
    assert fp.with_next(documents([]), ["text"]).count() == 0
