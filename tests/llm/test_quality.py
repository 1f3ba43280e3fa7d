"""Text statistics against a plain Python count, and both quality models on made-up and given labels."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.llm import quality, rules
from linework.llm.columns import whole_text
from linework.llm.queries import quality_rules, quality_scores
from linework.llm.statistics import text_statistics

WHITE = " \t\n\x0b\x0c\r"


def _plain(text):
    text = text or ""
    words = "".join(" " if c in WHITE else c for c in text).split(" ")
    words = [w for w in words if w]
    lines = ["".join(line) for line in text.split("\n") if line.strip(WHITE)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_statistics_match_python(documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b c d \x1f e", "x y\n x y\nx y\r\nx y", "la " * 3000, "é 😀\n" * 30]
    for _ in range(120):
        texts.append("".join(rng.choice(["a", "b", "É#"]) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randint(1, 60))))
    docs = documents(list(enumerate(texts)))
    rows = docs.select("doc_id", "text", text_statistics(whole_text()).alias("s")).collect()
    for row in rows:
        expected = _plain(row.text)
        assert {k: row.s[k] for k in expected} == expected, row.text


def test_rules_separate_made_up_samples(spark):
    rng = random.Random(1)
    rows = [(bool(a < 0.7 or b < 0.4), a, b) for a, b in ((rng.random(), rng.random()) for _ in range(3000))]
    samples = spark.createDataFrame(rows + [(None, 0.1, 0.2), (True, None, 0.3)], "keep boolean, a double, b double")
    learned = rules.learn(samples, ["a", "b"])
    assert learned and all(len(rule) <= 3 for rule in learned)
    judged = samples.dropna().select("keep", rules.caught_by(learned).alias("caught"))
    right = judged.where(F.col("keep") != F.col("caught")).count()
    assert right / len(rows) > 0.95


def test_rules_without_samples_reject_nothing(spark):
    empty = spark.createDataFrame([], "keep boolean, a double")
    assert rules.learn(empty, ["a"]) == []
    assert spark.range(2).select(rules.caught_by([]).alias("c")).collect() == [(False,), (False,)]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.floats(-2, 2), st.booleans()), min_size=1, max_size=60))
def test_isotonic_shares_rise(points):
    scores, labels = (np.array(x, float) for x in zip(*points))
    knots, shares = quality.isotonic(scores, labels)
    assert (np.diff(shares) > 0).all() and (np.diff(knots) >= 0).all()


def test_classifier_without_or_with_one_label(spark, documents):
    docs = documents([(1, None), (2, "some words"), (2, "some words"), (None, "")])
    none = spark.createDataFrame([], "x array<double>, label int")
    good = docs.select(quality.features(F.col("text")).alias("x"), F.lit(1).alias("label"))
    assert [r.score for r in docs.select(quality.score(F.col("text"), quality.train(none)).alias("score")).collect()] == [0.5] * 4
    assert [r.score for r in docs.select(quality.score(F.col("text"), quality.train(good)).alias("score")).collect()] == [1.0] * 4


def test_column_scores_equal_the_models(spark, documents):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["some", "Word", "#1", "x."], rng.integers(0, 60))) for _ in range(200)] + [None]
    docs = documents(list(enumerate(texts)))
    rows = docs.select("doc_id", "text", quality.features(F.col("text")).alias("x")).persist()
    model = quality.train(rows.select("x", (F.length("text") % 3 != 1).cast("int").alias("label")))
    assert len(model.knots) > 2
    got = rows.select("doc_id", "x", quality.score(F.col("text"), model).alias("score")).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in got], model.score(np.array([r.x for r in got])))
    assert np.allclose([r.score for r in got], [r.score for r in quality.score_ids(docs, model).orderBy("doc_id").collect()])


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropna().select("doc_id", "quality")
    scores = quality_scores(spark, tables).where("held_out").join(labels, "doc_id")
    assert scores.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    verdicts = quality_rules(spark, tables).where("NOT base_failed").join(labels, "doc_id")
    assert verdicts.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
