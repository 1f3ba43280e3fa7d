"""Near vectors against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linework.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def plain_links(rows, threshold=0.95):
    """Number of links and group of every id, by comparing all pairs."""
    ids = [i for i, _ in rows]
    numbers = max((len(v) for _, v in rows if v), default=0)
    unit = np.zeros((len(rows), numbers))
    for k, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            unit[k, : len(v)] = np.array(v, np.float32)
            unit[k] /= np.abs(unit[k]).max()
            unit[k] /= np.linalg.norm(unit[k])
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, 2**62).min(axis=1))
    return sorted((i, int(n), int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(axis=1), group))


def made_up_rows(clusters, size, seed, numbers=24):
    """Loose random vectors, and around some of them close copies at many distances."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(clusters, numbers))
    near = np.repeat(rows[: clusters // 8], size, axis=0)
    near = near + rng.normal(size=near.shape) * rng.uniform(0, 0.3, (len(near), 1))
    vectors = np.vstack([rows, near, near[: len(near) // 3], 2 * rows[:5]]).astype(np.float32)
    ids = rng.permutation(len(vectors)) * 10
    return [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 40)
    monkeypatch.setattr(neighbours, "PART_ROWS", 30)
    rows = made_up_rows(400, 12, 4)
    got = sorted(map(tuple, neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    expected = plain_links(rows)
    assert [r[0] for r in got] == [r[0] for r in expected]
    found, there = sum(r[1] for r in got), sum(r[1] for r in expected)
    assert 0.99 * there <= found <= there
    assert sum(a != b for a, b in zip(got, expected)) <= 0.02 * len(rows)


def test_odd_vectors_link_with_nothing(spark):
    rows = [
        (5, [1.0, 0.0]), (3, [3e38, 1e37]), (9, [1.0]), (1, None), (2, [0.0, 0.0]), (4, [1.0, None]),
        (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (10, [-1.0, 0.0]), (12, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("head", F.lit(1)).withColumn("copies", F.lit(1))
    assert sorted(map(tuple, neighbours.near_vectors(df).collect())) == plain_links(rows)


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [0.0, 1.0])]
    got = neighbours.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == [(4, 0, 4, True), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert neighbours.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
