"""Hard negatives against plain loops over all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain_negatives(rows, anchor):
    usable = {
        i: (label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1]))

    out = []
    for a in filter(anchor, usable):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        for p_score, p in [(-s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:5]:
            fitting = [(-s, b) for s, b in ranked if usable[b][0] != usable[a][0] and 30 * p_score <= -100 * s <= 90 * p_score]
            out += [(a, p, rank, n, p_score, n_score) for rank, (n_score, n) in enumerate(fitting[:10], 1)]
    return sorted(out)


def made_up_rows(count, numbers, seed):
    """Vectors around a few centres, coarse enough for many ties."""
    rng = random.Random(seed)
    centres = [[rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(numbers)] for _ in range(5)]
    return [(i, rng.randrange(3), [x + rng.choice([0.0, 0.0, 0.125]) for x in rng.choice(centres)]) for i in range(count)]


@pytest.mark.parametrize("cell", [16384, 7])
def test_ranks_match_plain_loops_over_any_grid(spark, monkeypatch, cell):
    monkeypatch.setattr(negatives, "CELL_ANCHORS", cell)
    monkeypatch.setattr(negatives, "CELL_CANDIDATES", 5 * cell)
    rows = made_up_rows(150, 40, 1) + [
        (500, None, [0.5] * 40), (510, 1, None), (520, 1, [None] * 40), (530, 1, [float("nan")] * 40),
        (540, 1, [float("inf")] * 40), (None, 1, [0.5] * 40), (550, 2, [0.0] * 40), (560, 1, [0.5] * 3), (570, 2, []),
    ]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_repeated_rows_are_one_vector_and_no_rows_give_none(spark):
    rows = made_up_rows(40, 4, 2)
    twice = spark.createDataFrame(rows + rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("vector", F.lit(2))
    got = negatives.hard_negatives(twice, F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i == 0)
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (64, 64, 64), (101, 67, 129), (0, 40, 5)])
def test_products_are_exact_even_where_sums_leave_64_bits(shape):
    rows, inner, columns = shape
    rng = np.random.default_rng(8)
    a, b = rng.integers(-(2**61), 2**61, (rows, inner)), rng.integers(-3, 4, (inner, columns))
    a[:, 1:] //= 2**10
    expected = (a.astype(object) @ b.astype(object)) if rows else np.zeros((0, columns), object)
    wrapped = (expected + 2**63) % 2**64 - 2**63
    assert negatives.multiply(a, b).tolist() == wrapped.tolist()
