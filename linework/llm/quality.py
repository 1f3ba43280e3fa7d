"""Quality classifier: random Fourier features, ridge regression and isotonic calibration.

The features approximate a Gaussian kernel over a text's statistics, so a linear
fit on them bends like a kernel machine. Each partition of the training rows
adds up its part of the normal equations; the driver sums those few small
matrices and solves them. Scores are then calibrated to shares of good texts by
isotonic regression on labelled rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.columns import let, number_table
from linework.llm.statistics import text_shares, text_statistics

#: Parts in which the normal equations are summed; each sends one matrix to the driver.
TRAINING_PARTS = 8


@dataclass(frozen=True)
class Model:
    """Everything that scoring needs; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of the rows, with a constant one in front."""
        standard = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(x), 1)), waves])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.lift(x) @ self.weights, self.knots, self.shares), 0, 1)


def features(text: Column) -> Column:
    """The statistics of ``text`` that the classifier sees; NULL is read as empty."""

    def numbers(counts: Column) -> Column:
        return F.array(F.log1p(counts["n_words"]), *text_shares(counts).values())

    return let(text_statistics(F.coalesce(text, F.lit("")), repeats=False), numbers)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    size = len(model.phases) + 1
    total = np.zeros((size, size + 1))
    for batch in batches:
        if batch.num_rows:
            z = model.lift(_matrix(batch.column(0)))
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            total += z.T @ np.column_stack([z, y])
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of label 1 over the scores, by pooling neighbours that fall; one knot a pool."""
    pools: list[list[float]] = []  # sum of scores, sum of labels, rows
    for score, label in sorted(zip(scores.tolist(), labels.tolist())):
        pools.append([score, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def train(samples: DataFrame, waves: int = 256, ridge: float = 1e-3, width: float = 3.0, seed: int = 7) -> Model:
    """Fit the classifier to ``samples`` of ``(x, label)``: :func:`features`, and 1 for good texts or 0.

    The caller bounds the number of samples: a fifth of them is collected for the
    calibration. Rows with a NULL are left out. With labels of one kind only, or
    none, every text gets that kind's score, or 0.5.
    """
    rows = samples.select("x", F.col("label").cast("double").alias("label")).dropna()
    rows = rows.withColumn("fit", F.pmod(F.xxhash64("x"), F.lit(5)) > 0).persist()
    size = 1 + len(text_shares("counts"))
    moments = rows.agg(
        F.array(*[F.avg(F.get("x", F.lit(i))) for i in range(size)]).alias("mean"),
        F.array(*[F.stddev_pop(F.get("x", F.lit(i))) for i in range(size)]).alias("deviation"),
        F.avg("label").alias("share"),
    ).first()
    known = moments.share is not None
    rng = np.random.default_rng(seed)
    model = Model(
        np.array(moments.mean if known else [0.0] * size),
        np.maximum(np.array(moments.deviation if known else [1.0] * size), 1e-6),
        rng.normal(0, 1 / width, (size, waves)),
        rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1),
        np.array([0.0]),
        np.array([moments.share if known else 0.5]),
    )
    if not known or moments.share in (0.0, 1.0):
        rows.unpersist()
        return model
    parts = rows.where("fit").select("x", "label").repartition(TRAINING_PARTS)
    sums = parts.mapInArrow(partial(_normal_equations, model=model), "sums binary").collect()
    total = sum(np.frombuffer(r.sums).reshape(waves + 1, waves + 2) for r in sums)
    penalty = ridge * max(total[0, 0], 1.0) / waves * np.eye(waves + 1)
    penalty[0, 0] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    fitted = Model(**{**vars(model), "weights": weights})
    held = rows.where("NOT fit").select("x", "label").collect()
    rows.unpersist()
    if not held:
        return Model(**{**vars(fitted), "knots": np.array([0.0, 1.0]), "shares": np.array([0.0, 1.0])})
    raw = fitted.lift(np.array([r.x for r in held])) @ weights
    knots, shares = isotonic(raw, np.array([r.label for r in held]))
    return Model(**{**vars(fitted), "knots": knots, "shares": shares})


def _score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            scores = pa.array(model.score(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])


def score_ids(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the chance that its text is good, from 0 to 1.

    Only ids and statistics travel to the Python workers, which makes this the faster
    way where nothing else of a document is needed. Scores equal those of :func:`score`.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), features(F.col("text")).alias("x"))
    return rows.mapInArrow(partial(_score_batches, model=model), "doc_id long, score double")


def score(text: Column, model: Model) -> Column:
    """The chance that ``text`` is good, from 0 to 1: :meth:`Model.score` as a column expression.

    Rows never leave the JVM, so documents can be filtered by it whatever else they
    hold. NULL and empty texts get the score of a text whose statistics are all 0.
    """
    size, waves = model.frequencies.shape
    frequencies = number_table(model.frequencies.T.ravel())
    heights = number_table(model.weights[1:] * np.sqrt(2 / waves))
    phases, knots, shares = map(number_table, (model.phases, model.knots, model.shares))

    def standard(x: Column) -> Column:
        numbers = [(F.get(x, F.lit(i)) - float(m)) / float(s) for i, (m, s) in enumerate(zip(model.mean, model.scale))]
        return F.array(*[F.greatest(F.lit(-8.0), F.least(F.lit(8.0), n)) for n in numbers])

    def raw(z: Column) -> Column:
        def wave(total: Column, i: Column) -> Column:
            angle = sum((F.get(z, F.lit(j)) * F.get(frequencies, i * size + j) for j in range(size)), F.get(phases, i))
            return total + F.get(heights, i) * F.cos(angle)

        return F.aggregate(F.sequence(F.lit(0), F.lit(waves - 1)), F.lit(float(model.weights[0])), wave)

    def calibrated(value: Column) -> Column:
        def between(i: Column) -> Column:
            (low, high), (a, b) = ((F.get(t, i - 1), F.get(t, i)) for t in (knots, shares))
            return F.when(i == 0, b).when(i == len(model.knots), a).otherwise(a + (b - a) * (value - low) / (high - low))

        return let(F.size(F.filter(knots, lambda k: k <= value)), between)

    return let(let(let(features(text), standard), raw), calibrated)
