"""Hard negatives: close vectors of another label, for every anchor and each of its positives.

Vectors are rounded to whole numbers, so that scores are exact and every run gives
the same ranks. Anchors and candidates are dealt into the cells of a grid. A cell's
scores are one matrix product, by Strassen's recursion on 64-bit integers. It keeps
the best few rows for each anchor only, and those of all cells are merged.

The first pass finds the positives, within each label. The second finds, for each
positive, the best rows of other labels in the window that its score sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.sinks.checkpoints import checkpointed

#: Tiles with a side of at most so many numbers are multiplied directly.
TILE_SIDE = 32
#: Anchors and candidates in a cell, at most (about).
CELL_ANCHORS, CELL_CANDIDATES = 16384, 65536
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 21

_WORST = -(2**63) + 1


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for matrices of 64-bit integers, with seven products of half the size for eight.

    Odd sides are padded with zeros. Additions that leave 64 bits on the way wrap around
    and cancel out, so the result is exact if it fits.
    """
    rows, inner, columns = len(a), a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= TILE_SIDE:
        return np.einsum("ik,jk->ij", a, np.ascontiguousarray(b.T))
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    both = multiply(a11 + a22, b11 + b22)
    low_left = multiply(a21 + a22, b11)
    high_right = multiply(a11, b12 - b22)
    low_right = multiply(a22, b21 - b11)
    high_left = multiply(a11 + a12, b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + low_right - high_left + multiply(a12 - a22, b21 + b22)
    out[:r, c:] = high_right + high_left
    out[r:, :c] = low_left + low_right
    out[r:, c:] = both - low_left + high_right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones end with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(numbers * scale)
    longest = np.square(out.astype(float)).sum(1).max(initial=0)
    if longest >= 2.0**62:
        raise ValueError("a vector is too long for scores of 64 bits")
    return out


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest scores of every row; among equal ones the first columns."""
    if scores.shape[1] > count:
        least = np.partition(scores, scores.shape[1] - count, axis=1)[:, -count]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > _WORST))
    else:
        row, column = np.nonzero(scores > _WORST)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _slices(anchors: int, candidates: int):
    step = max(1, SCORES_AT_ONCE // max(1, candidates))
    return [slice(i, i + step) for i in range(0, anchors, step)]


def _padded(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _positives(anchors: pa.Table, candidates: pa.Table, scale: float, count: int) -> pa.Table:
    """The best ``count`` candidates of each anchor's own label in one cell."""
    candidates = candidates.sort_by("vec_id")
    a, b = _padded(_matrix(anchors["vector"], scale), _matrix(candidates["vector"], scale))
    names, others = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    labels, other_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    found = [(names[:0], others[:0], others[:0])]
    for label in np.intersect1d(labels, other_labels):
        mine, theirs = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        for part in _slices(len(mine), len(theirs)):
            scores = multiply(a[mine[part]], b[theirs].T)
            scores[names[mine[part]][:, None] == others[theirs]] = _WORST
            row, column = _best(scores, count)
            found.append((names[mine[part][row]], others[theirs[column]], scores[row, column]))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))


def _negatives(anchors: pa.Table, candidates: pa.Table, scale: float, count: int, low: int, high: int) -> pa.Table:
    """The best ``count`` candidates of other labels in the window of each positive in one cell."""
    candidates = candidates.sort_by("vec_id")
    a, b = _padded(_matrix(anchors["vector"], scale), _matrix(candidates["vector"], scale))
    names, others = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    labels, other_labels = anchors["label"].to_numpy(), candidates["label"].to_numpy()
    sizes = anchors["positives"].combine_chunks().value_lengths().to_numpy()
    positives = anchors["positives"].combine_chunks().flatten()
    ids, limits = (positives.field(f).to_numpy() for f in ("positive_id", "positive_score"))
    begin = np.cumsum(sizes) - sizes
    found = [(names[:0], ids[:0], limits[:0], others[:0], others[:0])]
    for part in _slices(len(names), len(others)):
        scores = multiply(a[part], b.T)
        scores[labels[part][:, None] == other_labels] = _WORST
        for k in range(sizes[part].max(initial=0)):
            have = np.flatnonzero(sizes[part] > k)
            positive = begin[part][have] + k
            # Whole numbers, so that score * 100 can't leave 64 bits: ceil(low * p / 100) <= score <= floor(high * p / 100).
            least = np.array([-(-low * p // 100) for p in limits[positive].tolist()], np.int64)[:, None]
            most = np.array([high * p // 100 for p in limits[positive].tolist()], np.int64)[:, None]
            inside = scores[have]
            row, column = _best(np.where((inside >= least) & (inside <= most), inside, _WORST), count)
            at = positive[row]
            found.append((names[part][have[row]], ids[at], limits[at], others[column], inside[row, column]))
    columns = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return pa.table(dict(zip(columns, map(np.concatenate, zip(*found)))))


def _grid(anchors: DataFrame, candidates: DataFrame, rows: int, columns: int):
    """Both sides dealt into ``rows * columns`` cells, in which each anchor meets each candidate once."""

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    left = dealt(anchors, "row", rows, "column", columns)
    right = dealt(candidates, "column", columns, "row", rows)
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))


def _leading(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    """The ``count`` best rows of every key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256.0
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for ``(vec_id, label, embedding)``.

    A score is the inner product of two vectors whose numbers are rounded down to whole
    ones after multiplying by ``scale``; the smaller ``vec_id`` wins ties. An anchor (a row for
    which ``is_anchor`` holds) has as positives the first ``positives`` other rows of its
    label. Each gets the first ``negatives`` rows of other labels that score
    from ``low`` to ``high`` percent of the positive.

    Rows with a NULL id, label or vector, or with a NULL or infinite number or NaN in it, take no
    part. Rows that repeat an id are one vector, the least of them. Missing numbers of
    shorter vectors are 0. Vectors so long that a score may leave 64 bits fail the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    )
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), "is_anchor")).alias("row")
    )
    rows = checkpointed(single.select("vec_id", "row.*"))
    anchors, candidates = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    n_anchors, n_candidates = anchors.count(), rows.count()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    height = -(-n_anchors // CELL_ANCHORS) or 1
    width = max(-(-n_candidates // CELL_CANDIDATES), min(tasks, n_candidates // 4096), 1)

    def closest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _positives(left, right, scale, positives)

    def in_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        return _negatives(left, right, scale, negatives, low, high)

    near = _grid(anchors, candidates, height, width).applyInArrow(closest, "anchor_id long, positive_id long, positive_score long")
    near = _leading(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    seeking = checkpointed(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    found = _grid(seeking, candidates, height, width).applyInArrow(
        in_windows, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = _leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
