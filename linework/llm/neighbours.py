"""Near copies among vectors, by a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random projection.
Vectors close to a median go to both sides, so few close pairs part at a split, and
several trees catch the rest. Only vectors that share a leaf are compared, by
their exact cosine; a group is all that links connect.

The splits are fitted to a bounded sample and every vector passes down the trees.
Vectors with the same numbers are joined beforehand and take part once. Pairs are
compared and counted inside the tasks: each leaves only the number of links and
one link that ties it to its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from linework.llm.columns import hash_sample
from linework.operators.groups import connected_groups
from linework.operators.skew import lookup
from linework.sinks.checkpoints import checkpointed

#: Different vectors on which the splits are fitted, at most (about).
SAMPLE_ROWS = 20_000
#: Vectors that a leaf should hold, and those compared in one go; larger leaves are cut into parts.
LEAF_ROWS, PART_ROWS = 512, 1024
#: Levels of a tree, at most; so there are no more than ``2 ** MAX_DEPTH`` leaves in it.
MAX_DEPTH = 12
#: Share of the pairs just at the threshold that the forest should bring together.
RECALL = 0.999


@dataclass(frozen=True)
class Forest:
    """Random directions, one for each level of each tree, and a border for every node."""

    directions: np.ndarray  # tree, number, level
    borders: np.ndarray  # tree, node; the children of node n are 2n and 2n + 1
    overlap: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf that each row reaches, by row and leaf."""
        rows, leaves = [], []
        for tree, (directions, borders) in enumerate(zip(self.directions, self.borders)):
            places = unit @ directions
            row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
            for level in range(directions.shape[1]):
                beyond = places[row, level] - borders[node]
                low, high = beyond <= self.overlap, beyond >= -self.overlap
                row, node = np.append(row[low], row[high]), np.append(2 * node[low], 2 * node[high] + 1)
            rows.append(row)
            leaves.append(node + (tree << (MAX_DEPTH + 1)))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors at length 1 in double precision; shorter ones end with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # keeps squares within range
    return out / np.sqrt(np.square(out).sum(axis=1, keepdims=True))


def plant(sample: np.ndarray, rows: int, threshold: float, seed: int = 17) -> Forest:
    """A forest for ``rows`` vectors, fitted to the unit vectors of ``sample``.

    The number of trees follows from the chance that two vectors whose cosine is just
    ``threshold`` part at a split.
    """
    numbers = sample.shape[1]
    depth = min(MAX_DEPTH, max(0, ceil(log(max(1, rows / LEAF_ROWS), 2))))
    apart = sqrt(max(0.0, 2 - 2 * threshold) / max(1, numbers))  # spread of a pair's distance along a direction
    rng = np.random.default_rng(seed)
    spread = float(np.std(sample @ rng.normal(0, 1 / sqrt(max(1, numbers)), (numbers, 16)))) if len(sample) else 1.0
    # With half the spread on each side, a sixth of it is left to part a pair, at the density of a median.
    parted = min(0.9, 0.167 * apart * 0.4 / max(spread, 1e-9))
    missed = 1 - (1 - parted) ** depth
    trees = 1 if missed <= 1 - RECALL else ceil(log(1 - RECALL) / log(missed))
    directions = rng.normal(0, 1 / sqrt(max(1, numbers)), (trees, numbers, depth))
    borders = np.zeros((trees, 2**depth))
    for tree in range(trees):
        places, node = sample @ directions[tree], np.ones(len(sample), np.int64)
        for level in range(depth):
            order = np.lexsort((places[:, level], node))
            found, begin, size = np.unique(node[order], return_index=True, return_counts=True)
            borders[tree, found] = places[order[begin + size // 2], level]
            node = 2 * node + (places[:, level] > borders[tree, node])
    return Forest(directions, borders, apart / 2)


def _route(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            unit = unit_rows(batch.column("vector"))
            row, leaf = forest.leaves(np.pad(unit, ((0, 0), (0, forest.directions.shape[1] - unit.shape[1]))))
            offsets = np.searchsorted(row, np.arange(len(unit) + 1)).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])


def _met_before(leaves: pa.Array, here: int) -> np.ndarray:
    """Which of the rows share a leaf before leaf ``here``."""
    owner = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
    leaf = leaves.flatten().to_numpy()
    earlier = leaf < here
    found, column = np.unique(leaf[earlier], return_inverse=True)
    matrix = np.zeros((len(leaves), len(found)), np.float32)
    matrix[owner[earlier], column] = 1
    return matrix @ matrix.T > 0


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """For the rows of a leaf that have links there: how many, and the least row each is tied to."""
    rows = rows.sort_by("head").combine_chunks()
    unit = unit_rows(rows["vector"].combine_chunks())
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if rows["left"][0] != rows["right"][0]:
        part = rows["part"].to_numpy()
        linked &= part[:, None] != part
    busy = np.flatnonzero(linked.any(axis=1))
    linked, rows = linked[np.ix_(busy, busy)], rows.take(busy)
    least = np.arange(len(busy))
    while True:
        new = np.minimum(least, np.where(linked, least, len(busy)).min(axis=1, initial=len(busy)))
        new = new[new]
        if (new == least).all():
            break
        least = new
    if len(busy):
        # A pair may share several leaves; it counts in the first of them.
        linked &= ~_met_before(rows["leaves"].combine_chunks(), rows["leaf"][0].as_py())
    heads = rows["head"].to_numpy()
    return pa.table({"head": heads, "tied": heads[least], "links": linked @ rows["copies"].to_numpy()})


def _links(heads: DataFrame, forest: Forest, threshold: float) -> DataFrame:
    """``(head, tied, links)`` rows of all leaves."""
    schema = StructType([*heads.schema, StructField("leaves", ArrayType(LongType()))])
    routed = checkpointed(heads.mapInArrow(partial(_route, forest=forest), schema))
    members = routed.select("*", F.explode("leaves").alias("leaf"))
    # No more rows than the trees have leaves.
    sizes = members.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    spread = members.join(F.broadcast(sizes), "leaf").select(
        "*", F.pmod(F.xxhash64("head"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    pairs = spread.select("*", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")).drop("other", "n")

    def compare(rows: pa.Table) -> pa.Table:
        return _compare(rows, threshold)

    return pairs.groupBy("leaf", "left", "right").applyInArrow(compare, "head long, tied long, links long")


def _comparable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``.

    Two vectors are linked if their cosine is ``threshold`` or more. ``component_id`` is the
    least ``vec_id`` that links reach, and the row with that id is ``kept``. Missing numbers
    of shorter vectors are 0. Vectors that are NULL, zero, or hold a NULL, an infinite
    number or NaN link with nothing. So do rows without an id; they are kept. Rows
    that repeat an id count as vectors of their own, and are kept or left together.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = _comparable(F.col("vector")) & F.col("vec_id").isNotNull()
    same = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
    # Rows that repeat an id with other numbers may share a head; each needs its own.
    heads = checkpointed(same.select(F.monotonically_increasing_id().alias("key"), "*"))
    chosen = hash_sample(heads.select("key", "vector"), "key", SAMPLE_ROWS).select("vector").toArrow()
    sample = unit_rows(chosen["vector"].combine_chunks())
    width = heads.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = np.pad(sample, ((0, 0), (0, width - sample.shape[1])))
    forest = plant(sample, heads.count(), threshold)
    found = checkpointed(_links(heads.select(F.col("key").alias("head"), "vector", "copies"), forest, threshold))
    groups = connected_groups(found, "head", "tied").withColumnRenamed("value", "key")
    counted = found.groupBy(F.col("head").alias("key")).agg(F.sum("links").alias("links"))
    placed = checkpointed(
        heads.join(groups, "key", "left").join(counted, "key", "left")
        .select("vector", "head", "copies", F.coalesce("group_id", "key").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    least = placed.groupBy("group_id").agg(F.min("head").alias("component_id"), F.count("*").alias("n"))
    result = checkpointed(lookup(placed, least, "group_id", "n", placed.count()))
    result = result.select("vector", "component_id", (F.col("copies") - 1 + F.col("links")).alias("n_links"), "copies")
    stored = checkpointed(rows.withColumn("usable", usable))
    with_links = lookup(stored.where("usable"), result, "vector", "copies", stored.count())
    alone = stored.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = with_links.select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
