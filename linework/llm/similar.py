"""Similarity join of documents on word n-grams, by chosen paths.

A document is the set of its runs of ``SHINGLE`` words. In each of ``RUNS`` runs, a
set picks a few of its members by a shared hash, and goes to a bucket for each:
similar sets pick common members more often than not. Small buckets are compared
directly. Sets in a large bucket pick again, by a hash that depends on the bucket,
and are split by those picks. The number of runs makes up for pairs that one run
misses: at the threshold, all runs miss about one pair in a thousand.

Documents with the same set are joined beforehand and take part once. Pairs are
compared and counted inside the tasks; only each document's number of links and
one link that ties it to its group leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.sinks.checkpoints import checkpointed
from linework.llm.hashing import NO_ID, RangeHash, Words, blocks, forty_bits, from_forty_bits, mixed

SHINGLE, RUNS = 5, 8
#: Members that a set picks at each level, on average.
PICKS = 1.5
#: Sets that are compared in one go; larger buckets are split by further picks, then into parts.
BUCKET_SETS = 1000

SETS_SCHEMA = "doc long, low long, high long, paths array<struct<node:bigint,leaves:array<bigint>>>"


def _sets(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of every text, text by text, and where each text's begin (plus the end).

    A text of fewer words is a single shingle of all its words.
    """
    counts = np.bincount(words.texts, minlength=texts)
    begin = np.cumsum(counts) - counts
    hashes = RangeHash(words.hashes)
    whole = np.flatnonzero(words.texts[: max(0, len(words.texts) - SHINGLE + 1)] == words.texts[SHINGLE - 1 :])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    values = np.concatenate([hashes.of(whole, whole + SHINGLE), hashes.of(begin[short], begin[short] + counts[short])])
    owners = np.concatenate([words.texts[whole], short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(texts + 1))


def _chosen(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the values that are picked; ``sizes`` and ``keys`` hold each value's set size and node."""
    return np.flatnonzero(mixed(values ^ keys) < (PICKS / np.maximum(sizes, PICKS + 1e-9) * 2.0**64).astype(np.uint64))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set as two sums, and the nodes that it picks with those it would pick below them."""
    seeds = np.random.default_rng(23).integers(0, 2**63, RUNS, np.uint64)
    for ids, data, text_starts in blocks(batches):
        values, edges = _sets(Words(data, text_starts), len(ids))
        sizes = np.diff(edges)
        owners = np.repeat(np.arange(len(ids)), sizes)
        low, high = np.zeros(len(ids), np.uint64), np.zeros(len(ids), np.uint64)
        np.add.at(low, owners, mixed(values))
        np.add.at(high, owners, mixed(values ^ np.uint64(0x5851F42D4C957F2D)))
        found: list[list[dict]] = [[] for _ in ids]
        for seed in seeds:
            picked = _chosen(values, sizes[owners], np.full(len(values), seed))
            nodes, sets = mixed(values[picked] + seed), owners[picked]
            below = np.repeat(np.arange(len(picked)), sizes[sets])
            member = np.arange(len(below)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets])
            inner = values[edges[sets][below] + member]
            leaf = _chosen(inner, sizes[sets][below], nodes[below])
            leaves = mixed(inner[leaf] + nodes[below[leaf]]).view(np.int64)
            cuts = np.searchsorted(below[leaf], np.arange(len(picked) + 1)).tolist()
            for i, (text, node) in enumerate(zip(sets.tolist(), nodes.view(np.int64).tolist())):
                found[text].append({"node": node, "leaves": leaves[cuts[i] : cuts[i + 1]].tolist()})
        kinds = [pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip((ids, low.view(np.int64), high.view(np.int64)), kinds)]
        path = pa.list_(pa.struct([("node", pa.int64()), ("leaves", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, path)], ["doc", "low", "high", "paths"])


def _buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, doc, n)``: the buckets in which sets meet others, ``n`` sets in each.

    Buckets with exactly the same members are reduced to one.
    """
    nodes = sets.select("doc", F.inline("paths"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    chosen = F.when(F.col("n") > BUCKET_SETS, F.col("leaves")).otherwise(F.array("node"))
    # Few nodes are shared; keeping their members saves shuffling all nodes again for each use.
    members = checkpointed(nodes.join(sizes, "node").select("doc", F.explode(chosen).alias("bucket")))
    content = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "doc")).alias("y"),
    )
    kept = content.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return members.join(kept, "bucket")


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (second column) by 40 bits of the hash of each shingle, which tell a pair's shingles apart."""
    for batch in batches:
        texts = batch.column(1).fill_null("").cast(pa.large_binary()).to_pylist()
        packed = []
        for text in texts:
            values, _ = _sets(Words(np.frombuffer(text, np.uint8), np.zeros(1, np.int64)), 1)
            packed.append(forty_bits(values))
        columns = [batch.column(0), pa.array(packed, pa.binary()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "shingles", *batch.schema.names[2:]])


def _incidence(lists: list[np.ndarray]) -> np.ndarray:
    """A row for each list, a column for each value that two lists share."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, column, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    matrix = np.zeros((len(lists), max(1, int(shared.sum()))), np.float32)
    use = shared[column]
    matrix[rows[use], number[column[use]]] = 1
    return matrix


def _compare(bucket: pa.Table, threshold: float) -> pa.Table:
    """Number of links that each document of a bucket has there, and the least document it is tied to."""
    docs = bucket.column("doc").to_numpy()
    sets = [from_forty_bits(x) for x in bucket.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets], np.float32)
    matrix = _incidence(sets)
    common = matrix @ matrix.T
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(similar, False)
    part = bucket.column("part").to_numpy()
    if bucket.column("left")[0] != bucket.column("right")[0]:
        similar &= part[:, None] != part
    root = np.arange(len(docs))
    order = np.argsort(docs)
    ordered = similar[np.ix_(order, order)]
    while True:
        least = np.where(ordered, root, len(docs)).min(axis=1, initial=len(docs))
        new = np.minimum(root, least)
        new = np.minimum(new, new[new])
        if (new == root).all():
            break
        root = new
    tied = np.empty(len(docs), np.int64)
    tied[order] = docs[order][root]
    # A pair may meet in several buckets; it counts in the least one.
    here = bucket.column("bucket")[0].as_py()
    earlier = [np.array([b for b in x if b < here], np.int64) for x in bucket.column("buckets").to_pylist()]
    if any(len(x) for x in earlier):
        met = _incidence(earlier)
        similar &= (met @ met.T) == 0
    links = similar @ bucket.column("copies").to_numpy().astype(np.int64)
    return pa.table({"doc": docs, "tied": tied, "links": links.astype(np.int64)})


def _links(docs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(doc, tied, links)`` rows of all compared buckets."""
    members = _buckets(sets.select("doc", "paths"))
    mine = members.groupBy("doc").agg(F.collect_list(F.struct("bucket", "n")).alias("met")).join(
        sets.select("doc", "copies"), "doc"
    )
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text").dropDuplicates(["doc"])
    found = texts.join(mine, "doc").select("doc", "text", "copies", "met").mapInArrow(
        _with_shingles, "doc long, shingles binary, copies long, met array<struct<bucket:bigint,n:bigint>>"
    )
    # A large bucket is cut into parts, and each pair of parts is compared by itself.
    parts = F.ceil(F.col("m.n") / BUCKET_SETS).cast("int")
    spread = found.select("*", F.explode("met").alias("m")).select(
        "doc", "shingles", "copies", F.col("met.bucket").alias("buckets"), F.col("m.bucket").alias("bucket"),
        F.pmod(F.xxhash64("doc"), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    spread = spread.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))

    def compare(bucket: pa.Table) -> pa.Table:
        return _compare(bucket, threshold)

    return spread.drop("other").groupBy("bucket", "left", "right").applyInArrow(compare, "doc long, tied long, links long")


def components(edges: DataFrame) -> DataFrame:
    """``(doc, least)``: the least document of the group that ``edges (a, b)`` tie each document to.

    Every round ties neighbours to the least one among them, first the larger, then
    the smaller ones, until nothing changes. Documents without an edge are left out.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = checkpointed(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("least"))
        before = now


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, n_links)``: each document's group, and how many others resemble it.

    Two documents are linked if their sets of five-word runs have a Jaccard
    similarity of ``threshold`` or more; groups are all that links connect.
    ``class_id`` is the group's least ``doc_id``. Texts without words are alike. A NULL
    id counts as the smallest; rows that repeat an id should repeat the text.

    The work grows with the square of the number of different texts in a group of
    near copies, as each of their links is counted; exact copies add none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    all_sets = checkpointed(docs.mapInArrow(_paths, SETS_SCHEMA))
    equal = all_sets.groupBy("low", "high").agg(F.min("doc").alias("head"), F.count("*").alias("copies"))
    # One set for each document, so that rows with paths need no shuffle by document after the join.
    heads = equal.groupBy(F.col("head").alias("doc")).agg(F.min(F.struct("low", "high", "copies")).alias("set"))
    chosen = all_sets.join(heads.select("doc", "set.*"), ["doc", "low", "high"]).dropDuplicates(["doc", "low", "high"])
    links = checkpointed(_links(docs, chosen, threshold))
    groups = components(links.select(F.col("doc").alias("a"), F.col("tied").alias("b")))
    counted = links.groupBy("doc").agg(F.sum("links").alias("links"))
    firsts = (
        equal.join(groups, F.col("head") == F.col("doc"), "left").drop("doc")
        .join(counted, F.col("head") == F.col("doc"), "left")
        .select("low", "high", F.coalesce("least", "head").alias("class"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return all_sets.select("doc", "low", "high").join(firsts, ["low", "high"]).select(
        *[F.when(F.col(c) != NO_ID, F.col(c)).alias(name) for c, name in (("doc", "doc_id"), ("class", "class_id"))], "n_links"
    )
