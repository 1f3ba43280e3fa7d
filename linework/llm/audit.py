"""Filter interaction audit: what every order of five document filters keeps and removes.

A document becomes one word of 32 bits, a bit for each subset of the filters: it is
set if the document passes all filters of the subset. Tasks add the words up by
carry-save positional popcounts, so a part of the corpus shrinks to 32 numbers,
from which the result of any order of the filters follows.

Whether an earlier document has the same text takes no join: subsets without the
filter for copies are counted over all documents, subsets with it over the first
document of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.columns import let, whole_text
from linework.sinks.checkpoints import checkpointed

FILTERS = "ABCDE"
#: Number of subsets of the filters.
SUBSETS = 1 << len(FILTERS)
#: Subsets without and with the filter for copies, which is the last one.
WITHOUT_COPIES, WITH_COPIES = 0x0000FFFF, 0xFFFF0000

REPORT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)

_SYMBOLS = "#$%&*|"


def _failed(text: Column) -> Column:
    """The text filters that ``text`` fails, one bit each: A is 1, B 2, C 4 and D 8."""

    def bits(words: Column) -> Column:
        sizes = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
        capitals = F.regexp_count(text, F.lit("[A-Z]"))
        failed = let(
            sizes,
            lambda n: F.when(n["all"] < 200, 1).otherwise(0) + F.when(100 * n["distinct"] < 50 * n["all"], 2).otherwise(0),
        )
        return (
            failed
            + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0)
            + F.when(text.rlike(f"[{_SYMBOLS}]"), 8).otherwise(0)
        )

    return let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), bits).cast("int")


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    Three words of one weight become two, their sum without carries and the carries
    of double weight, until each weight has at most two words left.
    """
    counts = np.zeros(32, np.int64)
    weight, current = 1, np.asarray(words, np.uint32)
    while len(current):
        carries = []
        while len(current) > 2:
            third = len(current) // 3
            a, b, c = current[:third], current[third : 2 * third], current[2 * third : 3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            current = np.concatenate([either ^ c, current[3 * third :]])
        for word in current.tolist():
            counts += weight * (word >> np.arange(32) & 1)
        weight, current = 2 * weight, np.concatenate(carries) if carries else current[:0]
    return counts


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positional counts of the words (second column) of every part (first column)."""
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        words, owners = batch.column(1).to_numpy().astype(np.uint32), parts.indices.to_numpy()
        order = np.argsort(owners, kind="stable")
        edges = np.searchsorted(owners[order], np.arange(len(parts.dictionary) + 1))
        counts = [positional_counts(words[order[i:j]]).tolist() for i, j in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(counts, pa.list_(pa.int64()))], ["part", "counts"])


def _survivors(entries: DataFrame, name: str) -> DataFrame:
    """``(part, name)``: for each subset of the filters, how many documents of the part pass it."""
    counted = entries.select("part", "word").mapInArrow(_count_parts, "part string, counts array<long>")
    sums = F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(SUBSETS)])
    return counted.groupBy("part").agg(sums.alias(name))


def _all_steps() -> tuple[np.ndarray, ...]:
    """Of every step of every order: the order, the step's number, the subset before it and its own filter."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(FILTERS[j] for j in order), step, before, 1 << i))
            before |= 1 << i
    return tuple(map(np.array, zip(*rows)))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each part's survivors of every subset into a row for each step of each order."""
    orders, steps, before, own = _all_steps()
    everything = SUBSETS - 1
    for batch in batches:
        n, good, toxic = (np.array(batch.column(c).to_pylist(), np.int64).reshape(-1, SUBSETS) for c in ("n", "good", "toxic"))
        removed = n[:, before] - n[:, before | own]
        by_filter = np.stack([removed[:, own == 1 << i].sum(axis=1) for i in range(len(FILTERS))], axis=1)
        columns = {
            "kept": n[:, before | own],
            "removed": removed,
            "redundant": n[:, :1] - n[:, own] - removed,
            "unique_fails": n[:, everything ^ own] - n[:, [everything]],
            "good_lost": good[:, before] - good[:, before | own],
            "toxic_lost": toxic[:, before] - toxic[:, before | own],
            "shapley": by_filter[:, np.log2(own).astype(int)],
        }
        parts = batch.column("part").take(pa.array(np.repeat(np.arange(len(n)), len(own))))
        keys = [parts, pa.array(np.tile(orders, len(n))), pa.array(np.tile(steps, len(n)), pa.int32())]
        values = [pa.array(c.ravel()) for c in columns.values()]
        yield pa.RecordBatch.from_arrays(keys + values, ["part", "filter_order", "step", *columns])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, per ``source`` (NULL: the empty string).

    A document fails A with under 200 words, B with fewer distinct words than half of
    them, C if over 2 % of its characters are capitals from A to Z, D if it holds any of
    ``#$%&*|``, and E if a document with a smaller ``doc_id`` has the same text. A NULL text
    is empty. A NULL id is smaller than any other and has no labels; of rows that repeat
    an id and a text, one counts as the first. Several labels of one id are
    taken together. An empty table gives no rows.

    Columns: ``part, filter_order, step``, then the numbers of documents ``kept``, ``removed``,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing nothing else),
    ``good_lost`` and ``toxic_lost`` (removed, with that label), and ``shapley``, the documents
    that the step's filter removes, summed over all orders.
    """
    text = whole_text()
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        _failed(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ))
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed")).alias("first")).select("first.*")
    # Bit s of a document's word: it fails no filter of subset s.
    passes = [sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS // 2)]
    word = F.get(F.array(*[F.lit(p) for p in passes]), F.col("failed"))
    entries = rows.select("doc_id", "part", word.bitwiseAND(F.lit(WITHOUT_COPIES)).alias("word")).unionByName(
        firsts.select("doc_id", "part", word.bitwiseAND(F.lit(WITH_COPIES)).alias("word"))
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = checkpointed(entries.join(marks.where("good OR toxic"), "doc_id"))
    counts = _survivors(entries, "n").join(_survivors(marked.where("good"), "good"), "part", "left").join(
        _survivors(marked.where("toxic"), "toxic"), "part", "left"
    )
    none = F.array_repeat(F.lit(0).cast("long"), SUBSETS)
    filled = counts.select("part", "n", *[F.coalesce(c, none).alias(c) for c in ("good", "toxic")])
    return filled.mapInArrow(_report, REPORT_SCHEMA)
