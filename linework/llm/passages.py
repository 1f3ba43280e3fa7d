"""Removal of repeated passages: exact windows of words, grouped by super-k-mers.

Every run of ``WINDOW`` words has a minimiser, the least hash among its runs of
``SEED`` words. Consecutive windows with the same minimiser travel as one packed
string to the minimiser's bucket, so equal windows meet there, wherever they
stood. Sorting a bucket's windows shows which of them an earlier document has.

Each task first settles the repeats among its own texts and sends on only the
first document's windows, so a passage that many documents share reaches its
bucket once from each block of text and not once from each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.hashing import (
    BLOCK_BYTES,
    NO_ID,
    RangeHash,
    Words,
    blocks,
    deflated,
    inflated,
    repeated_later,
    runs,
    sliding_minimum,
)

WINDOW, SEED = 13, 3
PACKED_SCHEMA = "bucket int, docs binary, firsts binary, words binary, packed binary"
SPAN_SCHEMA = pa.schema([("doc", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _packed(bucket: int, docs, firsts, words, texts: list[bytes] | None) -> tuple:
    packed = None if texts is None else zstandard.compress(b"\n".join(texts), 3)
    return bucket, deflated(docs, "<i8"), deflated(firsts, "<i4"), deflated(words, "<i4"), packed


def _super_kmers(batches: Iterator[pa.RecordBatch], buckets: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeats settled within a block (``packed`` is NULL), and packed strings for the buckets."""
    for ids, data, text_starts in blocks(batches, block_bytes):
        words = Words(data, text_starts)
        count = len(words.starts) - WINDOW + 1
        if count < 1:
            continue
        hashes = RangeHash(words.hashes)
        windows, owners = hashes.windows(WINDOW), ids[words.texts]
        word_number = np.arange(len(words.starts)) - np.searchsorted(words.texts, words.texts)
        whole = np.flatnonzero(words.texts[:count] == words.texts[WINDOW - 1 :])
        repeated, _ = repeated_later(windows[whole], owners[whole])
        rows = []
        removed = np.zeros(count + 1, bool)
        removed[whole[repeated]] = True
        begin = np.flatnonzero(removed[:-1] & ~np.append(False, removed[:-2]))
        end = np.flatnonzero(removed[:-1] & ~removed[1:])
        if len(begin):
            own = int(ids[0] % buckets)
            rows.append(_packed(own, owners[begin], word_number[begin], end - begin + WINDOW, None))

        open_windows = np.zeros(count, bool)
        open_windows[whole[~repeated]] = True
        least = sliding_minimum(hashes.windows(SEED), WINDOW - SEED + 1)
        breaks = np.ones(count, bool)
        breaks[1:] = (least[1:] != least[:-1]) | (open_windows[1:] != open_windows[:-1])
        breaks[1:] |= words.texts[1:count] != words.texts[: count - 1]
        first, after = runs(breaks)
        sent = open_windows[first]
        first, last = first[sent], after[sent] + WINDOW - 2
        bucket = (least[first] >> np.uint64(8)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        raw, starts, ends = data.tobytes(), words.starts[first].tolist(), words.ends[last].tolist()
        for b in np.flatnonzero(np.diff(edges)).tolist():
            chosen = order[edges[b] : edges[b + 1]]
            texts = [raw[starts[i] : ends[i]] for i in chosen.tolist()]
            at = first[chosen]
            rows.append(_packed(b, owners[at], word_number[at], last[chosen] - at + 1, texts))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "firsts", "words", "packed"])


def _spans(docs, firsts, lasts) -> pa.Table:
    return pa.table([pa.array(np.asarray(c, np.int64)) for c in (docs, firsts, lasts)], SPAN_SCHEMA)


def _repeats_in_bucket(bucket: pa.Table) -> pa.Table:
    """Word ranges of a bucket's windows that a document with a smaller id has as well."""
    settled, docs, firsts, counts, hashes = [], [], [], [], []
    for row in bucket.select(["docs", "firsts", "words", "packed"]).to_pylist():
        doc, first, n = inflated(row["docs"], "<i8"), inflated(row["firsts"], "<i4"), inflated(row["words"], "<i4")
        if row["packed"] is None:
            settled.append(_spans(doc, first, first + n))
            continue
        text = inflated(row["packed"], np.uint8)
        docs.append(doc)
        firsts.append(first)
        counts.append(n)
        hashes.append(Words(text, np.zeros(1, np.int64)).hashes)
    if not docs:
        return pa.concat_tables(settled) if settled else SPAN_SCHEMA.empty_table()
    doc, first, n, words = map(np.concatenate, (docs, firsts, counts, hashes))
    string = np.repeat(np.arange(len(n)), n)
    start = np.cumsum(n) - n
    whole = np.flatnonzero(string[: len(string) - WINDOW + 1] == string[WINDOW - 1 :])
    whole = whole[np.argsort(doc[string[whole]], kind="stable")]
    owners = doc[string[whole]]
    repeated, earlier = repeated_later(RangeHash(words).windows(WINDOW)[whole], owners)
    here, there = whole[repeated], whole[earlier[repeated]]
    for k in range(WINDOW):  # equal hashes of the window could still hide different words
        same = words[here + k] == words[there + k]
        here, there = here[same], there[same]
    here.sort()
    apart = np.ones(len(here), bool)
    apart[1:] = (np.diff(here) != 1) | (np.diff(string[here]) != 0)
    begins, ends = runs(apart)
    at = here[begins]
    owner, offset = string[at], at - start[string[at]]
    begin = first[owner] + offset
    settled.append(_spans(doc[owner], begin, begin + (ends - begins) + WINDOW - 1))
    return pa.concat_tables(settled)


def repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Word ranges to remove, ``(doc, first, last)``: they lie in windows that a smaller ``doc_id`` has too.

    ``first`` counts the document's words from 0, ``last`` is exclusive; ranges may
    overlap. A NULL id counts as the smallest. Texts shorter than a window have none.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = partial(_super_kmers, buckets=buckets, block_bytes=block_bytes)
    strings = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PACKED_SCHEMA)
    return strings.groupBy("bucket").applyInArrow(_repeats_in_bucket, "doc long, first long, last long")


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["first"] : span["last"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]).decode())
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: every text's words without passages of earlier documents.

    Words are separated by ASCII white space; ``kept`` joins them by one space. NULL
    and empty texts have no words. Ids should be unique: rows that repeat an id get
    the removals found in any of them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_passages(docs, block_bytes).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = docs.join(spans, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_kept_words, "doc_id long, n_words long, n_removed long, kept string")
