"""Language-model scores of documents: word pairs with stupid backoff, counted over the whole corpus.

A word is scored by how often other documents have it after the same word; if none
has, by how often it occurs at all, times ``BACKOFF``. Leaving a document's own pairs
out keeps rare text from vouching for itself. A boundary mark begins and ends
every text and is counted and scored like a word.

The relations are: word counts; word pairs with their documents, partitioned by a
hash of the first word, where pairs are counted and scored; and the pairs that no
other document has, partitioned by the word and joined to the word counts. Words
so frequent that they would fill a partition by themselves are spread by both
words of the pair. All rows travel as packed arrays, many to a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.sinks.checkpoints import checkpointed
from linework.llm.hashing import NO_ID, Words, blocks, deflated, forty_bits, from_forty_bits, inflated, mixed, runs

BACKOFF = 0.4
#: A word is frequent when it makes up more than one in so many words; so there are no more of them.
FREQUENT_SHARE = 2000
#: Word pairs that a task holds at a time, on average.
BUCKET_PAIRS = 500_000
#: Words are told apart by 40 bits of their hash.
WORD_BITS = np.uint64(24)
BOUNDARY = np.uint64(1)

PAIRS_SCHEMA = "bucket int, firsts binary, times binary, seconds binary, texts binary, ids binary"
SCORES_SCHEMA = "bucket int, words binary, docs binary, counts binary, scores binary"


def _token_pairs(ids: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word and text of every neighbouring pair, boundary marks included."""
    values = np.maximum(words.hashes >> WORD_BITS, BOUNDARY + np.uint64(1))
    begins = np.flatnonzero(np.diff(words.texts, prepend=-1))
    marked = np.append(np.insert(values, begins, BOUNDARY), BOUNDARY)
    owners = np.insert(words.texts, begins, words.texts[begins])
    return marked[:-1], marked[1:], owners


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, text_starts in blocks(batches):
        words = Words(data, text_starts)
        if len(words.hashes):
            found, times = np.unique(_token_pairs(ids, words)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])


def _steps(values: np.ndarray, kind: str) -> bytes:
    """Mostly rising numbers as compressed steps from one to the next."""
    return deflated(np.diff(values, prepend=values.dtype.type(0)), kind)


def _from_steps(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(inflated(data, kind), dtype=kind)


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _pairs(batches: Iterator[pa.RecordBatch], buckets: int, frequent: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The word pairs of every block, packed by bucket and sorted by first word."""
    common = np.array(sorted(frequent), np.uint64)
    for ids, data, text_starts in blocks(batches):
        words = Words(data, text_starts)
        if not len(words.hashes):
            continue
        first, second, text = _token_pairs(ids, words)
        key = np.where(np.isin(first, common), mixed(first * np.uint64(31) + second), mixed(first))
        order = np.argsort(key, kind="stable")
        bucket = _bucket_of(key[order], buckets)
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        first, second, text = first[order], second[order], text[order]
        rows = []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[b], edges[b + 1])
            begin, end = runs(np.diff(first[part], prepend=np.uint64(0)) != 0)
            arrays = [first[part][begin].astype("<u8").tobytes(), deflated(end - begin, "<u4")]
            texts, place = np.unique(text[part], return_inverse=True)
            rows.append((b, *arrays, forty_bits(second[part]), _steps(place, "<i4"), _steps(ids[texts], "<i8")))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "firsts", "times", "seconds", "texts", "ids"])


def _summed(docs: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    found, place = np.unique(docs, return_inverse=True)
    return found, *[np.bincount(place, v, len(found)) for v in values]


def _packed(rows: list[tuple]) -> pa.Table:
    """Rows of ``(bucket, words or None, docs, counts, scores or None)``."""
    kinds = {"bucket": None, "words": "<u8", "docs": "<i8", "counts": "<u4", "scores": "<f4"}
    columns = {}
    for i, (name, kind) in enumerate(kinds.items()):
        pack = _steps if name == "docs" else deflated
        packed = [r[i] if kind is None or r[i] is None else pack(r[i], kind) for r in rows]
        columns[name] = pa.array(packed, pa.binary() if kind else pa.int32())
    return pa.table(columns)


def _score_pairs(pairs: pa.Table, buckets: int, frequent: dict[int, int]) -> pa.Table:
    """Scores of pairs that other documents have, summed by document, and the other pairs' second words."""
    firsts, seconds, docs = [], [], []
    for row in pairs.to_pylist():
        firsts.append(np.repeat(np.frombuffer(row["firsts"], "<u8"), inflated(row["times"], "<u4")))
        seconds.append(from_forty_bits(row["seconds"]))
        docs.append(_from_steps(row["ids"], "<i8")[_from_steps(row["texts"], "<i4")])
    first, second, doc = map(np.concatenate, (firsts, seconds, docs))
    found, place, times = np.unique(first, return_inverse=True, return_counts=True)
    follows = np.array([frequent.get(w, n) for w, n in zip(found.tolist(), times.tolist())], float)[place]
    pair = mixed(first * np.uint64(31) + second)
    order = np.lexsort((doc, pair))
    pair, doc, second, follows = pair[order], doc[order], second[order], follows[order]
    new_pair = np.append(True, pair[1:] != pair[:-1])
    begin, end = runs(new_pair | np.append(True, doc[1:] != doc[:-1]))
    own = end - begin
    begins, ends = runs(new_pair)
    total = (ends - begins)[np.cumsum(new_pair)[begin] - 1]
    others = total - own
    seen = others > 0
    scores = own[seen] * np.log(others[seen] / follows[begin][seen])
    rows = _by_document(*_summed(doc[begin][seen], own[seen], scores), buckets)
    rare, docs_, counts = second[begin][~seen], doc[begin][~seen], own[~seen]
    bucket = _bucket_of(mixed(rare), buckets)
    order = np.lexsort((docs_, bucket))
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        at = order[edges[b] : edges[b + 1]]
        rows.append((b, rare[at], docs_[at], counts[at], None))
    return _packed(rows)


def _by_document(docs: np.ndarray, counts: np.ndarray, scores: np.ndarray, buckets: int) -> list[tuple]:
    """Sums by document, in a row for each bucket of documents."""
    bucket = _bucket_of(mixed(docs.view(np.uint64)), buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    parts = [(b, order[edges[b] : edges[b + 1]]) for b in np.flatnonzero(np.diff(edges)).tolist()]
    return [(b, None, docs[at], counts[at], scores[at]) for b, at in parts]


def _score_words(rows: pa.Table, counts: pa.Table, buckets: int, total: int) -> pa.Table:
    """Score words by their counts; sums that are already by document pass through."""
    done = rows.filter(pa.compute.is_null(rows["words"]))
    words, docs, times = [], [], []
    for row in rows.filter(pa.compute.is_valid(rows["words"])).to_pylist():
        words.append(inflated(row["words"], "<u8"))
        docs.append(_from_steps(row["docs"], "<i8"))
        times.append(inflated(row["counts"], "<u4"))
    if not words:
        return done
    word, doc, n = map(np.concatenate, (words, docs, times))
    known, frequency = counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(known)
    at = np.searchsorted(known[order], word)
    scores = n * np.log(BACKOFF * frequency[order][at] / total)
    scored = _packed(_by_document(*_summed(doc, n, scores), buckets))
    return pa.concat_tables([done.cast(scored.schema), scored])


def _document_sums(rows: pa.Table) -> pa.Table:
    columns = [(_from_steps(r["docs"], "<i8"), inflated(r["counts"], "<u4"), inflated(r["scores"], "<f4")) for r in rows.to_pylist()]
    docs, counts, scores = _summed(*map(np.concatenate, zip(*columns)))
    return pa.table({"doc": docs, "n_scored": counts.astype(np.int64), "total": scores})


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_scored, log_score)``: the mean log score of every text's words and its end.

    Higher scores mean more usual text. Texts without words, NULL ones too, have
    nothing to score and a NULL ``log_score``. A NULL id is an id of its own; rows that
    repeat an id are scored together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = checkpointed(docs.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_PAIRS)
    # A word that passes the share takes part of the total, so the number of rows is bounded.
    common = counts.where(F.col("n") > total / FREQUENT_SHARE).collect()
    frequent = {r.word: r.n for r in common}
    pairs = docs.mapInArrow(partial(_pairs, buckets=buckets, frequent=frequent), PAIRS_SCHEMA)

    def score_pairs(rows: pa.Table) -> pa.Table:
        return _score_pairs(rows, buckets, frequent)

    def score_words(rows: pa.Table, known: pa.Table) -> pa.Table:
        return _score_words(rows, known, buckets, total)

    scored = pairs.groupBy("bucket").applyInArrow(score_pairs, SCORES_SCHEMA)
    bucketed = counts.mapInArrow(partial(_bucketed, buckets=buckets), "bucket int, word long, n long")
    sums = (
        scored.groupBy("bucket").cogroup(bucketed.groupBy("bucket")).applyInArrow(score_words, SCORES_SCHEMA)
        .groupBy("bucket").applyInArrow(_document_sums, "doc long, n_scored long, total double")
    )
    joined = docs.select("doc_id").join(sums, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"), "left")
    return joined.select(
        "doc_id", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), (F.col("total") / F.col("n_scored")).alias("log_score")
    )


def _bucketed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Word counts with the bucket in which their words are looked up."""
    for batch in batches:
        bucket = _bucket_of(mixed(batch.column(0).to_numpy().view(np.uint64)), buckets).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *batch.columns], ["bucket", "word", "n"])
