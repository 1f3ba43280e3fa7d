"""Suffix arrays by induced sorting, and the removal of long byte strings that occur twice.

Texts are cut into overlapping pieces so that every ``WINDOW`` bytes lie in one
piece with a minimiser, the least hash of the ``SEED``-byte strings in them. Equal
strings have equal minimisers, so their pieces meet in one shard. A shard leaves
out pieces whose minimiser is unique, sorts all suffixes of the others, and finds
repeated strings as neighbours in that order with a long common prefix.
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
    blocks,
    byte_values,
    deflated,
    inflated,
    runs,
    sliding_minimum,
)

WINDOW, SEED = 200, 32
#: Shards in each partition of the shuffle.
SHARDS_PER_PARTITION = 4
#: Ends a piece in a shard's text; the byte occurs nowhere in UTF-8.
SEPARATOR = b"\xff"
PIECES_SCHEMA = (
    "shard int, docs binary, firsts binary, sizes binary, keys binary, loops binary, packed binary"
)
SPAN_SCHEMA = pa.schema([("doc", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _induce(text: np.ndarray, falls: np.ndarray, order: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones.

    A suffix tells the place of the one that begins a character earlier. Scanning
    forwards places those that are larger than their successor, scanning backwards
    the others. Each place depends on the ones before, so these are plain loops.
    """
    first = text[order]
    if len(order) > 1 and (first[1:] < first[:-1]).any():
        by_char = np.argsort(first, kind="stable")
        order, first = order[by_char], first[by_char]
    ends = np.cumsum(counts)
    start = np.full(len(text), -1, np.int64)
    start[ends[first] - np.searchsorted(first, first, "right") + np.arange(len(order))] = order
    array, chars, larger = start.tolist(), text.tolist(), falls.tolist()
    free = (ends - counts).tolist()
    for suffix in array:  # places ahead are filled on the way
        if suffix > 0 and larger[suffix - 1]:
            char = chars[suffix - 1]
            array[free[char]] = suffix - 1
            free[char] += 1
    free = (ends - 1).tolist()
    for suffix in reversed(array):
        if suffix > 0 and not larger[suffix - 1]:
            char = chars[suffix - 1]
            array[free[char]] = suffix - 1
            free[char] -= 1
    return np.array(array)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, in linear time.

    ``text`` holds whole numbers from 0; its last one must be 0 and the only 0.
    """
    size = len(text)
    if size == 1:
        return np.zeros(1, np.int64)
    counts = np.bincount(text)
    changes = np.flatnonzero(text[1:] != text[:-1])
    following = changes[np.searchsorted(changes, np.arange(size - 1))]
    falls = np.append(text[following] > text[following + 1], False)
    smaller = np.flatnonzero(~falls[1:] & falls[:-1]) + 1
    array = _induce(text, falls, smaller, counts)
    is_smaller = np.zeros(size, bool)
    is_smaller[smaller] = True
    ordered = array[is_smaller[array]]
    lengths = np.zeros(size, np.int64)
    lengths[smaller] = np.diff(smaller, append=size - 1) + 1
    names = np.zeros(size, np.int64)
    names[ordered] = np.cumsum(np.append(0, _differ(text, ordered[:-1], ordered[1:], lengths)))
    reduced = names[smaller]
    if reduced.max() + 1 < len(reduced):
        ordered = smaller[suffix_array(reduced)]
    return _induce(text, falls, ordered, counts)


def _differ(text: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the substrings that begin at ``a`` and ``b`` differ."""
    differ = lengths[a] != lengths[b]
    left = np.flatnonzero(~differ)
    offset = 0
    while len(left):
        equal = text[a[left] + offset] == text[b[left] + offset]
        differ[left[~equal]] = True
        offset += 1
        left = left[equal]
        left = left[lengths[a[left]] > offset]
    return differ


def long_repeats(data: np.ndarray, window: int) -> np.ndarray:
    """Whether the ``window`` bytes from each position occur elsewhere in ``data`` too.

    ``data`` ends with the separator, and strings that contain it don't count. The
    common prefixes with the preceding suffix are computed in text order, eight
    bytes at a time and no further than the window.
    """
    array = suffix_array(np.append(data.astype(np.uint16) + 1, 0).astype(np.uint16))
    preceding = np.empty(len(array), np.int64)
    preceding[array[1:]] = array[:-1]
    separators = np.flatnonzero(data == SEPARATOR[0])
    room = separators[np.searchsorted(separators, np.arange(len(data)))] - np.arange(len(data))
    here = np.flatnonzero(room >= window)
    there = preceding[here]
    fits = there + window <= len(data)
    here, there = here[fits], there[fits]
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    for offset in [*range(0, window - 8, 8), max(0, window - 8)]:
        same = (eight[here + offset] == eight[there + offset])[:, : min(8, window)].all(axis=1)
        here, there = here[same], there[same]
    twice = np.zeros(len(data), bool)
    twice[here] = twice[there] = True
    return twice


def _may_loop(seeds: np.ndarray, least: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a piece's minimiser occurs in it twice, without which no window can."""
    reach = WINDOW - SEED + 1
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
    minimisers = np.flatnonzero(seeds == ~sliding_minimum(~padded, reach))
    again = np.cumsum(np.append(False, seeds[minimisers][1:] == seeds[minimisers][:-1]))
    begin, end = np.searchsorted(minimisers, first), np.searchsorted(minimisers, last - SEED, "right") - 1
    return again[np.maximum(begin, end)] > again[begin]


def _pieces(batches: Iterator[pa.RecordBatch], shards: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every text, packed by shard; pieces that repeat in a block are settled and sent once."""
    for ids, data, text_starts in blocks(batches, block_bytes):
        if len(data) < WINDOW:
            continue
        count = len(data) - WINDOW + 1
        hashes = RangeHash(byte_values(data))
        seeds = hashes.windows(SEED)
        least = sliding_minimum(seeds, WINDOW - SEED + 1)
        text = np.searchsorted(text_starts, np.arange(len(data)), "right") - 1
        whole = text[:count] == text[WINDOW - 1 :]
        breaks = np.ones(count, bool)
        breaks[1:] = (least[1:] != least[:-1]) | (text[1:count] != text[: count - 1])
        first, after = runs(breaks)
        after = np.minimum(after, np.append(text_starts[1:], len(data))[text[first]] - WINDOW + 1)
        kept = whole[first]
        if not kept.any():
            continue
        first, last = first[kept], after[kept] + WINDOW - 1
        owner, offset = ids[text[first]], first - text_starts[text[first]]
        content = hashes.of(first, last)
        _, sample, group, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        again = times[group] > 1
        rows = []
        if again.any():
            settled = [deflated(owner[again], "<i8"), deflated(offset[again], "<i4"), deflated((last - first)[again], "<i4")]
            rows.append((int(ids[0] % shards), *settled, None, None, None))
        least_of_all, least = least, least[first[sample]]
        first, last, owner, offset = first[sample], last[sample], owner[sample], offset[sample]
        loops = _may_loop(seeds, least_of_all, first, last)
        shard = (least >> np.uint64(8)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
        raw = data.tobytes()
        for s in np.flatnonzero(np.diff(edges)).tolist():
            at = order[edges[s] : edges[s + 1]]
            packed = b"".join([raw[a:b] for a, b in zip(first[at].tolist(), last[at].tolist())])
            arrays = [deflated(owner[at], "<i8"), deflated(offset[at], "<i4"), deflated((last - first)[at], "<i4")]
            rows.append((s, *arrays, least[at].tobytes(), deflated(loops[at], "?"), zstandard.compress(packed, 3)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 6)] if rows else None
        if columns:
            yield pa.RecordBatch.from_arrays(columns, ["shard", "docs", "firsts", "sizes", "keys", "loops", "packed"])


def _table(docs, firsts, lasts) -> pa.Table:
    return pa.table([pa.array(np.asarray(c, np.int64)) for c in (docs, firsts, lasts)], SPAN_SCHEMA)


def _repeats_in_shard(shard: pa.Table, group_bytes: int) -> pa.Table:
    """Byte ranges covered by strings of ``WINDOW`` bytes that occur twice or more."""
    found, docs, firsts, sizes, keys, loops, texts = [SPAN_SCHEMA.empty_table()], [], [], [], [], [], []
    for row in shard.to_pylist():
        doc, first, size = inflated(row["docs"], "<i8"), inflated(row["firsts"], "<i4"), inflated(row["sizes"], "<i4")
        if row["packed"] is None:
            found.append(_table(doc, first, first + size))
            continue
        docs.append(doc)
        firsts.append(first)
        sizes.append(size)
        keys.append(np.frombuffer(row["keys"], np.uint64))
        loops.append(inflated(row["loops"], "?"))
        texts.append(zstandard.decompress(row["packed"]))
    if not docs:
        return pa.concat_tables(found)
    doc, first, size, key, loop = map(np.concatenate, (docs, firsts, sizes, keys, loops))
    text = b"".join(texts)
    begin = np.cumsum(size, dtype=np.int64) - size
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = np.flatnonzero((times[group] > 1) | loop)
    shared = shared[np.argsort(group[shared], kind="stable")]
    # Equal pieces repeat as a whole; one of them stands for all in the suffix array.
    known: dict[bytes, int] = {}
    single, copies = [], []
    for i, b, n in zip(shared.tolist(), begin[shared].tolist(), size[shared].tolist()):
        earlier = known.setdefault(text[b : b + n], i)
        if earlier == i:
            single.append(i)
        else:
            copies += [i, earlier]
    known.clear()
    if copies:
        found.append(_table(doc[copies], first[copies], first[copies] + size[copies]))
    chosen = np.array(single, np.int64)
    others = np.bincount(group[chosen], minlength=len(times))
    chosen = chosen[(others[group[chosen]] > 1) | loop[chosen]]
    if not len(chosen):
        return pa.concat_tables(found)
    # Pieces with one minimiser stay in one suffix array; small arrays stay in the processor cache.
    batch = np.cumsum(size[chosen], dtype=np.int64) // group_bytes
    new_key = np.append(True, np.diff(group[chosen]) != 0)
    batch = batch[np.maximum.accumulate(np.where(new_key, np.arange(len(chosen)), 0))]
    for at, stop in zip(*runs(np.append(True, np.diff(batch) != 0))):
        part = chosen[at:stop]
        data = b"".join([text[b : b + n] + SEPARATOR for b, n in zip(begin[part].tolist(), size[part].tolist())])
        twice = long_repeats(np.frombuffer(data, np.uint8), WINDOW)
        starts = np.cumsum(size[part] + 1, dtype=np.int64) - size[part] - 1
        edge = np.diff(twice.astype(np.int8), prepend=0, append=0)
        here, after = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        piece = np.searchsorted(starts, here, "right") - 1
        offset = first[part][piece] + here - starts[piece]
        found.append(_table(doc[part][piece], offset, offset + (after - here) + WINDOW - 1))
    return pa.concat_tables(found)


def shard_pieces(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The packed pieces of all texts; every partition holds ``SHARDS_PER_PARTITION`` whole shards."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = SHARDS_PER_PARTITION * partitions
    work = partial(_pieces, shards=shards, block_bytes=block_bytes)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PIECES_SCHEMA)
    # Hashing so few numbers would give some partitions twice as many shards as others.
    return pieces.repartitionById(partitions, "shard")


def repeated_strings(docs: DataFrame, block_bytes: int = BLOCK_BYTES, group_bytes: int = 1 << 15) -> DataFrame:
    """Byte ranges ``(doc, first, last)`` of texts that ``WINDOW``-byte strings cover which occur elsewhere too.

    Elsewhere may be the same text, and occurrences may overlap; ranges may overlap
    as well. A NULL id counts as the smallest number.
    """

    def repeats(shard: pa.Table) -> pa.Table:
        return _repeats_in_shard(shard, group_bytes)

    return shard_pieces(docs, block_bytes).groupBy("shard").applyInArrow(repeats, "doc long, first long, last long")


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        texts, spans = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()
        for text, ranges in zip(texts, spans):
            data = np.frombuffer(text or b"", np.uint8)
            gone = np.zeros(len(data) + 1, bool)
            for span in ranges or ():
                gone[span["first"] : min(span["last"], len(data))] = True
            pieces = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), pieces, data[~gone[:-1]].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)


def remove_repeated_strings(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every text's UTF-8 bytes without long repeated strings.

    ``kept`` is binary, as a cut may fall within a character. NULL and empty texts
    have no bytes. Ids should be unique: rows that repeat an id get the removals
    found in any of them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_strings(docs, block_bytes).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = docs.join(spans, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
