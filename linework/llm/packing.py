"""Harmonic packing of tokenised documents into fixed-length training sequences.

A sequence holds ``capacity`` tokens. Every document is cut into pieces whose
lengths are reciprocal parts of the capacity (1, 1/2, 1/4, ...), longest first.
Pieces of one class share bins that take a fixed number of pieces, so a bin is
full exactly when its last piece arrives and no worker has to know about
another's bins. What is left in a worker's open bins at its end is laid out
longest piece first, which fills sequences without gaps again; only the last
few are shorter, and their lengths are powers of two.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)
#: Distinct words whose token ids a worker keeps; the store is emptied when it is full.
CACHED_WORDS = 2_000_000
#: Words that the tokenizer gets as one text.
WORDS_AT_ONCE = 10_000
#: Bytes of text that are split into words at a time.
BLOCK_BYTES = 32 << 20
#: Words that end in marks; the tokenizer treats these apart from the letters before them.
LETTERS_AND_MARKS = r"(?s)^(?P<letters>.*?)(?P<marks>[.,;:!?*%&$#|]*)$"


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join what it separates:
    each run of text between spaces and line feeds is encoded once and reused.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _tokens(self, words: pa.Array) -> pa.Array:
        """The ids of each word; all are encoded as one text, whose tokens go to the words in which they begin."""
        encoded = self._tokenizer.encode(" ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False)
        begin = np.fromiter((first for first, _ in encoded.offsets), np.int64, len(encoded.ids))
        ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        offsets = np.concatenate([[0], 4 * np.searchsorted(begin, ends)])
        data = np.array(encoded.ids, "<u4")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids of each word, from the store; new words are added to it."""
        words = words.dictionary_encode()
        places = pc.index_in(words.dictionary, value_set=self._words)
        if places.null_count:
            new = words.dictionary.filter(places.is_null())
            if len(self._words) + len(new) > CACHED_WORDS:
                self._forget()
                new = words.dictionary
            ids = [self._tokens(new.slice(i, WORDS_AT_ONCE)) for i in range(0, len(new), WORDS_AT_ONCE)]
            self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays([self._ids, *ids])
            places = pc.index_in(words.dictionary, value_set=self._words)
        return self._ids.take(places.take(words.indices))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word; those of letters and closing marks by their lower-case letters and marks."""
        letters, marks = pc.extract_regex(words, LETTERS_AND_MARKS).flatten()
        plain = pc.if_else(pc.string_is_ascii(letters), pc.ascii_lower(letters), letters)
        split = pc.utf8_is_alpha(letters)
        parts = pc.if_else(split, plain, words), pc.if_else(split, marks, "")
        return pc.binary_join_element_wise(*map(self._known, parts), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a NULL counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
        cuts = np.flatnonzero(np.diff(blocks, prepend=0)).tolist()
        for first, last in zip([0, *cuts], [*cuts, len(texts)]):
            if first < last:
                yield from self._encode_block(texts.slice(first, last - first))

    def _encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        ids = self._word_ids(numbered.dictionary).take(numbered.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json)


def cut_lengths(tokens: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces of a document: whole sequences, then halves, quarters and so on."""
    for _ in range(tokens // capacity):
        yield capacity
    size = capacity // 2
    while size:
        if tokens & size:
            yield size
        size //= 2


class Bins:
    """The open bins of one worker; each piece is ``(doc_id, start, length, doc_tokens, ids)``."""

    def __init__(self, capacity: int, first_sequence: int):
        self._capacity = capacity
        self._next = first_sequence
        self._open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, piece: tuple) -> list[tuple]:
        """Put a piece into its class's bin; returns the bin's rows once it is full."""
        size = piece[2]
        pieces = self._open[size]
        pieces.append(piece)
        if len(pieces) * size < self._capacity:
            return []
        del self._open[size]
        return self._sequence(pieces)

    def close(self) -> Iterator[tuple]:
        """Lay out the pieces of all open bins, longest first."""
        left = [p for size in sorted(self._open, reverse=True) for p in self._open[size]]
        self._open.clear()
        total = sum(p[2] for p in left)
        for length in cut_lengths(total, self._capacity):
            filled, taken = 0, []
            while filled < length:
                taken.append(left[len(taken)])
                filled += taken[-1][2]
            left = left[len(taken) :]
            yield from self._sequence(taken)

    def _sequence(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            rows.append((doc_id, start, length, doc_tokens, self._next, offset, ids))
            offset += length
        self._next += 1
        return rows


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_json)
    end = end_id.to_bytes(4, "little")
    bins = Bins(capacity, TaskContext.get().partitionId() << 40)
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            ids += end
            tokens, start = len(ids) // 4, 0
            for length in cut_lengths(tokens, capacity):
                piece = (doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)])
                rows += bins.add(piece)
                start += length
        yield _as_batch(rows)
    yield _as_batch(list(bins.close()))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut and pack all documents; one row per piece, with its token ids.

    ``docs`` needs ``doc_id`` (integer) and ``text``. A NULL text counts as empty
    and gives the end token alone; repeated rows are packed once each; an empty
    table gives no rows. ``capacity`` must be a power of two. ``token_ids`` holds
    little-endian unsigned 32-bit integers, ``start`` counts the document's tokens
    before the piece, and ``offset`` is the piece's place in its sequence.

    The documents are read once and never shuffled. Sequence ids depend only on
    the order of rows within a partition, so a task that runs again gives the
    same rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"the capacity must be a power of two, not {capacity}")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    work = partial(_pack_partition, tokenizer_json=tokenizer_json, capacity=capacity, end_id=end_id)
    return docs.select("doc_id", "text").mapInArrow(work, PIECES_SCHEMA)
