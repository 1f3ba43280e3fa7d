"""Vectorised hashing of words, byte strings and windows of them, for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

#: Bytes of text that a task hashes at a time.
BLOCK_BYTES = 4 << 20
#: Stands for a NULL document id.
NO_ID = -(2**63)

_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of an odd number modulo 2**64, and of its inverse; kept for later calls."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            factors = np.full(1 << (size - 1).bit_length(), base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread a hash's low bits over all bits."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit values, equal for equal ranges."""

    def __init__(self, values: np.ndarray):
        rising, self._falling = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * rising[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._falling[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values, by its first."""
        count = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:count]) * self._falling[:count])


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every run of ``size`` values, by its first."""
    reach, out = 1, values
    while 2 * reach <= size:
        out = np.minimum(out[: len(out) - reach], out[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


class Words:
    """The words of a block of texts: where they lie, and a hash of each."""

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        inside = ~_SPACE[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        before[text_starts[text_starts < len(data)]] = False
        self.starts = np.flatnonzero(inside & ~before)
        last = np.empty_like(inside)
        last[-1:] = True
        last[:-1] = ~inside[1:]
        last[text_starts[(text_starts > 0) & (text_starts <= len(data))] - 1] = True
        self.ends = np.flatnonzero(inside & last) + 1
        self.hashes = RangeHash(_BYTES[data]).of(self.starts, self.ends)
        self.texts = np.searchsorted(text_starts, self.starts, "right") - 1


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def deflated(values, kind: str) -> bytes:
    """An array's bytes, compressed for the shuffle."""
    return zstandard.compress(np.asarray(values, kind).tobytes())


def inflated(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def forty_bits(values: np.ndarray) -> bytes:
    """The low 40 bits of every value, in five bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def from_forty_bits(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def blocks(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, data, starts)`` for runs of texts of about ``block_bytes``, each by ascending id.

    The batches hold an id and a text. ``data`` has the texts' bytes end to end,
    ``starts`` where each begins. A NULL id becomes ``NO_ID``, a NULL text an empty one.
    """
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        texts = batch.column(1).fill_null("").cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes, prepend=0)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(ids)]):
            if first < last:
                order = np.argsort(ids[first:last], kind="stable") + first
                part = texts.take(pa.array(order))
                offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                yield ids[order], data, offsets[:-1] - offsets[0]


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last positions of the runs that begin where ``breaks`` is true."""
    starts = np.flatnonzero(breaks)
    return starts, np.append(starts[1:], len(breaks)) if len(starts) else starts


def repeated_later(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether a smaller owner has it too, and the position of its first occurrence.

    ``owners`` must not fall along the array.
    """
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.empty(len(keys), bool)
    new[:1] = True
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return owners > owners[first], first
