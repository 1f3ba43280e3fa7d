"""Packed pieces put together again give every document's tokens, with hardly any padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linework.llm import packing
from linework.llm.packing import pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None,
    "",
    "It's a  test,\tof <|endoftext|> words\nand Ünïcode é ΣΑΣ.",
    "one two three " * 5000,
    "x" * 3000,
    " \n ",
    "ends here.",
    "ends here.",
]


def _padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


@pytest.mark.parametrize("capacity", [64, 4096])
def test_round_trip(documents, capacity):
    tokenizer = Tokenizer.from_file(FILE)
    rows = pack(documents(list(enumerate(TEXTS))), FILE, capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(TEXTS):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist() == expected
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        total = sum(r.length for r in pieces)
        assert total <= capacity and _padding(total, capacity) == 0


def test_empty_table_and_bad_capacity(documents):
    assert pack(documents([]), FILE).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack(documents([]), FILE, 1000)


def test_new_words_are_encoded_together(monkeypatch):
    """Made-up words, with marks and letters that combine across their edges, in blocks smaller than all texts."""
    monkeypatch.setattr(packing, "BLOCK_BYTES", 4000)
    with open(FILE, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    tokenizer, encoded = encoder._tokenizer, []

    class Counting:
        def encode(self, text, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

    encoder._tokenizer = Counting()
    ends = ["", ".", "?!", "\u0301", "É", "-3", "\ta", "'s", "ΣΑΣ."]
    texts = [" ".join(f"{'abcdefghij'[i % 10]}{k:b}\u0327{end} \u0301x{end}\n" for k, end in enumerate(ends)) for i in range(99)]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode(pa.array(texts))) == expected
    assert 0 < len(encoded) < 10
    encoded.clear()
    assert list(encoder.encode(pa.array([None, *texts]))) == [b"", *expected]
    assert not encoded
