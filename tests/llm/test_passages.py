"""Removed passages against a plain search for every window of words."""

from __future__ import annotations

import random
import re

import pytest

from linework.llm.passages import WINDOW, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows):
    seen, split = {}, []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        split.append((doc_id, words))
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i : i + WINDOW])
            seen[key] = min(seen.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = {
            i + k
            for i in range(len(words) - WINDOW + 1)
            if seen[tuple(words[i : i + WINDOW])] < doc_id
            for k in range(WINDOW)
        }
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("block", [200, 4 << 20])
def test_removals_match_a_plain_search(documents, block):
    rng = random.Random(block)
    common = [" ".join(rng.choices("abcdefgh", k=n)) for n in (12, 13, 14, 40, 200)]
    rows = [(0, None), (1, ""), (2, "x " * 50), (3, "x\t" * 30 + "é y"), (9, common[4]), (8, common[4] + "\x1f")]
    for i in rng.sample(range(10, 500), 60):
        parts = [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(50)} {i}" for _ in range(rng.randint(1, 6))]
        rows.append((i, rng.choice([" ", "\n", " \r\n"]).join(parts)))
    got = remove_repeated_passages(documents(rows).repartition(3), block).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows))


def test_null_ids_and_empty_table(documents):
    passage = " ".join(map(str, range(20)))
    rows = [(None, passage), (5, passage), (5, passage)]
    got = [tuple(r) for r in remove_repeated_passages(documents(rows)).collect()]
    assert sorted(got, key=str) == [(5, 20, 20, ""), (5, 20, 20, ""), (None, 20, 0, passage)]
    assert remove_repeated_passages(documents([])).count() == 0
