"""Scores against a plain computation over all word pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from linework.llm import scoring


def _expected(rows):
    pairs, counts, own = Counter(), Counter(), {}
    for doc_id, text in rows:
        words = (text or "").split()
        marked = ["\n", *words, "\n"] if words else []
        own[doc_id] = Counter(zip(marked, marked[1:]))
        pairs += own[doc_id]
        counts.update(marked[1:])
    total = sum(counts.values())
    for doc_id, mine in own.items():
        score = 0.0
        for (a, b), n in mine.items():
            others = pairs[a, b] - n
            score += n * math.log(others / counts[a] if others else scoring.BACKOFF * counts[b] / total)
        yield doc_id, (sum(mine.values()), score / sum(mine.values()) if mine else None)


@pytest.mark.parametrize("share", [20, 2000])
def test_scores_match_a_plain_computation(documents, monkeypatch, share):
    monkeypatch.setattr(scoring, "FREQUENT_SHARE", share)
    rng = random.Random(share)
    vocabulary = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)]
    rows = [(0, None), (1, ""), (2, "once"), (3, "the " * 3000), (4, "é 😀\x1f é")]
    rows += [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 120)))) for i in range(10, 150)]
    got = {r.doc_id: (r.n_scored, r.log_score) for r in scoring.score_documents(documents(rows).repartition(3)).collect()}
    expected = dict(_expected(rows))
    assert set(got) == set(expected)
    for doc_id, (n, score) in expected.items():
        assert got[doc_id] == (n, score if score is None else pytest.approx(score, rel=1e-4)), doc_id


def test_empty_table_and_null_id(documents):
    assert scoring.score_documents(documents([])).count() == 0
    rows = scoring.score_documents(documents([(None, "a b"), (1, "a b")])).collect()
    assert {(r.doc_id, r.n_scored) for r in rows} == {(None, 3), (1, 3)}
