"""Groups and link counts against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from linework.llm import similar


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    links, group = {d: 0 for d, _ in sets}, {d: d for d, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if len(x & y) >= 0.8 * len(x | y):
                links[a] += 1
                links[b] += 1
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (group[d], links[d]) for d in links}


def _rows(seed, size):
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, "only three words"), (3, "only three words"), (4, "x " * 500)]
    originals = [[f"w{rng.randrange(300)}" for _ in range(rng.randint(40, 200))] for _ in range(12)]
    footer = [f"f{i}" for i in range(30)]
    for i in rng.sample(range(10, 10**6), size):
        words = list(rng.choice(originals[:3] if rng.random() < 0.5 else originals))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 9])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words + (footer if rng.random() < 0.3 else []))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_and_links_match_all_pairs(documents, seed):
    rows = _rows(seed, 250)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_documents(documents(rows)).collect()}
    expected = _expected(rows)
    assert set(got) == set(expected)
    assert sum(n for _, n in got.values()) >= 0.99 * sum(n for _, n in expected.values())
    assert all(got[d][1] <= expected[d][1] for d in got)
    assert sum(got[d][0] == expected[d][0] for d in got) >= 0.98 * len(got)


def test_large_buckets_are_split_without_loss(documents, monkeypatch):
    monkeypatch.setattr(similar, "BUCKET_SETS", 10)
    rows = _rows(3, 120)
    got = {r.doc_id: r.n_links for r in similar.similar_documents(documents(rows)).collect()}
    expected = _expected(rows)
    assert sum(got.values()) >= 0.97 * sum(n for _, n in expected.values())
    assert all(got[d] <= expected[d][1] for d in got)


def test_odd_rows(documents):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")]
    got = sorted(((r.doc_id, r.class_id) for r in similar.similar_documents(documents(rows)).collect()), key=str)
    assert got == [(7, None), (7, None), (None, None)]
    assert similar.similar_documents(documents([])).count() == 0


def test_sets_are_split_into_nodes_once(documents, capsys):
    """What follows reads the few shared nodes, so rows with all nodes are not shuffled for each use."""
    docs = documents([(i, f"a b c d e f g h i j {'k' * (i % 3)}") for i in range(9)])
    sets = docs.select("doc_id", "text").mapInArrow(similar._paths, similar.SETS_SCHEMA)
    buckets = similar._buckets(sets.select("doc", "paths"))
    buckets.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "inline" not in plan and "MapInArrow" not in plan
    assert buckets.count() > 0
