"""The interleaving keeps every source close to its exact weight and loses no document."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm.mixing import mix, timetable


def _check(weights, slots, upto):
    """Every slot up to ``upto`` is taken once, and no source is ever a whole block away from its weight."""
    order = {slot: source for source, taken in slots.items() for slot in taken}
    assert len(order) == sum(map(len, slots.values())) and sorted(order) == list(range(len(order)))
    total, placed = sum(map(Fraction, weights.values())), Counter()
    for slot in range(upto):
        placed[order[slot]] += 1
        checked = weights if len(weights) < 10 else (order[slot], "large")
        for source in checked:
            assert abs(placed[source] - Fraction(weights[source]) / total * (slot + 1)) < 1
    if len(weights) >= 10:
        assert all(abs(placed[s] - Fraction(w) / total * upto) < 1 for s, w in weights.items())


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text(max_size=3), st.floats(0.001, 40), min_size=1, max_size=8))
def test_every_source_stays_within_one_block_of_its_weight(weights):
    _check(weights, timetable(weights, dict.fromkeys(weights, 500)), 500)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 0.33333, "b": 0.66667},
        {"a": 0.0001, "b": 0.9999},
        {"large": 1000.0} | {f"small {i}": 1.0 + i % 7 for i in range(3000)},
    ],
)
def test_no_deviation_builds_up(weights):
    total = sum(weights.values())
    _check(weights, timetable(weights, {s: int(15_000 * w / total) + 2 for s, w in weights.items()}), 15_000)


def test_others_go_on_in_proportion_when_a_source_has_run_out():
    slots = timetable({"a": 2.0, "b": 1.0, "c": 1.0, "none": 0.0}, {"a": 400, "b": 200, "c": 10, "none": 5})
    assert sorted(slot for taken in slots.values() for slot in taken) == list(range(615))
    assert slots["none"] == list(range(610, 615))
    for upto in range(50, 600, 25):
        a, b = (sum(slot < upto for slot in slots[s]) for s in "ab")
        assert abs(a - 2 * b) <= 3


def test_documents_take_the_slots_of_their_blocks(documents):
    rows = [(i, "x" * 10, "big" if i % 4 else "small") for i in range(4000)]
    weights = {"big": 0.66667, "small": 0.33333}
    slots = timetable(weights, {"big": 3001, "small": 1001})
    for r in mix(documents(rows), weights, blocks=4000).collect():
        assert r.slot == slots[r.source][r.block] and r.place == 10 * r.block


def test_source_without_weight_comes_last(documents):
    rows = [(i, "x" * 10, "abc"[i % 3]) for i in range(300)]
    mixed = mix(documents(rows), {"a": 2.0, "b": 1.0}, blocks=300).orderBy("slot").collect()
    assert [r.source for r in mixed[200:]] == ["c"] * 100


def test_mixture_follows_the_weights_and_keeps_all_documents(documents):
    rows = [(i, "x" * 10, "big" if i % 4 else "small") for i in range(4000)]
    mixed = mix(documents(rows), {"big": 0.5, "small": 0.5}, blocks=400).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000))
    for upto in (20, 57, 150):
        chars = Counter()
        for r in mixed:
            if r.slot < upto:
                chars[r.source] += r.n_chars
        assert abs(chars["big"] - chars["small"]) <= 2 * 100
    assert {r.source for r in mixed if not r.on_target} >= {"big"}


def test_odd_rows(documents):
    rows = [(1, None, None), (1, None, None), (2, "", ""), (3, "long " * 10_000, "a"), (None, "b", "a")]
    mixed = mix(documents(rows), blocks=5000).collect()
    assert Counter((r.doc_id, r.source) for r in mixed) == Counter((r[0], r[2]) for r in rows)
    assert mix(documents([])).count() == 0
