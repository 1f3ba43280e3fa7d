"""Suffix arrays against plain sorting, and removed strings against a plain search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.llm.suffixes import (
    SHARDS_PER_PARTITION, WINDOW, long_repeats, remove_repeated_strings, repeated_strings, shard_pieces, suffix_array,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60) | st.lists(st.integers(1, 200), max_size=60))
def test_suffix_array_sorts_all_suffixes(values):
    text = [*values, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("window", [3, 8, 20])
def test_long_repeats(window):
    rng = random.Random(window)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(30)]
    data = "".join(p + "\x00" for p in parts).encode().replace(b"\x00", b"\xff")
    strings = [data[i : i + window] for i in range(len(data))]
    times = Counter(s for s in strings if len(s) == window and b"\xff" not in s)
    assert long_repeats(np.frombuffer(data, np.uint8), window).tolist() == [times[s] > 1 for s in strings]


def _expected(rows):
    times = Counter()
    for _, text in rows:
        data = (text or "").encode()
        times.update(data[i : i + WINDOW] for i in range(len(data) - WINDOW + 1))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - WINDOW + 1):
            if times[data[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\x01" * WINDOW
        spans = sum(1 for a, b in zip(b"\x00" + gone, gone) if b > a)
        yield doc_id, len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)


@pytest.mark.parametrize("block", [1000, 4 << 20])
def test_removals_match_a_plain_search(documents, block):
    rng = random.Random(block)

    def prose(n):
        return "".join(rng.choices("abcdé fgh", k=n))

    common = [prose(n) for n in (150, 198, 199, 200, 201, 350, 900)]
    rows = [(0, None), (1, ""), (2, "ab" * 400), (3, "x" * 201), (4, "y" * 200), (5, common[6]), (6, common[6])]
    for i in range(10, 70):
        parts = [rng.choice(common) if rng.random() < 0.5 else prose(rng.randint(1, 300)) for _ in range(rng.randint(1, 5))]
        rows.append((i, "".join(parts)))
    got = remove_repeated_strings(documents(rows).repartition(3), block).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == sorted(_expected(rows))


def _with_common_parts(count):
    """Made-up texts that share a short line, a longer passage and a phrase said over and over."""
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    line, passage = prose(60), prose(260)
    return [(i, "".join(prose(250) + c for c in (line, passage, "Is on. " * 90, ""))) for i in range(count)]


def test_partitions_hold_equally_many_shards(documents):
    pieces = shard_pieces(documents(_with_common_parts(100)))
    counts = pieces.groupBy(F.spark_partition_id().alias("at")).agg(F.count_distinct("shard").alias("n")).collect()
    assert {r.n for r in counts} == {SHARDS_PER_PARTITION}
    # Grouping by shard keeps them where they are.
    plan = repeated_strings(documents([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_common_strings_are_removed_too(documents):
    rows = _with_common_parts(60)
    rows += [(None, "Is on. " * 70), (200, None), (201, ""), rows[5]]
    got = remove_repeated_strings(documents(rows)).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=str) == sorted(_expected(rows), key=str)


def test_empty_table(documents):
    assert remove_repeated_strings(documents([])).count() == 0
