"""Counts that describe a text, as column expressions.

Words are runs of characters other than ASCII white space, lines are separated
by line feeds. All counts of an empty text are 0.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.llm.columns import WORD_PATTERN, let

#: Characters that mark tables, markup and junk rather than prose.
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, size: int = 8) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more in ``words``."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))

    def repeated_starts(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            o,
                            lambda x, j: F.struct(
                                x["i"].alias("i"),
                                (
                                    x["h"].eqNullSafe(F.get(o, j - 1)["h"]) | x["h"].eqNullSafe(F.get(o, j + 1)["h"])
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            starts,
            state,
            lambda s, i: F.struct((i + size).alias("end"), (s["n"] + i + size - F.greatest(i, s["end"])).alias("n")),
        )["n"]

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) < F.size(w), covered(repeated_starts(w))).otherwise(0)

    return F.when(F.size(words) > size, let(let(hashes, windows), count)).otherwise(0)


def text_statistics(text: Column, repeats: bool = True) -> Column:
    """A struct of counts; ``n_repeat_words``, the dearest of them, only on request."""

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
        n_lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
        columns = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")),
            "n_symbols": _count_of(text, SYMBOLS),
            "n_digits": _count_of(text, string.digits),
            "n_marks": _count_of(text, "!?.,;:"),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        }
        if repeats:
            columns["n_repeat_words"] = repeated_words(words)
        return let(
            n_lines,
            lambda n: F.struct(
                *[c.cast("long").alias(name) for name, c in columns.items()],
                n["all"].cast("long").alias("n_lines"),
                (n["all"] - n["distinct"]).cast("long").alias("n_dup_lines"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), counts)


def text_shares(counts: str | Column) -> dict[str, Column]:
    """Length-independent features from a struct column of :func:`text_statistics`."""
    counts = F.col(counts) if isinstance(counts, str) else counts

    def share(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "word_length": share("word_chars", "n_words"),
        "distinct_words": share("n_distinct_words", "n_words"),
        "symbols": share("n_symbols", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "marks": share("n_marks", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
    }
