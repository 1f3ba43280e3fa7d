"""Validation of delimited text lines into typed records plus a quarantine.

A *line table* has one row per line of a file: ``file_name``, ``line_no`` and
``line`` (see :mod:`linework.sources.lines`). A :class:`LineLayout` says how
a line splits and which fields must be strict 64-bit integers.
:func:`parse_lines` splits every line once and adds the typed fields and a
``reason`` column, NULL for a valid line. Valid records and quarantined lines
are then two filters over the same frame, so one scan can feed both (see
:func:`linework.sinks.tables.write_outcomes`).

Reasons:

* ``too_few_fields``: after the split rule fewer than ``min_fields`` remain;
* ``layout.bad_reason`` (``bad_number`` by default): a required integer field
  is not an optional sign plus ASCII digits within 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import strict_long
from linework.functions.text import TAB, split_tokens

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
BAD_ID = "bad_id"


@dataclass(frozen=True)
class LineLayout:
    """How a delimited line is split and typed.

    ``integers`` and ``texts`` are ``(column name, zero-based position)``
    pairs. Fields not named are never looked at, so extra fields do not make
    a line invalid.
    """

    min_fields: int
    integers: tuple[tuple[str, int], ...]
    texts: tuple[tuple[str, int], ...] = ()
    sep: str = TAB
    bad_reason: str = BAD_NUMBER

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.texts] + [name for name, _ in self.integers]


# Mobile traffic log: subscriber in field 1, four counters in fields 6 to 9.
TRAFFIC = LineLayout(
    min_fields=10,
    texts=(("subscriber", 1),),
    integers=(("up_packets", 6), ("down_packets", 7), ("up_payload", 8), ("down_payload", 9)),
)
# The same log with the host, and for jobs that follow it in time with the report time in epoch milliseconds.
TRAFFIC_HOSTS = replace(TRAFFIC, texts=(("subscriber", 1), ("host", 4)))
TRAFFIC_EVENTS = replace(TRAFFIC_HOSTS, integers=(("report_ms", 0), *TRAFFIC.integers))
# Integer pairs and triples.
PAIRS = LineLayout(min_fields=2, integers=(("first", 0), ("second", 1)))
TRIPLES = LineLayout(min_fields=3, integers=(("first", 0), ("second", 1), ("third", 2)))
# Trade file: user id as text, amount as a signed integer.
TRADES = LineLayout(min_fields=2, texts=(("id", 0),), integers=(("amount", 1),))
# Join inputs: numeric id, then a text payload.
JOIN_INPUT = LineLayout(min_fields=2, integers=(("id", 0),), texts=(("payload", 1),), bad_reason=BAD_ID)


def compute_once(df: DataFrame, keep: Sequence[str], name: str, expr: Column) -> DataFrame:
    """``df``'s ``keep`` columns plus ``expr`` as ``name``, evaluated once per row.

    A filter on columns derived from a projected expression is pushed below
    the projection with the expression substituted at every reference, so a
    split referenced by ten field checks would run ten times per row. The
    value is therefore produced by a one-row ``inline`` generator, which
    filters cannot be pushed through.
    """
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))


def parse_lines(
    lines: DataFrame,
    layout: LineLayout,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    line_col: str = "line",
) -> DataFrame:
    """Split and type every line; add the layout's columns and ``reason``.

    Output columns: ``keep``, ``line_col``, the layout's text and integer
    columns (NULL when the line is invalid) and ``reason``.
    """
    fields = F.col("_fields")
    staged = compute_once(lines, [*keep, line_col], "_fields", split_tokens(F.col(line_col), layout.sep))

    ints = {name: strict_long(F.get(fields, pos)) for name, pos in layout.integers}
    all_ints: Column = F.lit(True)
    for value in ints.values():
        all_ints = all_ints & value.isNotNull()
    short = F.size(fields) < layout.min_fields
    reason = (
        F.when(short, F.lit(TOO_FEW_FIELDS))
        .when(~all_ints, F.lit(layout.bad_reason))
        .otherwise(F.lit(None).cast("string"))
    )
    texts = [F.when(~short, F.get(fields, pos)).alias(name) for name, pos in layout.texts]
    typed = [value.alias(name) for name, value in ints.items()]
    return staged.select(*keep, F.col(line_col), *texts, *typed, reason.alias("reason"))


def valid_records(parsed: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Rows of :func:`parse_lines` that passed validation, typed columns only."""
    return parsed.filter(F.col("reason").isNull()).select(*keep, *layout.columns)


def quarantined(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """Rows of :func:`parse_lines` that failed validation, with the line and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, F.col(line_col), "reason")
