"""Building blocks for the reference SQL that tests run on DuckDB.

Each job module keeps, next to its job, a ``*_SQL`` constant stating in
plain SQL what the job returns over the same input tables. These helpers
spell the shared rules once: the Java split rule and strict integers.
"""

from __future__ import annotations

# Space, tab, LF, vertical tab, form feed, CR as a DuckDB string expression.
WHITESPACE_CHARS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
WHITESPACE_CLASS = r"'[ \t\n\x0B\f\r]'"


def split_sql(expr: str, kind: str) -> str:
    """SQL for the split rule over ``expr``; ``kind`` is ``ws``, ``tab`` or ``comma``."""
    if kind == "ws":
        chars, splitter = WHITESPACE_CHARS, lambda x: f"regexp_split_to_array({x}, {WHITESPACE_CLASS})"
    elif kind == "tab":
        chars, splitter = "chr(9)", lambda x: f"string_split({x}, chr(9))"
    elif kind == "comma":
        chars, splitter = "','", lambda x: f"string_split({x}, ',')"
    else:
        raise ValueError(kind)
    stripped = f"rtrim({expr}, {chars})"
    return f"(CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] ELSE {splitter(stripped)} END)"


def strict_int_sql(expr: str) -> str:
    """SQL: ``expr`` as BIGINT when it is an optional sign plus ASCII digits within 64 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"
