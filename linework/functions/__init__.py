"""Scalar column expressions shared by the operators: splitting, parsing, formatting."""

from linework.functions.numbers import is_strict_long, strict_long, sum_or_fail
from linework.functions.text import (
    COMMA,
    TAB,
    WHITESPACE,
    first_char,
    format_line,
    split_first,
    split_tokens,
)

__all__ = [
    "COMMA",
    "TAB",
    "WHITESPACE",
    "first_char",
    "format_line",
    "is_strict_long",
    "split_first",
    "split_tokens",
    "strict_long",
    "sum_or_fail",
]
