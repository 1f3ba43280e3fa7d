"""Column expressions for splitting and formatting text lines.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation on the JVM.

The split rule is the one classic Java/Hadoop jobs rely on
(``String.split`` with no limit):

* every single delimiter character separates two tokens, so a doubled or
  leading delimiter yields an empty token;
* trailing empty tokens are dropped;
* an empty line yields one empty token, a line made only of delimiters
  yields no token at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's regex class ``\s`` matches: space, tab, line feed,
# vertical tab, form feed and carriage return. No-break space, ideographic
# space and zero-width space are deliberately not part of it.
WHITESPACE = " \t\n\x0b\x0c\r"
TAB = "\t"
COMMA = ","


def _char_class(chars: str) -> str:
    """Java regex character class matching any one of ``chars``."""
    return "[" + "".join(_escape_for_class(c) for c in chars) + "]"


def _escape_for_class(c: str) -> str:
    code = ord(c)
    if c.isalnum():
        return c
    return "\\x{%x}" % code


def _single_char_pattern(chars: str) -> str:
    """Pattern for ``split``: a literal single character where possible.

    Java's ``String.split`` skips the regex engine for a one-character
    pattern that is not a regex meta character, which is the common case
    (tab, comma).
    """
    if len(chars) == 1 and chars not in ".$|()[{^?*+\\":
        return chars
    if len(chars) == 1:
        return re.escape(chars)
    return _char_class(chars)


def split_tokens(line: Column | str, delimiters: str = WHITESPACE) -> Column:
    """Split ``line`` at every single delimiter character, Java style.

    ``delimiters`` is a set of characters, any one of which separates
    tokens. Returns ``array<string>``; never null for a non-null line.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line, F.lit(delimiters))
    # Only a line that starts with a delimiter can consist of delimiters alone;
    # testing its first character first keeps the trim to one pass for all
    # other lines.
    starts_with_delimiter = F.substring(line, 1, 1).isin(list(delimiters))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(starts_with_delimiter & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _single_char_pattern(delimiters), -1))
    )


def split_first(line: Column | str, delimiter: str = TAB) -> tuple[Column, Column]:
    """Split at the first ``delimiter``: (text before it, text after it).

    With no delimiter the whole line is the key and the value is ``""``;
    later delimiters stay in the value. Neither column is ever null for a
    non-null line.
    """
    line = F.col(line) if isinstance(line, str) else line
    at = F.instr(line, delimiter)
    key = F.when(at > 0, F.substring(line, F.lit(1), at - 1)).otherwise(line)
    value = F.when(at > 0, F.substring(line, at + len(delimiter), F.lit(2**31 - 1))).otherwise(F.lit(""))
    return key, value


def first_char(token: Column | str) -> Column:
    """First Unicode code point of ``token`` (``""`` for an empty token)."""
    token = F.col(token) if isinstance(token, str) else token
    return F.substring(token, 1, 1)


def format_line(columns: list[Column | str], sep: str = TAB, null_text: str = "null") -> Column:
    """Join values into one delimited text line.

    Values are cast to text; a NULL prints as ``null_text`` so the columns
    never shift (``concat_ws`` alone would skip NULLs).
    """
    parts = []
    for c in columns:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit(null_text)))
    return F.concat_ws(sep, *parts)
