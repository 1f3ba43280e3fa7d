"""Token operators: explode, count, unpivot, stack, and fourth-field counts.

All operators take and return DataFrames and use built-in expressions only.
Counting is a ``groupBy(...).count()``: Spark aggregates partially before the
shuffle, so a hot token (``the`` is a large share of all words) collapses to
one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import COMMA, TAB, WHITESPACE, first_char, split_first, split_tokens
from linework.operators.records import compute_once

def explode_tokens(
    lines: DataFrame,
    line_col: str = "line",
    delimiters: str = WHITESPACE,
    keep: Iterable[str] = (),
    position: bool = False,
) -> DataFrame:
    """One row per token of every line, split with the Java split rule.

    Output: ``keep`` columns, ``position`` (zero-based ``int``, when
    requested) and ``token``.
    """
    keep = list(keep)
    tokens = split_tokens(F.col(line_col), delimiters)
    if position:
        return lines.select(*keep, F.posexplode(tokens).alias("position", "token"))
    return lines.select(*keep, F.explode(tokens).alias("token"))


def count_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Frequency of each distinct token: ``(token, n)``."""
    return tokens.groupBy(F.col(token_col).alias("token")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def sum_weights(weighted: DataFrame) -> DataFrame:
    """Sum the weight ``n`` per distinct ``token``."""
    return weighted.groupBy("token").agg(F.sum("n").cast("bigint").alias("n"))


def word_count(lines: DataFrame, line_col: str = "line", delimiters: str = WHITESPACE) -> DataFrame:
    """Count tokens of the lines split at any of ``delimiters`` (white space by default)."""
    return count_tokens(explode_tokens(lines, line_col, delimiters))


def word_count_tab(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count tab-separated fields; spaces stay inside tokens."""
    return word_count(lines, line_col, TAB)


def key_value_split(
    lines: DataFrame, line_col: str = "line", keep: Iterable[str] = ("file_name", "line_no"), sep: str = TAB
) -> DataFrame:
    """Split each line at its first ``sep`` into ``key`` and ``value``.

    No separator: the whole line is the key and the value is ``""``.
    """
    key, value = split_first(F.col(line_col), sep)
    return lines.select(*keep, key.alias("key"), value.alias("value"))


def unpivot_key_value(pairs: DataFrame) -> DataFrame:
    """Two weighted rows per key/value row, ``(key, 1)`` and ``(value, 1)``.

    A narrow ``Generate``: no aggregation, no shuffle, no de-duplication.
    """
    return pairs.select(F.explode(F.array("key", "value")).alias("token"), F.lit(1).cast("bigint").alias("n"))


def key_value_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Weighted tokens of a key/value source (key and value, weight 1 each)."""
    return unpivot_key_value(key_value_split(lines, line_col, keep=()))


def comma_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Weighted tokens of a comma source: each comma token with weight ``"1"``.

    The weight comes as text, the way a comma file states counts; callers
    bring it to a common type with :func:`union_weighted`.
    """
    return explode_tokens(lines, line_col, COMMA).select("token", F.lit("1").alias("n"))


def union_weighted(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` of weighted token frames, each cast to ``(token string, n bigint)``.

    A weight that does not parse as an integer fails the job.
    """
    typed = []
    for frame in frames:
        weight = F.col("n").try_cast("bigint")
        failure = F.raise_error(F.concat(F.lit("token weight is not an integer: "), F.col("n").cast("string")))
        weight = F.coalesce(weight, failure.cast("bigint"))
        typed.append(frame.select(F.col("token").cast("string").alias("token"), weight.alias("n")))
    out = typed[0]
    for frame in typed[1:]:
        out = out.unionByName(frame)
    return out


def field_count(lines: DataFrame, line_col: str = "line", sep: str = COMMA) -> DataFrame:
    """Add ``fields``: the number of tokens a line has after the split rule."""
    return compute_once(lines, lines.columns, "fields", F.size(split_tokens(F.col(line_col), sep)))


def short_lines(lines: DataFrame, min_fields: int = 4, line_col: str = "line", sep: str = COMMA) -> DataFrame:
    """Lines with fewer than ``min_fields`` tokens: ``file_name, line_no, line, fields``."""
    counted = field_count(lines.select("file_name", "line_no", line_col), line_col, sep)
    short = counted.filter(F.col("fields") < min_fields)
    return short.select("file_name", "line_no", line_col, F.col("fields").cast("int").alias("fields"))


def _positioned_tokens(lines: DataFrame, position: int, line_col: str, sep: str) -> DataFrame:
    """Tokens with positions, of the lines long enough to have ``position``."""
    staged = compute_once(lines, [], "_tokens", split_tokens(F.col(line_col), sep)).filter(F.size("_tokens") > position)
    return staged.select(F.posexplode("_tokens").alias("position", "token"))


def _counts_with_flag(lines: DataFrame, position: int, line_col: str, sep: str) -> DataFrame:
    """``(token, n, at_position)``: occurrences over all positions, and whether it ever sat at ``position``."""
    return (
        _positioned_tokens(lines, position, line_col, sep)
        .groupBy("token")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.max(F.col("position") == position).alias("at_position"))
    )


def semi_join_token_count(lines: DataFrame, position: int = 3, line_col: str = "line", sep: str = COMMA) -> DataFrame:
    """For each token ever found at ``position``, its count over all positions.

    Lines with too few tokens contribute nothing. One scan and one shuffle:
    the membership test is an aggregate flag rather than a join.
    """
    counts = _counts_with_flag(lines, position, line_col, sep)
    return counts.filter("at_position").select("token", "n")


def semi_join_initial_count(lines: DataFrame, position: int = 3, line_col: str = "line", sep: str = COMMA) -> DataFrame:
    """Count every non-empty token whose first character starts some token at ``position``.

    The set of initials holds single Unicode code points, so it can never
    exceed 1,114,112 rows; that proven bound is what allows broadcasting it.
    """
    counts = _counts_with_flag(lines, position, line_col, sep).filter(F.col("token") != "")
    initials = counts.filter("at_position").select(first_char("token").alias("initial")).distinct()
    # The condition also names the count (always positive), which keeps the
    # semi join above the aggregate: each distinct token is probed once,
    # instead of every occurrence before the partial aggregation.
    matches = (first_char(counts["token"]) == initials["initial"]) & (counts["n"] > 0)
    return counts.join(F.broadcast(initials), matches, "left_semi").select("token", "n")
