"""Jobs over key/value lines (``kv_lines``) and comma lines (``csv_lines``).

Key/value lines split at their first tab; comma lines split at every comma
with the Java split rule. The two sources can be stacked into one weighted
token frame, each read with its own format, and summed per token.

The fourth-field jobs look at comma lines with at least four tokens; shorter
lines are set aside (see :func:`csv_short_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators import tokens
from linework.plans.duckdb_sql import split_sql
from linework.sinks.tables import write_table
from linework.sinks.text import refuse_nested_outputs, write_lines
from linework.sources.lines import read_line_table

FOURTH = 3  # zero-based position of the fourth comma field

_KV_KEY = "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END"
_KV_VALUE = "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END"
_CSV_SPLIT = split_sql("line", "comma")

KEY_VALUE_SPLIT_SQL = f"""
SELECT file_name, line_no, {_KV_KEY} AS key, {_KV_VALUE} AS value FROM kv_lines
"""

KEY_VALUE_UNPIVOT_SQL = f"""
SELECT {_KV_KEY} AS token, 1::BIGINT AS n FROM kv_lines
UNION ALL
SELECT {_KV_VALUE} AS token, 1::BIGINT AS n FROM kv_lines
"""

COMMA_TOKEN_COUNT_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest({_CSV_SPLIT}) AS token FROM csv_lines)
GROUP BY token
"""

TOKEN_SOURCES_UNION_SQL = f"""
{KEY_VALUE_UNPIVOT_SQL}
UNION ALL
SELECT unnest({_CSV_SPLIT}) AS token, 1::BIGINT AS n FROM csv_lines
"""

TOKEN_COUNT_TWO_SOURCES_SQL = f"""
SELECT token, sum(n)::BIGINT AS n FROM ({TOKEN_SOURCES_UNION_SQL}) GROUP BY token
"""

_VALID_CSV = f"""
v AS (SELECT t FROM (SELECT {_CSV_SPLIT} AS t FROM csv_lines) WHERE len(t) >= 4),
toks AS (SELECT unnest(t) AS token FROM v)
"""

FOURTH_FIELD_TOKEN_COUNT_SQL = f"""
WITH {_VALID_CSV}
SELECT token, count(*)::BIGINT AS n FROM toks
WHERE token IN (SELECT t[4] FROM v)
GROUP BY token
"""

FOURTH_FIELD_INITIAL_COUNT_SQL = f"""
WITH {_VALID_CSV}
SELECT token, count(*)::BIGINT AS n FROM toks
WHERE token <> '' AND substring(token, 1, 1) IN (SELECT substring(t[4], 1, 1) FROM v WHERE t[4] <> '')
GROUP BY token
"""

CSV_SHORT_LINES_SQL = f"""
SELECT file_name, line_no, line, len({_CSV_SPLIT})::INTEGER AS fields FROM csv_lines WHERE len({_CSV_SPLIT}) < 4
"""


def _kv(spark: SparkSession, tables_dir: str, columns=("line",)) -> DataFrame:
    return read_line_table(spark, tables_dir, "kv_lines", list(columns))


def _csv(spark: SparkSession, tables_dir: str, columns=("line",)) -> DataFrame:
    return read_line_table(spark, tables_dir, "csv_lines", list(columns))


def key_value_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, key, value`` for every key/value line (split at the first tab)."""
    return tokens.key_value_split(_kv(spark, tables_dir, ("file_name", "line_no", "line")))


def key_value_unpivot(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Two weighted rows per key/value line, ``(key, 1)`` and ``(value, 1)``; map-only.

    With ``output`` the rows are written as ``token<TAB>1`` lines in input
    order, without grouping or sorting.
    """
    rows = tokens.key_value_tokens(_kv(spark, tables_dir))
    if output:
        write_lines(rows, output, ["token", "n"])
    return rows


def comma_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of comma-separated tokens over the comma lines."""
    return tokens.count_tokens(tokens.comma_tokens(_csv(spark, tables_dir)))


def token_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted tokens of both sources, each parsed in its own format, as ``(token, n bigint)``."""
    return tokens.union_weighted([tokens.key_value_tokens(_kv(spark, tables_dir)), tokens.comma_tokens(_csv(spark, tables_dir))])


def token_sources_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``UNION ALL`` of the key/value and comma token rows, no de-duplication."""
    return token_sources(spark, tables_dir)


def token_count_two_sources(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Token weights summed over the key/value and comma sources."""
    counts = tokens.sum_weights(token_sources(spark, tables_dir))
    if output:
        write_lines(counts, output, ["token", "n"], order_by=["token"])
    return counts


def csv_short_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Comma lines with fewer than four tokens: ``file_name, line_no, line, fields``.

    These are the lines the fourth-field jobs set aside; with ``output``
    they are written as a Parquet table.
    """
    short = tokens.short_lines(_csv(spark, tables_dir, ("file_name", "line_no", "line")), FOURTH + 1)
    if output:
        write_table(short, output)
    return short


def _fourth_field_job(spark, tables_dir, counter, output, quarantine) -> DataFrame:
    refuse_nested_outputs(output, quarantine)
    lines = _csv(spark, tables_dir, ("file_name", "line_no", "line"))
    counts = counter(lines, FOURTH)
    if quarantine:
        write_table(tokens.short_lines(lines, FOURTH + 1), quarantine)
    if output:
        write_lines(counts, output, ["token", "n"], order_by=["token"])
    return counts


def fourth_field_token_count(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """For each token ever in the fourth comma field, its count over all fields of valid lines."""
    refuse_nested_outputs(output, quarantine)
    return _fourth_field_job(spark, tables_dir, tokens.semi_join_token_count, output, quarantine)


def fourth_field_initial_count(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Count every non-empty token whose first character starts some fourth comma field."""
    refuse_nested_outputs(output, quarantine)
    return _fourth_field_job(spark, tables_dir, tokens.semi_join_initial_count, output, quarantine)
