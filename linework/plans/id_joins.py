"""Jobs over two kinds of join input: name files and value files.

``join_lines`` holds ids that lack a partner; in ``paired_lines``, which the strict
join reads, every id should have one.

A line's kind comes from its path: ``file1`` marks a name file, ``file2`` a
value file, and a path holding both counts as ``file2``. A path with neither
fails the job. Lines are ``id<TAB>payload``; the id is a strict 64-bit
integer (``007`` is 7) and the payload is field 1. Lines that cannot join are
quarantined with the reason.

The join itself is one grouped aggregate per id (see
:mod:`linework.operators.joins`): the greatest name payload and the greatest
value payload in UTF-8 byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import joins, records
from linework.plans.duckdb_sql import split_sql, strict_int_sql
from linework.sinks.tables import write_table
from linework.sinks.text import refuse_nested_outputs, write_lines
from linework.sources.lines import read_line_table


def _parsed_sql(table: str) -> str:
    return f"""
s AS (SELECT file_name, line_no, line,
        CASE WHEN contains(file_name, 'file2') THEN 'file2' WHEN contains(file_name, 'file1') THEN 'file1' END AS tag,
        {split_sql('line', 'tab')} AS f
      FROM {table}),
r AS (SELECT *, {strict_int_sql('f[1]')} AS id, f[2] AS payload,
        CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN {strict_int_sql('f[1]')} IS NULL THEN 'bad_id' END AS reason
      FROM s)
"""


JOIN_LINES_TAGGED_SQL = """
SELECT CASE WHEN contains(file_name, 'file2') THEN 'file2' WHEN contains(file_name, 'file1') THEN 'file1' END AS tag,
       file_name, line_no, line
FROM join_lines
"""


def _matched_sql(table: str) -> str:
    return f"""
WITH {_parsed_sql(table)}
SELECT id, max(payload) FILTER (WHERE tag = 'file1') AS name, max(payload) FILTER (WHERE tag = 'file2') AS value
FROM r WHERE reason IS NULL
GROUP BY id
HAVING count(*) FILTER (WHERE tag = 'file1') > 0 AND count(*) FILTER (WHERE tag = 'file2') > 0
"""


#: For tables in which every id has a partner.
TWO_FILE_JOIN_SQL = _matched_sql("paired_lines")
TWO_FILE_JOIN_MATCHED_SQL = _matched_sql("join_lines")

JOIN_INVALID_LINES_SQL = f"""
WITH {_parsed_sql('join_lines')}
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL AND tag IS NOT NULL
"""


def tagged_lines(spark: SparkSession, tables_dir: str, table: str = "join_lines") -> DataFrame:
    """Every join input line with its ``tag``: ``tag, file_name, line_no, line``."""
    return joins.tag_lines(read_line_table(spark, tables_dir, table))


def join_lines_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each join input line by the kind of file it came from."""
    return tagged_lines(spark, tables_dir)


def parse_join_lines(spark: SparkSession, tables_dir: str, table: str = "join_lines") -> DataFrame:
    """Tagged and validated lines: ``tag, file_name, line_no, line, id, payload, reason``."""
    tagged = tagged_lines(spark, tables_dir, table)
    return records.parse_lines(tagged, records.JOIN_INPUT, keep=("tag", "file_name", "line_no"))


def _cogrouped(spark: SparkSession, tables_dir: str, table: str, quarantine: str | None) -> DataFrame:
    parsed = parse_join_lines(spark, tables_dir, table)
    if quarantine:
        write_table(records.quarantined(parsed), quarantine)
    return joins.cogroup_payloads(parsed.filter(F.col("reason").isNull()))


def two_file_join(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One row per id with its name and value; an id lacking a partner fails the job, naming it.

    With ``output`` the rows are written as ``name<TAB>value`` lines in id order.
    """
    refuse_nested_outputs(output, quarantine)
    joined = joins.require_matched(_cogrouped(spark, tables_dir, "paired_lines", quarantine)).select("id", "name", "value")
    if output:
        write_lines(joined, output, ["name", "value"], order_by=["id"])
    return joined


def two_file_join_matched(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One row per id present in both kinds of file; ids on one side only are dropped."""
    refuse_nested_outputs(output, quarantine)
    joined = joins.matched(_cogrouped(spark, tables_dir, "join_lines", quarantine)).select("id", "name", "value")
    if output:
        write_lines(joined, output, ["name", "value"], order_by=["id"])
    return joined


def join_invalid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Join input lines that cannot take part in the join: ``file_name, line_no, line, reason``.

    Lines whose path carries no tag are not judged here (the join jobs
    reject them outright).
    """
    lines = read_line_table(spark, tables_dir, "join_lines")
    known = lines.filter(F.col("file_name").contains(joins.NAME_TAG) | F.col("file_name").contains(joins.VALUE_TAG))
    bad = records.quarantined(records.parse_lines(known, records.JOIN_INPUT))
    if output:
        write_table(bad, output)
    return bad
