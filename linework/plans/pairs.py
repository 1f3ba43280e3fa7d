"""Jobs over integer pairs (``pair_lines``) and triples (``triple_lines``).

Lines are tab-separated signed 64-bit integers (optional sign, ASCII digits;
``+5`` and ``005`` are 5). Lines that do not parse are quarantined with the
reason. Ordering and grouping use true signed 64-bit comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import aggregates, groups, ordering, records
from linework.plans.duckdb_sql import split_sql, strict_int_sql
from linework.sinks.tables import write_table
from linework.sinks.text import refuse_nested_outputs, write_lines
from linework.sources.lines import read_line_table


def _parsed_sql(table: str, width: int) -> str:
    names = ["first", "second", "third"][:width]
    ints = ", ".join(f"{strict_int_sql(f'f[{i + 1}]')} AS {n}" for i, n in enumerate(names))
    any_bad = " OR ".join(f"{n} IS NULL" for n in names)
    return f"""
s AS (SELECT file_name, line_no, line, {split_sql('line', 'tab')} AS f FROM {table}),
p AS (SELECT *, {ints} FROM s),
r AS (SELECT *, CASE WHEN len(f) < {width} THEN 'too_few_fields' WHEN {any_bad} THEN 'bad_number' END AS reason FROM p)
"""


GROUP_MIN_SECOND_SQL = f"""
WITH {_parsed_sql('pair_lines', 2)}
SELECT first, min(second) AS min_second FROM r WHERE reason IS NULL GROUP BY first
"""

GROUP_MIN_FIRST_SQL = f"""
WITH {_parsed_sql('pair_lines', 2)}
SELECT min(first) AS min_first, second FROM r WHERE reason IS NULL GROUP BY second
"""

SORT_PAIRS_DISTINCT_SQL = f"""
WITH {_parsed_sql('pair_lines', 2)}
SELECT DISTINCT first, second FROM r WHERE reason IS NULL ORDER BY first, second
"""

SORT_TRIPLES_DISTINCT_DESC_SQL = f"""
WITH {_parsed_sql('triple_lines', 3)}
SELECT DISTINCT first, second, third FROM r WHERE reason IS NULL ORDER BY first DESC, second DESC, third DESC
"""

PAIRS_SECONDARY_SORT_SQL = f"""
WITH {_parsed_sql('pair_lines', 2)}
SELECT first, row_number() OVER (PARTITION BY first ORDER BY second)::BIGINT AS position, second
FROM r WHERE reason IS NULL
"""

PAIR_INVALID_LINES_SQL = f"""
WITH {_parsed_sql('pair_lines', 2)}
SELECT 'pair_lines' AS source, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (WITH {_parsed_sql('triple_lines', 3)}
  SELECT 'triple_lines' AS source, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL)
"""

PAIR_CONNECTED_GROUPS_SQL = f"""
WITH RECURSIVE {_parsed_sql('pair_lines', 2)},
links AS (
  SELECT first AS a, second AS b FROM r WHERE reason IS NULL
  UNION SELECT second, first FROM r WHERE reason IS NULL),
groups(value, group_id) USING KEY (value) AS (
  SELECT DISTINCT a, a FROM links
  UNION
  SELECT links.a, min(groups.group_id)
  FROM groups JOIN links ON links.b = groups.value JOIN recurring.groups AS known ON known.value = links.a
  WHERE groups.group_id < known.group_id GROUP BY links.a)
SELECT value, group_id, count(*) OVER (PARTITION BY group_id) AS members FROM groups
"""


def parse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated pair lines: ``file_name, line_no, line, first, second, reason``."""
    return records.parse_lines(read_line_table(spark, tables_dir, "pair_lines"), records.PAIRS)


def parse_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated triple lines: ``file_name, line_no, line, first, second, third, reason``."""
    return records.parse_lines(read_line_table(spark, tables_dir, "triple_lines"), records.TRIPLES)


def _valid(parsed: DataFrame, quarantine: str | None) -> DataFrame:
    if quarantine:
        write_table(records.quarantined(parsed), quarantine)
    return parsed.filter(F.col("reason").isNull())


def group_min_second(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Smallest second value per first value: ``first, min_second``."""
    refuse_nested_outputs(output, quarantine)
    result = aggregates.group_min(_valid(parse_pairs(spark, tables_dir), quarantine), "first", "second")
    if output:
        write_lines(result, output, ["first", "min_second"], order_by=["first"])
    return result


def group_min_first(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Smallest first value per second value, minimum first: ``min_first, second``."""
    refuse_nested_outputs(output, quarantine)
    result = aggregates.group_min_by_second(_valid(parse_pairs(spark, tables_dir), quarantine))
    if output:
        write_lines(result, output, ["min_first", "second"], order_by=["second"])
    return result


def sort_pairs_distinct(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Distinct pairs in ascending order of first, then second."""
    refuse_nested_outputs(output, quarantine)
    result = ordering.sort_distinct(_valid(parse_pairs(spark, tables_dir), quarantine), ["first", "second"])
    if output:
        write_lines(result, output, ["first", "second"])
    return result


def sort_triples_distinct_desc(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Distinct triples in descending order of first, second, third."""
    refuse_nested_outputs(output, quarantine)
    result = ordering.sort_distinct(_valid(parse_triples(spark, tables_dir), quarantine), ["first", "second", "third"], descending=True)
    if output:
        write_lines(result, output, ["first", "second", "third"])
    return result


def pairs_secondary_sort(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every valid pair with its 1-based ``position`` among pairs of the same first, by second."""
    valid = _valid(parse_pairs(spark, tables_dir), quarantine)
    return ordering.secondary_sort(valid, "first", "second", tiebreak=("file_name", "line_no"))


def pair_connected_groups(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Numbers that pairs link, directly or through others: ``value, group_id, members``.

    Each valid pair links its two numbers. ``group_id`` is the least number of the
    group and ``members`` how many numbers it has. With ``output`` the rows are
    written as a table, with ``quarantine`` the invalid lines.
    """
    refuse_nested_outputs(output, quarantine)
    valid = _valid(parse_pairs(spark, tables_dir), quarantine)
    found = groups.with_members(groups.connected_groups(valid, "first", "second"))
    if output:
        write_table(found, output)
    return found.select("value", "group_id", "members")


def pair_invalid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantined pair and triple lines: ``source, file_name, line_no, line, reason``."""
    pairs = records.quarantined(parse_pairs(spark, tables_dir)).select(F.lit("pair_lines").alias("source"), "*")
    triples = records.quarantined(parse_triples(spark, tables_dir)).select(F.lit("triple_lines").alias("source"), "*")
    bad = pairs.unionByName(triples)
    if output:
        write_table(bad, output)
    return bad
