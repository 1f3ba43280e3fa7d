"""Jobs over the trade file (``trade_lines``) and the users table (``users``).

A trade line is ``id<TAB>amount``: the id is text compared exactly (``07``
and ``7`` differ, a trailing space counts), the amount a strict signed 64-bit
integer. Invalid lines are quarantined.

Users come from a database table (:mod:`linework.sources.database`) or a
snapshot of it in Parquet. They join the trades on the id written in
decimal, full outer: users without trades and trades without users both
stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import format_line
from linework.operators import aggregates, joins, records
from linework.plans.duckdb_sql import split_sql, strict_int_sql
from linework.sinks.tables import write_table
from linework.sinks.text import refuse_nested_outputs, refuse_output_over_input, write_lines
from linework.sources.lines import read_line_table, read_table

_PARSED_SQL = f"""
s AS (SELECT file_name, line_no, line, {split_sql('line', 'tab')} AS f FROM trade_lines),
r AS (SELECT *, f[1] AS id, {strict_int_sql('f[2]')} AS amount,
        CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN {strict_int_sql('f[2]')} IS NULL THEN 'bad_number' END AS reason
      FROM s)
"""

TRADE_RECORDS_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, id, amount FROM r WHERE reason IS NULL
"""

TRADE_INVALID_LINES_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

TRADE_TOTALS_SQL = f"""
WITH {_PARSED_SQL}
SELECT id, sum(amount)::BIGINT AS total, count(*)::BIGINT AS trades FROM r WHERE reason IS NULL GROUP BY id
"""

USER_TRADE_TOTALS_SQL = f"""
WITH {_PARSED_SQL},
t AS (SELECT id, sum(amount)::BIGINT AS total FROM r WHERE reason IS NULL GROUP BY id),
u AS (SELECT CAST(id AS VARCHAR) AS id, max(name) AS name FROM users WHERE id IS NOT NULL GROUP BY 1)
SELECT coalesce(u.id, t.id) AS id, CASE WHEN u.id IS NULL THEN '' ELSE u.name END AS name,
       coalesce(t.total, 0)::BIGINT AS total
FROM u FULL OUTER JOIN t ON u.id = t.id
"""

USERS_READ_SQL = """
SELECT id, name FROM users
"""

USERS_EXPORT_SQL = USERS_READ_SQL


def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated trade lines: ``file_name, line_no, line, id, amount, reason``."""
    return records.parse_lines(read_line_table(spark, tables_dir, "trade_lines"), records.TRADES)


def _valid(parsed: DataFrame, quarantine: str | None) -> DataFrame:
    if quarantine:
        write_table(records.quarantined(parsed), quarantine)
    return parsed.filter(F.col("reason").isNull())


def trade_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid trades as ``file_name, line_no, id, amount``; invalid lines optionally quarantined."""
    return _valid(parse_trades(spark, tables_dir), quarantine).select("file_name", "line_no", "id", "amount")


def trade_invalid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Trade lines that cannot be used: ``file_name, line_no, line, reason``.

    ``too_few_fields`` when no amount follows the id, ``bad_number`` when the
    amount is not a strict 64-bit integer.
    """
    bad = records.quarantined(parse_trades(spark, tables_dir))
    if output:
        write_table(bad, output)
    return bad


def trade_totals(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per text id: ``total`` amount and number of ``trades``; overflow fails the job."""
    return aggregates.trade_totals(_valid(parse_trades(spark, tables_dir), quarantine))


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table snapshot in ``tables_dir``: ``id int, name string``, as stored."""
    return read_table(spark, tables_dir, "users").select(F.col("id").cast("int"), F.col("name").cast("string"))


def join_users_trades(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Full outer join of users and summed valid trades on the text id: ``id, name, total``."""
    totals = aggregates.trade_totals(trades)
    return joins.users_with_totals(joins.latest_user_names(users), totals)


def user_trade_totals(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Users joined to their summed trades, keeping both unmatched sides.

    ``users`` defaults to the table snapshot in ``tables_dir``; pass the
    frame from :func:`linework.sources.database.read_users_jdbc` to read the
    live table. With ``output`` the rows are written as ``name<TAB>total``
    lines in id byte order.
    """
    refuse_nested_outputs(output, quarantine)
    users = users if users is not None else read_users(spark, tables_dir)
    result = join_users_trades(users, _valid(parse_trades(spark, tables_dir), quarantine))
    if output:
        write_lines(result, output, ["name", "total"], order_by=["id"])
    return result


def users_read(spark: SparkSession, tables_dir: str, users: DataFrame | None = None) -> DataFrame:
    """The users table as a typed frame: ``id int, name string``, every row kept."""
    return users if users is not None else read_users(spark, tables_dir)


def export_users(users: DataFrame, output: str) -> None:
    """Write users as ``id<TAB>name`` lines (NULL as ``null``), replacing ``output``; map-only."""
    refuse_output_over_input(users, output)
    users.select(format_line(["id", "name"]).alias("value")).write.mode("overwrite").text(output)


def users_export(spark: SparkSession, tables_dir: str, output: str | None = None, users: DataFrame | None = None) -> DataFrame:
    """Copy the users table to ``id<TAB>name`` text lines; returns the exported rows."""
    rows = users_read(spark, tables_dir, users)
    if output:
        export_users(rows, output)
    return rows
