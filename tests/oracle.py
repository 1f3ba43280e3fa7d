"""Compare a DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _plain(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    # Two engines may round the last digits of a logarithm or quotient differently.
    return float(f"{value:.9g}") if isinstance(value, float) else value


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_plain(v) for v in row) for row in rows), key=repr)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return normalise(connect(tables_dir).sql(sql).fetchall())


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got = normalise(df.collect())
    expected = sql_rows(tables_dir, sql)
    if got != expected:
        only_got = sorted(set(got) - set(expected), key=repr)[:5]
        only_expected = sorted(set(expected) - set(got), key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result: {only_got}; only expected: {only_expected}"
        )


def physical_plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
