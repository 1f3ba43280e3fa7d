"""Database tables through Spark's JDBC source, read in parallel id ranges.

:func:`read_jdbc` reads chosen columns of a table. With ``partition_column``
Spark issues ``num_partitions`` range queries on that column; the first
range also takes the rows whose column is NULL, so splitting neither loses
nor repeats rows. Without explicit bounds they are looked up first with one
small ``min``/``max`` query that the database answers.

Connection details (URL, user, password, driver) are always arguments; none
is stored here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """Read ``columns`` of ``table`` at ``url``; in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props).select(*columns)
    if lower_bound is None or upper_bound is None:
        found = _bounds(spark, url, table, partition_column, props)
        if found is None:
            return spark.read.jdbc(url, table, properties=props).select(*columns)
        lower_bound, upper_bound = found
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return df.select(*[F.col(c) for c in columns])


def read_users_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = "users",
    num_partitions: int = 8,
) -> DataFrame:
    """The users table as ``(id int, name string)``, split on ranges of ``id``."""
    df = read_jdbc(spark, url, table, ["id", "name"], properties, partition_column="id", num_partitions=num_partitions)
    return df.select(F.col("id").cast("int").alias("id"), F.col("name").cast("string").alias("name"))
