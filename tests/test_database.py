"""The JDBC reader's request to Spark, checked with a stand-in for the JDBC source.

No database runs in the tests; ``DataFrameReader.jdbc`` is replaced by a
recorder that answers the bounds query and returns rows for the table read.
"""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameReader

from linework.sources import database


def test_partitioned_read_asks_for_id_ranges(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions, props=properties))
        if table.startswith("(SELECT MIN(id)"):
            return spark.createDataFrame([(3, 90)], "lo int, hi int")
        # Made-up rows standing in for the users table.
        return spark.createDataFrame([(3, "a", "x"), (None, "b", "y"), (90, None, "z")], "id int, name string, extra string")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # Made-up connection details; nothing is contacted.
    df = database.read_users_jdbc(spark, "jdbc:example://db/app", {"user": "reader"}, num_partitions=4)
    assert df.columns == ["id", "name"] and df.count() == 3
    bounds, read = calls
    assert bounds["props"] == {"user": "reader"} and "FROM users" in bounds["table"]
    assert (read["table"], read["column"], read["lower"], read["upper"], read["parts"]) == ("users", "id", 3, 91, 4)


def test_unpartitioned_read_and_empty_table(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        calls.append(column)
        if table.startswith("(SELECT MIN(id)"):
            return spark.createDataFrame([(None, None)], "lo int, hi int")
        return spark.createDataFrame([], "id int, name string")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    assert database.read_jdbc(spark, "jdbc:x", "t", ["id"]).count() == 0
    assert database.read_jdbc(spark, "jdbc:x", "t", ["id"], partition_column="id").count() == 0
    assert calls == [None, None, None]
