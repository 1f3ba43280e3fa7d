"""Table sinks: typed Parquet tables and the records-plus-quarantine split.

A validated frame (see :func:`linework.operators.records.parse_lines`) feeds
two tables: the valid records and the quarantined lines. Writing them as two
separate queries would scan and split the input twice, so
:func:`write_outcomes` writes one Parquet dataset partitioned by
``outcome``: ``outcome=record`` holds the typed records and
``outcome=quarantine`` the rejected lines with their reason. Readers select
one side by partition pruning (:func:`read_outcome`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sinks.text import refuse_output_over_input

RECORD = "record"
QUARANTINE = "quarantine"


def write_table(df: DataFrame, output: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to ``output``, replacing what was there.

    Refuses an output folder that holds files which ``df`` reads.
    """
    refuse_output_over_input(df, output)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output)


def write_outcomes(
    parsed: DataFrame,
    output: str,
    record_columns: Sequence[str],
    quarantine_columns: Sequence[str] = ("file_name", "line_no", "line", "reason"),
    batch_id: int | None = None,
) -> None:
    """Write valid records and quarantined lines of ``parsed`` in one pass.

    ``parsed`` must carry a ``reason`` column that is NULL for valid rows.
    Record rows keep ``record_columns``; quarantine rows keep
    ``quarantine_columns``; each row fills only its own side's columns.

    With ``batch_id`` (a streaming micro-batch) the rows go to partition
    ``batch_id=<n>`` under each outcome and only that batch's partitions are
    replaced, so a replayed batch never lands twice.
    """
    is_valid = F.col("reason").isNull()
    names = list(dict.fromkeys([*record_columns, *quarantine_columns]))
    cols = []
    for name in names:
        in_record, in_quarantine = name in record_columns, name in quarantine_columns
        if in_record and in_quarantine:
            cols.append(F.col(name))
        elif in_record:
            cols.append(F.when(is_valid, F.col(name)).alias(name))
        else:
            cols.append(F.when(~is_valid, F.col(name)).alias(name))
    outcome = F.when(is_valid, F.lit(RECORD)).otherwise(F.lit(QUARANTINE)).alias("outcome")
    if batch_id is None:
        write_table(parsed.select(*cols, outcome), output, partition_by=("outcome",))
        return
    rows = parsed.select(*cols, outcome, F.lit(batch_id).cast("bigint").alias("batch_id"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "batch_id").parquet(output)


def read_outcome(spark: SparkSession, output: str, outcome: str, columns: Sequence[str]) -> DataFrame:
    """Read one side (``record`` or ``quarantine``) written by :func:`write_outcomes`."""
    df = spark.read.parquet(output)
    if "outcome" not in df.columns:
        return spark.createDataFrame([], df.select(*columns).schema)
    return df.filter(F.col("outcome") == outcome).select(*columns)
