"""Streaming versions of the jobs, over line files landing in a folder.

Every job reads Parquet line files from a landing folder (or glob) with a
fixed schema, and keeps its state in a checkpoint folder, so a stopped job
restarts from the last committed batch without losing or repeating input.

* Running aggregates (word counts, traffic and trade totals, minima, token
  weights, the id co-group, the hello line count) use Spark's stateful
  aggregation in ``update`` mode. Each micro-batch's changed rows go to a
  changelog table (:mod:`linework.streaming.changelog`); the ``current_*``
  readers give the table as of the last batch.
* Quarantines and the unpivoted token rows are appended with the file sink,
  whose commit log makes them exactly-once.
* Validated traffic records and their quarantine are written together per
  micro-batch into one table partitioned by outcome and batch id.

``trigger`` defaults to ``availableNow``: process what has landed, then stop.
Pass e.g. ``{"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.operators import aggregates, joins, records, tokens
from linework.plans.traffic import QUARANTINE_COLUMNS, RECORD_COLUMNS, parse_traffic
from linework.sinks.tables import write_outcomes
from linework.sinks.text import write_routed
from linework.streaming.changelog import changelog_writer, read_current

LINE_SCHEMA = "file_name string, line_no bigint, line string"
TRAFFIC_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass checkpoint locations explicitly")
    return root


def line_stream(spark: SparkSession, landing: str, schema: str = LINE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of line-table rows from Parquet files landing under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def trigger_options(trigger: dict | None) -> dict:
    """Trigger keyword arguments; ``availableNow`` when none are given."""
    return trigger or {"availableNow": True}


# Batches between snapshots of a changelog table (see linework.streaming.changelog).
COMPACT_EVERY = 50


def _start_changelog(
    aggregated: DataFrame, checkpoint: str, table: str, trigger: dict | None, name: str, keys: Sequence[str]
) -> StreamingQuery:
    return (
        aggregated.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(changelog_writer(table, keys, COMPACT_EVERY))
        .option("checkpointLocation", os.path.join(checkpoint, "changelog"))
        .trigger(**trigger_options(trigger))
        .start()
    )


def _start_append(rows: DataFrame, checkpoint: str, path: str, trigger: dict | None, name: str, part: str) -> StreamingQuery:
    return (
        rows.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", os.path.join(checkpoint, part))
        .trigger(**trigger_options(trigger))
        .start()
    )


def await_all(handles: Sequence[StreamingQuery]) -> None:
    """Wait until every query has stopped (``availableNow`` runs stop by themselves)."""
    for handle in handles:
        handle.awaitTermination()


# -- word counts over free text ------------------------------------------------


def start_word_count(stream: DataFrame, checkpoint: str, table: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep white-space token counts current in changelog ``table``."""
    return [_start_changelog(tokens.word_count(stream), checkpoint, table, trigger, "word_count", ["token"])]


def current_word_count(spark: SparkSession, table: str) -> DataFrame:
    """``token, n`` as of the last committed batch."""
    return read_current(spark, table, ["token"], schema="token string, n bigint")


def start_needle_line_count(stream: DataFrame, checkpoint: str, table: str, needle: str = "hello", trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the number of lines containing ``needle`` current in changelog ``table``."""
    counted = stream.agg(F.count_if(F.col("line").contains(needle)).cast("bigint").alias("lines"))
    return [_start_changelog(counted, checkpoint, table, trigger, "needle_line_count", [])]


def current_needle_line_count(spark: SparkSession, table: str) -> DataFrame:
    """One row, ``lines``, as of the last committed batch."""
    current = read_current(spark, table, [], schema="lines bigint")
    return current.agg(F.coalesce(F.max("lines"), F.lit(0)).cast("bigint").alias("lines"))


# -- key/value and comma tokens ------------------------------------------------


def start_key_value_unpivot(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Append ``(key, 1)`` and ``(value, 1)`` for every arriving key/value line to ``output``."""
    return [_start_append(tokens.key_value_tokens(stream), checkpoint, output, trigger, "key_value_unpivot", "rows")]


def start_token_count_two_sources(
    kv_stream: DataFrame, csv_stream: DataFrame, checkpoint: str, table: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Token weights summed over two streams, each parsed in its own format."""
    weighted = tokens.union_weighted([tokens.key_value_tokens(kv_stream), tokens.comma_tokens(csv_stream)])
    return [_start_changelog(tokens.sum_weights(weighted), checkpoint, table, trigger, "token_count_two_sources", ["token"])]


def current_token_counts(spark: SparkSession, table: str) -> DataFrame:
    """``token, n`` as of the last committed batch."""
    return read_current(spark, table, ["token"], schema="token string, n bigint")


# -- validated records with a quarantine ---------------------------------------


def _start_quarantine(parsed: DataFrame, checkpoint: str, quarantine: str, trigger: dict | None, name: str) -> StreamingQuery:
    return _start_append(records.quarantined(parsed), checkpoint, quarantine, trigger, f"{name}_quarantine", "quarantine")


def start_traffic_records(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Validate arriving log lines into records and quarantine, both in ``output``.

    Each micro-batch is split once and written to ``outcome=record`` and
    ``outcome=quarantine`` under its own ``batch_id`` partition.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(parse_traffic(batch), output, RECORD_COLUMNS, QUARANTINE_COLUMNS, batch_id=batch_id)

    query = (
        stream.writeStream.queryName("traffic_records")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(checkpoint, "outcomes"))
        .trigger(**trigger_options(trigger))
        .start()
    )
    return [query]


def start_traffic_totals(stream: DataFrame, checkpoint: str, table: str, quarantine: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-subscriber traffic sums kept current; invalid lines appended to ``quarantine`` as they arrive."""
    parsed = parse_traffic(stream)
    totals = aggregates.traffic_totals(parsed.filter(F.col("reason").isNull()))
    return [
        _start_changelog(totals, checkpoint, table, trigger, "traffic_totals", ["subscriber"]),
        _start_quarantine(parsed, checkpoint, quarantine, trigger, "traffic_totals"),
    ]


def current_traffic_totals(spark: SparkSession, table: str) -> DataFrame:
    """``subscriber`` and the four sums as of the last committed batch."""
    schema = "subscriber string, " + ", ".join(f"{m} bigint" for m in aggregates.TRAFFIC_MEASURES)
    return read_current(spark, table, ["subscriber"], schema=schema).select("subscriber", *aggregates.TRAFFIC_MEASURES)


def export_traffic_totals_routed(spark: SparkSession, table: str, output: str) -> None:
    """Write the current traffic totals to ``output/bucket=<n>/``, routed by subscriber length and sorted.

    The same layout as the batch routed job, taken from the running table,
    so a stream can refresh the routed report whenever it is wanted.
    """
    current = current_traffic_totals(spark, table).withColumn("bucket", aggregates.route_by_length("subscriber"))
    write_routed(current, output, ["subscriber", *aggregates.TRAFFIC_MEASURES], route="bucket", order_by=["subscriber"])


def start_trade_totals(stream: DataFrame, checkpoint: str, table: str, quarantine: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per text id trade sums and counts kept current; invalid lines quarantined."""
    parsed = records.parse_lines(stream, records.TRADES)
    totals = aggregates.trade_totals(parsed.filter(F.col("reason").isNull()))
    return [
        _start_changelog(totals, checkpoint, table, trigger, "trade_totals", ["id"]),
        _start_quarantine(parsed, checkpoint, quarantine, trigger, "trade_totals"),
    ]


def current_trade_totals(spark: SparkSession, table: str) -> DataFrame:
    """``id, total, trades`` as of the last committed batch."""
    return read_current(spark, table, ["id"], schema="id string, total bigint, trades bigint").select("id", "total", "trades")


def current_user_trade_totals(spark: SparkSession, users: DataFrame, table: str) -> DataFrame:
    """Users joined (full outer, on the text id) to the running trade totals of :func:`start_trade_totals`."""
    totals = current_trade_totals(spark, table)
    return joins.users_with_totals(joins.latest_user_names(users), totals)


def start_group_min_second(stream: DataFrame, checkpoint: str, table: str, quarantine: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running smallest second value per first value; invalid pair lines quarantined."""
    parsed = records.parse_lines(stream, records.PAIRS)
    minima = aggregates.group_min(parsed.filter(F.col("reason").isNull()), "first", "second")
    return [
        _start_changelog(minima, checkpoint, table, trigger, "group_min_second", ["first"]),
        _start_quarantine(parsed, checkpoint, quarantine, trigger, "group_min_second"),
    ]


def current_group_min_second(spark: SparkSession, table: str) -> DataFrame:
    """``first, min_second`` as of the last committed batch."""
    return read_current(spark, table, ["first"], schema="first bigint, min_second bigint").select("first", "min_second")


def start_two_file_join(stream: DataFrame, checkpoint: str, table: str, quarantine: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Co-group arriving name and value lines by id; one side waits in state for its partner."""
    parsed = records.parse_lines(joins.tag_lines(stream), records.JOIN_INPUT, keep=("tag", "file_name", "line_no"))
    cogrouped = joins.cogroup_payloads(parsed.filter(F.col("reason").isNull()))
    return [
        _start_changelog(cogrouped, checkpoint, table, trigger, "two_file_join", ["id"]),
        _start_quarantine(parsed, checkpoint, quarantine, trigger, "two_file_join"),
    ]


def current_two_file_join_matched(spark: SparkSession, table: str) -> DataFrame:
    """``id, name, value`` for every id seen on both sides so far."""
    current = read_current(spark, table, ["id"], schema="id bigint, name string, value string")
    return joins.matched(current).select("id", "name", "value")
