"""Jobs over the mobile traffic log (``traffic_lines``).

A log line is tab-separated; field 1 is the subscriber (text, kept exactly
as written) and fields 6 to 9 are up packets, down packets, up payload bytes
and down payload bytes. A line is valid with at least 10 fields (after
dropping trailing empty ones) and strict 64-bit integers in fields 6 to 9;
every other line is quarantined with its reason.

Totals are summed per subscriber with map-side partial aggregation, so the
subscriber that holds a large share of all lines costs one row per task in
the shuffle. Sums fail the job on 64-bit overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.numbers import sum_or_fail
from linework.operators import aggregates, records, sketches
from linework.plans.duckdb_sql import split_sql, strict_int_sql
from linework.sinks.tables import write_outcomes, write_table
from linework.sinks.text import refuse_nested_outputs, write_lines, write_routed
from linework.sources.lines import read_line_table

RECORD_COLUMNS = ("file_name", "line_no", "arrived_at", "subscriber", *aggregates.TRAFFIC_MEASURES)
TOTAL_COLUMNS = ("subscriber", *aggregates.TRAFFIC_MEASURES)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")

_PARSED_SQL = f"""
s AS (SELECT file_name, line_no, line, arrived_at, {split_sql('line', 'tab')} AS f FROM traffic_lines),
p AS (
  SELECT *, CASE WHEN len(f) >= 10 THEN f[2] END AS subscriber,
    {strict_int_sql('f[7]')} AS up_packets, {strict_int_sql('f[8]')} AS down_packets,
    {strict_int_sql('f[9]')} AS up_payload, {strict_int_sql('f[10]')} AS down_payload
  FROM s),
r AS (
  SELECT *, CASE WHEN len(f) < 10 THEN 'too_few_fields'
    WHEN up_packets IS NULL OR down_packets IS NULL OR up_payload IS NULL OR down_payload IS NULL THEN 'bad_number'
    END AS reason
  FROM p)
"""

TRAFFIC_RECORDS_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, arrived_at, subscriber, up_packets, down_packets, up_payload, down_payload
FROM r WHERE reason IS NULL
"""

TRAFFIC_INVALID_LINES_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

TRAFFIC_TOTALS_SQL = f"""
WITH {_PARSED_SQL}
SELECT subscriber, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM r WHERE reason IS NULL GROUP BY subscriber
"""

TRAFFIC_TOTALS_ROUTED_SQL = f"""
SELECT *, (CASE WHEN length(subscriber) = 11 THEN 0 ELSE 1 END)::INTEGER AS bucket FROM ({TRAFFIC_TOTALS_SQL})
"""

TRAFFIC_BUCKET_READ_SQL = f"""
SELECT * FROM ({TRAFFIC_TOTALS_SQL}) WHERE length(subscriber) = 11
"""


TRAFFIC_TOTALS_BY_DAY_SQL = f"""
WITH {_PARSED_SQL}
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, subscriber,
       sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM r WHERE reason IS NULL GROUP BY 1, 2
"""


TRAFFIC_PEAK_DAY_SQL = f"""
WITH d AS ({TRAFFIC_TOTALS_BY_DAY_SQL}),
p AS (SELECT subscriber, day, (up_payload + down_payload)::BIGINT AS payload FROM d)
SELECT subscriber, day, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber ORDER BY payload DESC, day ASC) AS rn FROM p
) WHERE rn = 1
"""


def read_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw traffic line table: ``file_name, line_no, line, arrived_at``."""
    return read_line_table(spark, tables_dir, "traffic_lines", ["file_name", "line_no", "line", "arrived_at"])


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Validated traffic lines: typed fields plus ``reason`` (NULL when valid)."""
    return records.parse_lines(lines, records.TRAFFIC, keep=("file_name", "line_no", "arrived_at"))


def traffic_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed records of the valid log lines.

    With ``output`` the records and the quarantined lines are written in
    one pass, as ``output/outcome=record`` and ``output/outcome=quarantine``.
    """
    parsed = parse_traffic(read_traffic(spark, tables_dir))
    if output:
        write_outcomes(parsed, output, RECORD_COLUMNS, QUARANTINE_COLUMNS)
    return records.valid_records(parsed, records.TRAFFIC, keep=("file_name", "line_no", "arrived_at")).select(*RECORD_COLUMNS)


def traffic_invalid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Log lines that fail validation: ``file_name, line_no, line, reason``."""
    bad = records.quarantined(parse_traffic(read_traffic(spark, tables_dir)))
    if output:
        write_table(bad, output)
    return bad


def _totals(spark: SparkSession, tables_dir: str, quarantine: str | None) -> DataFrame:
    parsed = parse_traffic(read_traffic(spark, tables_dir))
    if quarantine:
        write_table(records.quarantined(parsed), quarantine)
    valid = parsed.filter(F.col("reason").isNull())
    return aggregates.traffic_totals(valid)


def traffic_totals(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Per-subscriber sums of the four counters over valid lines.

    With ``output`` the totals replace that folder as tab-separated lines in
    subscriber byte order; with ``quarantine`` the invalid lines (with
    ``file_name`` and ``line_no``) are written as a table.
    """
    refuse_nested_outputs(output, quarantine)
    totals = _totals(spark, tables_dir, quarantine)
    if output:
        write_lines(totals, output, list(TOTAL_COLUMNS), order_by=["subscriber"])
    return totals


def traffic_totals_routed(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Traffic totals plus ``bucket``: 0 for 11-character subscribers, else 1.

    Routing happens after summing. With ``output`` each bucket is written to
    ``output/bucket=<n>/`` sorted by subscriber bytes.
    """
    refuse_nested_outputs(output, quarantine)
    totals = _totals(spark, tables_dir, quarantine).withColumn("bucket", aggregates.route_by_length("subscriber"))
    if output:
        write_routed(totals, output, list(TOTAL_COLUMNS), route="bucket", order_by=["subscriber"])
    return totals


def read_traffic_bucket(spark: SparkSession, output: str, bucket: int = 0) -> DataFrame:
    """Read back one bucket written by :func:`traffic_totals_routed`.

    The bucket is chosen by a partition filter, so the other bucket's files
    are never opened.
    """
    text = spark.read.text(output).filter(F.col("bucket") == bucket)
    parts = F.split(F.col("value"), "\t", -1)
    cols = [F.get(parts, 0).alias("subscriber")]
    cols += [F.get(parts, i + 1).cast("bigint").alias(m) for i, m in enumerate(aggregates.TRAFFIC_MEASURES)]
    return text.select(*cols)


def traffic_totals_by_day(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per UTC arrival day and subscriber, the four sums over valid lines.

    The daily report behind the running totals. With ``output`` it is
    written as Parquet partitioned by ``day``, so a day's report is read
    by partition pruning.
    """
    valid = parse_traffic(read_traffic(spark, tables_dir)).filter(F.col("reason").isNull())
    dated = valid.withColumn("day", sketches.utc_date("arrived_at"))
    daily = dated.groupBy("day", "subscriber").agg(*[sum_or_fail(m, m).alias(m) for m in aggregates.TRAFFIC_MEASURES])
    if output:
        write_table(daily, output, partition_by=("day",))
    return daily


def traffic_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber, the UTC arrival day with the largest payload (up plus down) and that payload.

    Built on the daily totals; a tie goes to the earliest day. The choice is
    a ``max`` over ``(payload, earliness)`` per subscriber, so it aggregates
    map-side like the totals themselves.
    """
    daily = traffic_totals_by_day(spark, tables_dir)
    payload = F.try_add(F.col("up_payload"), F.col("down_payload"))
    payload = F.coalesce(payload, F.raise_error(F.lit("64-bit overflow while adding payloads")).cast("bigint"))
    ranked = F.struct(payload.alias("payload"), (-F.unix_date("day")).alias("earliness"), F.col("day").alias("day"))
    peaks = daily.groupBy("subscriber").agg(F.max(ranked).alias("_peak"))
    return peaks.select("subscriber", F.col("_peak.day").alias("day"), F.col("_peak.payload").cast("bigint").alias("payload"))


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subscribers of valid lines per UTC arrival day, plus an overall row (day NULL)."""
    valid = parse_traffic(read_traffic(spark, tables_dir)).filter(F.col("reason").isNull())
    by_day = valid.select(sketches.utc_date("arrived_at").alias("day"), "subscriber")
    return sketches.approx_distinct_by(by_day, "day", "subscriber", "subscribers")
