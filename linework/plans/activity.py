"""Jobs that follow the traffic log in time and by host: sessions, peaks, rankings and payload quantiles.

A log line is tab-separated. Field 0 is the report time in epoch milliseconds, field 1
the subscriber, field 4 the host with a path that is cut off at the first slash, and
fields 8 and 9 are the payload up and down. Lines with too few fields or bad
numbers are quarantined, as in :mod:`linework.plans.traffic`; jobs that don't use the
report time accept any text there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import records, sessions, sketches
from linework.operators.running import running_totals
from linework.plans.duckdb_sql import split_sql, strict_int_sql
from linework.plans.traffic import read_traffic
from linework.sinks.checkpoints import shared_folder
from linework.sinks.tables import write_table
from linework.sinks.text import refuse_nested_outputs

SESSION_SUMS = ("up_payload", "down_payload")
PAYLOAD_SUMMARY_SIZE = 4096

_LINES_SQL = f"""
s AS (SELECT arrived_at, {split_sql('line', 'tab')} AS f FROM traffic_lines),
h AS (
  SELECT arrived_at, f[2] AS subscriber, split_part(f[5], '/', 1) AS host, {strict_int_sql('f[1]')} AS report_ms,
    {strict_int_sql('f[9]')} AS up_payload, {strict_int_sql('f[10]')} AS down_payload
  FROM s WHERE len(f) >= 10 AND {' AND '.join(strict_int_sql(f'f[{i}]') + ' IS NOT NULL' for i in (7, 8, 9, 10))}),
e AS (SELECT * FROM h WHERE report_ms IS NOT NULL)
"""


def _sessions_sql(keys: str) -> str:
    return f"""
g AS (SELECT *, CASE WHEN report_ms - lag(report_ms) OVER w <= {sessions.GAP_MS} THEN 0 ELSE 1 END AS begins
  FROM e WINDOW w AS (PARTITION BY {keys} ORDER BY report_ms)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY {keys} ORDER BY report_ms) AS session FROM g),
i AS (
  SELECT {keys}, min(report_ms) AS started_ms, max(report_ms) AS ended_ms, count(*) AS lines,
    sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload,
    count(*) FILTER (WHERE epoch_us(arrived_at) - report_ms::HUGEINT * 1000 > 86400000000) AS late_lines
  FROM n GROUP BY {keys}, session)
"""


SUBSCRIBER_SESSIONS_SQL = f"""
WITH {_LINES_SQL}, {_sessions_sql('subscriber')}
SELECT subscriber, started_ms, ended_ms, lines, up_payload, down_payload FROM i
"""

LATE_SUBSCRIBER_SESSIONS_SQL = SUBSCRIBER_SESSIONS_SQL.replace("down_payload FROM i", "down_payload, late_lines FROM i")

HOST_PEAK_SESSIONS_SQL = f"""
WITH {_LINES_SQL}, {_sessions_sql('host, subscriber')},
o AS (SELECT a.host, a.started_ms AS instant, count(DISTINCT (b.subscriber, b.started_ms)) AS n
  FROM i a JOIN i b ON a.host = b.host AND a.started_ms BETWEEN b.started_ms AND b.ended_ms GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY n DESC, instant) AS place FROM o)
SELECT host, c.sessions, n AS peak, instant AS peak_ms
FROM p JOIN (SELECT host, count(*) AS sessions FROM i GROUP BY host) c USING (host) WHERE place = 1
"""

HOST_TRAFFIC_RANKING_SQL = f"""
WITH {_LINES_SQL},
t AS (SELECT host, count(DISTINCT subscriber) AS subscribers, (sum(up_payload) + sum(down_payload))::BIGINT AS payload FROM h GROUP BY host)
SELECT host, subscribers, payload, row_number() OVER w AS position,
  (sum(payload) OVER w)::DOUBLE / nullif((SELECT sum(payload) FROM t), 0)::DOUBLE AS running_share
FROM t WINDOW w AS (ORDER BY payload DESC, encode(host))
"""


def valid_lines(spark: SparkSession, tables_dir: str, layout: records.LineLayout, quarantine: str | None = None) -> DataFrame:
    """Typed fields of the valid log lines with ``arrived_at``; ``host`` without its path. ``quarantine`` gets the others."""
    lines = records.parse_lines(read_traffic(spark, tables_dir), layout, keep=("file_name", "line_no", "arrived_at"))
    if quarantine:
        write_table(records.quarantined(lines), quarantine)
    valid = records.valid_records(lines, layout, keep=("arrived_at",))
    return valid.withColumn("host", F.substring_index("host", "/", 1))


def subscriber_sessions(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Each subscriber's sessions, which end with more than half an hour of silence.

    ``subscriber, started_ms, ended_ms, lines, up_payload, down_payload``; every valid
    line is in exactly one session.
    """
    refuse_nested_outputs(output, quarantine)
    events = valid_lines(spark, tables_dir, records.TRAFFIC_EVENTS, quarantine)
    found = sessions.sessions(sessions.slots(events, ["subscriber"], SESSION_SUMS), ["subscriber"], SESSION_SUMS)
    if output:
        write_table(found, output)
    return found


def host_peak_sessions(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """For each host, the most subscriber sessions open at once and the first instant with so many.

    ``host, sessions, peak, peak_ms``. A session belongs to one subscriber on one host.
    """
    refuse_nested_outputs(output, quarantine)
    events = valid_lines(spark, tables_dir, records.TRAFFIC_EVENTS, quarantine)
    keys = ["host", "subscriber"]
    found = sessions.peaks(sessions.sessions(sessions.slots(events, keys), keys), "host")
    if output:
        write_table(found, output)
    return found


def host_traffic_ranking(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Hosts by falling payload: ``host, subscribers, payload, position, running_share``.

    Lines are summed up per host and subscriber first, so that the subscribers of a
    busy host are told apart in many tasks and only counted in one. Positions and the
    running share come from a running total over all tasks.
    """
    refuse_nested_outputs(output, quarantine)
    lines = valid_lines(spark, tables_dir, records.TRAFFIC_HOSTS, quarantine)
    payload = sum((F.sum(F.col(c).cast("decimal(28,0)")) for c in SESSION_SUMS), F.lit(0))
    by_subscriber = lines.groupBy("host", "subscriber").agg(payload.alias("part"))
    total = F.sum(F.col("part").cast("decimal(28,0)")).try_cast("bigint")
    failure = F.raise_error(F.lit("64-bit overflow while summing the payload of a host")).cast("bigint")
    hosts = by_subscriber.groupBy("host").agg(F.count(F.lit(1)).alias("subscribers"), F.coalesce(total, failure).alias("payload"))
    order = [F.desc("payload"), F.asc("host")]
    ranked = running_totals(hosts, order, {"position": F.lit(1), "running": F.col("payload")})
    everything = ranked.agg(F.sum(F.col("payload").cast("decimal(28,0)")).alias("everything"))
    shares = ranked.join(F.broadcast(everything), F.lit(True))
    found = shares.select(
        "host", "subscribers", "payload", F.col("position").cast("bigint").alias("position"),
        F.try_divide(F.col("running").cast("double"), F.col("everything").cast("double")).alias("running_share"),
    )
    if output:
        write_table(found, output)
    return found


def payload_summaries(lines: DataFrame) -> DataFrame:
    """``day, lines, summary``: a quantile sketch of the payload of each UTC day of arrival."""
    payload = F.try_add("up_payload", "down_payload")
    payload = F.coalesce(payload, F.raise_error(F.lit("64-bit overflow while adding the payload of a line")).cast("bigint"))
    return lines.select(sketches.utc_date("arrived_at").alias("day"), payload.alias("payload")).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.expr(f"kll_sketch_agg_bigint(payload, {PAYLOAD_SUMMARY_SIZE})").alias("summary")
    )


def payload_quantiles(summaries: DataFrame) -> DataFrame:
    """``period, starts, lines, median, p95, p99`` for each day of ``summaries`` and each month made of them."""
    month = F.trunc("day", "month")
    months = summaries.groupBy(month.alias("day")).agg(
        F.sum("lines").alias("lines"), F.expr(f"kll_merge_agg_bigint(summary, {PAYLOAD_SUMMARY_SIZE})").alias("summary")
    )
    both = summaries.select(F.lit("day").alias("period"), "*").unionByName(months.select(F.lit("month").alias("period"), "*"))
    quantiles = {"median": 0.5, "p95": 0.95, "p99": 0.99}
    return both.select(
        "period", F.col("day").alias("starts"), F.col("lines").cast("bigint").alias("lines"),
        *[F.expr(f"kll_sketch_get_quantile_bigint(summary, {q}D)").alias(name) for name, q in quantiles.items()],
    )


def traffic_payload_quantiles(
    spark: SparkSession, tables_dir: str, summaries: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Median, 95th and 99th percentile of the payload per line, for each day and month of arrival.

    One sketch per day is kept as a table in the folder ``summaries`` (by default a new one in
    the shared folder). The months are put together from it, so neither they nor any later
    period needs the log again. A quantile's rank is off by well under half a percent.
    """
    refuse_nested_outputs(summaries, quarantine)
    lines = valid_lines(spark, tables_dir, records.TRAFFIC_HOSTS, quarantine)
    summaries = summaries or f"{shared_folder(spark)}/payload-summaries-{uuid.uuid4().hex}"
    write_table(payload_summaries(lines), summaries)
    return payload_quantiles(spark.read.parquet(summaries))
