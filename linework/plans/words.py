"""Jobs over free-text lines (table ``word_lines``): word counts and token views.

Tokens follow the Java split rule over white space: every single space,
tab, LF, CR, vertical tab or form feed separates tokens, trailing empty
tokens are dropped, an empty line is one empty token. Tokens compare as
exact strings. Counted outputs are written as ``token<TAB>n`` lines in
token byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import WHITESPACE, split_tokens
from linework.operators import batches, search, sketches, tokens
from linework.plans.duckdb_sql import split_sql
from linework.sinks.tables import write_table
from linework.sinks.text import write_lines
from linework.sources.lines import read_line_table

NEEDLE = "hello"

WORD_COUNT_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest({split_sql('line', 'ws')}) AS token FROM word_lines)
GROUP BY token
"""

WORD_COUNT_TAB_SQL = f"""
SELECT token, count(*)::BIGINT AS n
FROM (SELECT unnest({split_sql('line', 'tab')}) AS token FROM word_lines)
GROUP BY token
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, token, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest({split_sql('line', 'ws')}) AS token FROM word_lines)
GROUP BY file_name, token
"""

TOKEN_EXPLODE_SQL = f"""
SELECT file_name, line_no, CAST(p AS INTEGER) AS position, token
FROM (
  SELECT file_name, line_no, unnest(t) AS token, unnest(range(len(t))) AS p
  FROM (SELECT file_name, line_no, {split_sql('line', 'ws')} AS t FROM word_lines)
)
"""

TEXT_SEARCH_INDEX_SQL = f"""
WITH c AS (SELECT token, file_name, count(*) AS n
  FROM (SELECT file_name, unnest({split_sql('line', 'ws')}) AS token FROM word_lines) WHERE token <> '' GROUP BY ALL),
f AS (SELECT token, count(*) AS files FROM c GROUP BY token)
SELECT token, file_name, n, files, n * ln((SELECT count(DISTINCT file_name) FROM word_lines) / files) AS weight
FROM c JOIN f USING (token)
"""

TOKEN_SPELLING_SUGGESTIONS_SQL = f"""
WITH c AS (SELECT token, count(*) AS n
  FROM (SELECT unnest({split_sql('line', 'ws')}) AS token FROM word_lines) WHERE token <> '' GROUP BY token),
k AS (SELECT token, n, i, substr(token, 1, i - 1) || substr(token, i + 1) AS rest
  FROM (SELECT *, unnest(range(1, length(token) + 1)) AS i FROM c)),
p AS (
  SELECT a.token, a.n, b.token AS suggestion, b.n AS m FROM k a JOIN k b ON a.rest = b.rest AND a.i = b.i AND b.n > a.n
  UNION ALL SELECT a.token, a.n, b.token, b.n FROM c a JOIN k b ON a.token = b.rest AND b.n > a.n
  UNION ALL SELECT a.token, a.n, b.token, b.n FROM k a JOIN c b ON a.rest = b.token AND b.n > a.n)
SELECT token, n, suggestion, m AS suggestion_n FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY m DESC, encode(suggestion)) AS place FROM p) WHERE place = 1
"""

NEEDLE_LINE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE contains(line, '{NEEDLE}'))::BIGINT AS lines FROM word_lines
"""

LINE_BATCHES_SQL = """
SELECT file_name, line_no, (line_no // 2)::BIGINT AS batch, line AS value FROM word_lines
"""

TEXT_LINES_READ_SQL = """
SELECT file_name, line_no, line AS value FROM word_lines
"""


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "word_lines", ["line"])


def write_counts(counts: DataFrame, output: str) -> None:
    """Write ``token<TAB>n`` lines ordered by token bytes, replacing ``output``."""
    write_lines(counts, output, ["token", "n"], order_by=["token"])


def word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count white-space tokens over all free-text lines; optionally write them."""
    counts = tokens.word_count(_words(spark, tables_dir))
    if output:
        write_counts(counts, output)
    return counts


def word_count_by_file(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """White-space token counts per free-text file: ``file_name, token, n``.

    Lets files be compared without re-reading them. With ``output`` the
    counts are written as a Parquet table, sorted by file and token within
    each part file.
    """
    lines = read_line_table(spark, tables_dir, "word_lines", ["file_name", "line"])
    toks = tokens.explode_tokens(lines, keep=("file_name",))
    counts = toks.groupBy("file_name", "token").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    if output:
        write_table(counts.sortWithinPartitions("file_name", "token"), output)
    return counts


def word_count_tab(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count tab-separated fields of the free-text lines; spaces stay inside tokens."""
    counts = tokens.word_count_tab(_words(spark, tables_dir))
    if output:
        write_counts(counts, output)
    return counts


def observed_word_count(
    lines: DataFrame,
    observation: Observation,
    needle: str = NEEDLE,
    line_col: str = "line",
    ordered: bool = False,
) -> DataFrame:
    """Word count that also counts, in the same pass, the lines containing ``needle``.

    The line count is reported through ``observation`` as ``needle_lines``.
    Each matching line marks its first token, the marks are summed per token
    in the same aggregate as the counts, and the observation sums them over
    the final rows. It sits at the top of the plan, above the sort when
    ``ordered``, so it runs in the result stage only: neither the sampling
    pass of the range sort nor a retried map task can count a line twice.
    """
    hit = F.col(line_col).contains(needle)
    exploded = lines.select(hit.alias("_hit"), F.posexplode(split_tokens(F.col(line_col), WHITESPACE)).alias("_pos", "token"))
    marks = F.when(F.col("_hit") & (F.col("_pos") == 0), F.lit(1)).otherwise(F.lit(0))
    counts = exploded.groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(marks).cast("bigint").alias("_needle"))
    if ordered:
        counts = counts.orderBy("token")
    observed = counts.observe(observation, F.coalesce(F.sum("_needle"), F.lit(0)).cast("bigint").alias("needle_lines"))
    return observed.select("token", "n")


def word_count_needle(
    spark: SparkSession,
    tables_dir: str,
    needle: str = NEEDLE,
    output: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Word count plus the number of lines containing ``needle`` as a job metric.

    After the first action on the result (or after the write, with
    ``output``) ``observation.get["needle_lines"]`` holds the line count. The
    observation is the one given, or a new one; the result carries it as its
    attribute ``observation``.
    """
    observation = observation or Observation()
    counts = observed_word_count(_words(spark, tables_dir), observation, needle, ordered=bool(output))
    if output:
        write_lines(counts, output, ["token", "n"])
    counts.observation = observation
    return counts


def needle_line_count(spark: SparkSession, tables_dir: str, needle: str = NEEDLE) -> DataFrame:
    """One row: ``lines``, the number of lines containing ``needle`` (case-sensitive, inside words too)."""
    return _words(spark, tables_dir).agg(F.count_if(F.col("line").contains(needle)).cast("bigint").alias("lines"))


def line_batches(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every free-text line with its batch of ``n`` consecutive lines of the same file."""
    lines = read_line_table(spark, tables_dir, "word_lines")
    return batches.line_batches(lines, n)


def word_count_line_batches(
    spark: SparkSession, tables_dir: str, n: int = 2, output: str | None = None, distribute: bool = True
) -> DataFrame:
    """Word count whose unit of work is a batch of ``n`` consecutive lines of one file.

    Batches are handed out whole to tasks (one hash exchange on
    ``(file_name, batch)``); counting then proceeds as in :func:`word_count`,
    so batching never changes a count. ``distribute=False`` keeps the input
    splits as they are and skips that exchange.
    """
    lines = read_line_table(spark, tables_dir, "word_lines")
    batched = batches.line_batches(lines, n)
    handed_out = batches.distribute_batches(batched) if distribute else batched
    counts = tokens.word_count(handed_out, line_col="value")
    if output:
        write_counts(counts, output)
    return counts


def token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per white-space token: ``file_name, line_no, position, token``."""
    lines = read_line_table(spark, tables_dir, "word_lines")
    return tokens.explode_tokens(lines, keep=("file_name", "line_no"), position=True)


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``distinct_tokens``, a HyperLogLog estimate of the number of distinct tokens."""
    toks = tokens.explode_tokens(_words(spark, tables_dir))
    return sketches.approx_distinct(toks, "token", "distinct_tokens")


def approx_heavy_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent tokens with estimated counts, from sketches of bounded size."""
    toks = tokens.explode_tokens(_words(spark, tables_dir))
    return sketches.heavy_hitters(toks)


def text_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every token with the files that hold it: ``token, file_name, n, files, weight``.

    ``weight`` is high for tokens that occur often in a file and in few files, and 0
    for those that every file holds. With ``output`` the index is written as a table
    sorted by token, so that a search reads few row groups.
    """
    index = search.weighted_index(read_line_table(spark, tables_dir, "word_lines", ["file_name", "line"]))
    if output:
        write_table(index.orderBy("token", "file_name"), output)
    return index


def token_spelling_suggestions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For each token, the most frequent token one edit away, if that is more frequent.

    ``token, n, suggestion, suggestion_n``.
    """
    found = search.suggestions(tokens.word_count(_words(spark, tables_dir)).where("token <> ''"))
    if output:
        write_table(found, output)
    return found
