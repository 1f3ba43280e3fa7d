"""Text search: an inverted index with weights, and spelling suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.skew import lookup
from linework.operators.tokens import explode_tokens
from linework.sinks.checkpoints import checkpointed

#: Longer remainders of a token are represented by their digest.
LONGEST_REMAINDER = 63


def weighted_index(lines: DataFrame) -> DataFrame:
    """``token, file_name, n, files, weight`` for every token of ``(file_name, line)`` and every file that holds it.

    ``weight`` is ``n * ln(F / files)`` with ``F`` files in all, those without tokens
    included. Empty tokens are left out.
    """
    found = explode_tokens(lines, keep=("file_name",)).where("token <> ''")
    counts = checkpointed(found.groupBy("token", "file_name").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select("file_name").distinct().count()
    # Common words occur in most files, so their rows must not meet in one task.
    index = lookup(counts, spread.withColumn("rows", F.col("files")), "token", "rows", counts.count())
    weight = F.col("n") * F.log(F.lit(float(total)) / F.col("files"))
    return index.select("token", "file_name", "n", "files", weight.alias("weight"))


def suggestions(counts: DataFrame) -> DataFrame:
    """``token, n, suggestion, suggestion_n`` for the tokens of ``(token, n)`` that have a more frequent neighbour.

    Neighbours differ by one inserted, deleted or replaced code point. Of several, the
    most frequent is suggested, among equals the first in byte order.

    Two tokens are neighbours by replacement exactly if the same rest stays when the
    code point at the same position is left out, and by insertion if one is a rest of
    the other. So tokens are dealt out by their rests, and each rest keeps only its
    best tokens: no pairs are formed. The work for a token grows with the square
    of its length.
    """
    # The order of this struct is the order of preference: frequent tokens first, then by bytes.
    choice = F.struct((-F.col("n")).alias("rank"), F.col("token").alias("suggestion"))
    token = F.col("token")
    left_out = counts.select(token, "n", F.explode(F.sequence(F.lit(1), F.length("token"))).alias("position"))
    rest = F.concat(F.substring(token, F.lit(1), F.col("position") - 1), F.substring(token, F.col("position") + 1, F.length(token)))
    entries = left_out.withColumn("rest", rest).unionByName(counts.select(token, "n", F.lit(0).alias("position"), token.alias("rest")))
    key = F.when(F.length("rest") <= LONGEST_REMAINDER, F.col("rest")).otherwise(F.sha2("rest", 256))
    entries = entries.select("token", "n", "position", key.alias("rest"), choice.alias("choice"))

    whole = F.col("position") == 0
    by_rest, by_position = Window.partitionBy("rest"), Window.partitionBy("rest", "position")
    shorter = F.min(F.when(whole, F.col("choice"))).over(by_rest)
    longer = F.min(F.when(~whole, F.col("choice"))).over(by_rest)
    replaced = F.min("choice").over(by_position)
    best = F.when(whole, longer).otherwise(F.least(shorter, replaced))
    chosen = entries.select("token", "n", best.alias("best")).groupBy("token", "n").agg(F.min("best").alias("best"))
    return chosen.select("token", "n", "best.suggestion", (-F.col("best.rank")).alias("suggestion_n")).where("suggestion_n > n")
