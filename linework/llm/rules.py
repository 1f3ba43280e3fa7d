"""Learned decision lists: readable quality rules from labelled text statistics.

Sequential covering: a rule is a conjunction of thresholds, grown term by term
to single out rejected texts among the labelled ones that no earlier rule has
caught, then pruned on labelled texts it was not grown on. The rules become one
ordered conditional expression. Every step of the search is an aggregate over
binned statistics, so only histograms reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.columns import number_table


@dataclass(frozen=True)
class Term:
    """``feature >= threshold``, or ``feature < threshold`` if ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Term, ...]


def matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (term.column() for term in rule))


def caught_by(rules: list[Rule]) -> Column:
    """True where any rule rejects the row, tried in order."""
    if not rules:
        return F.lit(False)
    first, *rest = rules
    branches = reduce(lambda c, rule: c.when(matches(rule), True), rest, F.when(matches(first), True))
    return branches.otherwise(False)


def _thresholds(samples: DataFrame, features: list[str], bins: int) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each feature among kept and among rejected samples."""
    steps = [i / bins for i in range(bins + 1)]
    rows = samples.groupBy("keep").agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in features]).collect()
    return {f: sorted({v for r in rows for v in (r[f] or [])}) for f in features}


def _bin(feature: str, thresholds: list[float]) -> Column:
    """The number of thresholds that the feature reaches."""
    reached = F.size(F.filter(number_table(thresholds), lambda threshold: threshold <= F.col(feature)))
    return F.struct(F.lit(feature).alias("feature"), reached.alias("bin"))


def _best_term(rows: DataFrame, thresholds: dict[str, list[float]], now: tuple[int, int]) -> Term | None:
    """The term with the highest information gain for rejected rows, from one histogram per feature."""
    bins = F.array(*[_bin(feature, values) for feature, values in thresholds.items() if values])
    histogram = (
        rows.select("keep", F.inline(bins)).groupBy("feature", "bin").agg(
            F.count_if("keep").alias("kept"), F.count_if(~F.col("keep")).alias("rejected")
        )
    )
    by_feature: dict[str, dict[int, tuple[int, int]]] = {}
    for r in histogram.collect():
        by_feature.setdefault(r.feature, {})[r.bin] = (r.rejected, r.kept)
    rejected, kept = now
    base = math.log2(rejected / (rejected + kept))
    best, best_gain = None, 1e-9
    for feature, counts in sorted(by_feature.items()):
        low_rejected = low_kept = 0
        for i, threshold in enumerate(thresholds[feature]):
            below = counts.get(i, (0, 0))
            low_rejected, low_kept = low_rejected + below[0], low_kept + below[1]
            sides = ((True, rejected - low_rejected, kept - low_kept), (False, low_rejected, low_kept))
            for above, hit, miss in sides:
                gain = hit * (math.log2(hit / (hit + miss)) - base) if hit else 0.0
                if gain > best_gain:
                    best, best_gain = Term(feature, above, threshold), gain
    return best


def _balance(rows: DataFrame) -> tuple[int, int]:
    r = rows.agg(F.count_if(~F.col("keep")).alias("rejected"), F.count_if("keep").alias("kept")).first()
    return r.rejected, r.kept


def _pruned(rule: Rule, rows: DataFrame, precision: float) -> Rule:
    """The shortest leading part of the rule that does best on rows it was not grown on, or no terms."""
    parts = [rule[: i + 1] for i in range(len(rule))]
    counts = rows.agg(
        *[F.count_if(matches(p) & ~F.col("keep")).alias(f"r{i}") for i, p in enumerate(parts)],
        *[F.count_if(matches(p) & F.col("keep")).alias(f"k{i}") for i, p in enumerate(parts)],
    ).first()
    worth = [(counts[f"r{i}"] - counts[f"k{i}"]) / max(1, counts[f"r{i}"] + counts[f"k{i}"]) for i in range(len(parts))]
    best = max(range(len(parts)), key=lambda i: (worth[i], -i))
    return parts[best] if (worth[best] + 1) / 2 >= precision else ()


def learn(
    samples: DataFrame,
    features: list[str],
    max_rules: int = 8,
    max_terms: int = 3,
    precision: float = 0.9,
    bins: int = 16,
) -> list[Rule]:
    """Learn an ordered list of rejecting rules.

    ``samples`` holds ``keep`` (boolean) and the numeric ``features``; rows with a
    NULL among them are left out. Two thirds of the rows grow rules, the others
    prune them. A rule must be right for the share ``precision`` of the rows it catches
    there. Without samples of both kinds the list is empty and rejects nothing.
    """
    samples = samples.select("keep", *features).dropna()
    samples = samples.withColumn("grow", F.pmod(F.xxhash64(*features), F.lit(3)) > 0).persist()
    thresholds = _thresholds(samples, features, bins)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        open_rows = samples.where(~caught_by(rules))
        growing, rule = open_rows.where("grow"), ()
        balance = _balance(growing)
        while min(balance) > 0 and len(rule) < max_terms:
            term = _best_term(growing, thresholds, balance)
            if term is None:
                break
            rule += (term,)
            growing = growing.where(term.column())
            balance = _balance(growing)
        rule = rule and _pruned(rule, open_rows.where("NOT grow"), precision)
        if not rule:
            break
        rules.append(rule)
    samples.unpersist()
    return rules
