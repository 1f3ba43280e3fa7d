"""Secret scan: fixed patterns, and two character Markov models compared by likelihood.

The patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Secrets without such a form are found among long
unbroken tokens: one Markov model of character pairs is trained on random
strings, one on ordinary identifiers, and a token counts as a secret when the
log-likelihood ratio speaks for the random one. Everything runs as column
expressions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.columns import hash_sample, let, number_table, whole_text

#: Kind, pattern, group that holds the value, least length of the value. A match that is
#: too short is used up all the same: the next one is sought behind it.
PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    # In the next two, short matches can't hide a long one, so the least length stands in the pattern.
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: What the Markov models judge, and the kind of what they find.
TOKEN_PATTERN, RANDOM = r"[A-Za-z0-9+/_=-]{16,}", "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

#: Pairs of printable ASCII characters index the table of log-likelihood ratios.
FIRST_CODE, CODES = 32, 95


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as ``(start, rank, end, kind, value)``, in code points."""
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    rank = F.lit(KINDS.index(kind))

    def located(matches: Column) -> Column:
        gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, expression, F.lit(group))
        parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
        start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

        def step(state: Column, part: Column) -> Column:
            begin = state["at"] + F.length(part["gap"])
            end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
            span = F.struct(
                begin.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                part["value"].alias("value"),
            )
            long_enough = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
            spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        return F.aggregate(parts, start, step)["spans"]

    return let(found, lambda matches: F.when(F.size(matches) > 0, located(matches)).otherwise(_no_spans()))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")


def pattern_spans(text: Column) -> Column:
    """All spans that the fixed patterns find, by start, then kind."""
    return F.array_sort(F.concat(*[_spans(text, *entry) for entry in PATTERNS]))


def labelled_tokens(docs: DataFrame, documents: int = 20_000) -> DataFrame:
    """Training samples ``(token, is_random)`` from about ``documents`` documents.

    Every three words of a text give an ordinary identifier, written as a name, path or
    version the way programs do, and a random string of the same origin in Base64.
    Some identifiers are UUIDs, which look random but give nothing away, or rows of one sign,
    as in ruled lines. Assigned secrets and access keys that the patterns find are random strings too.
    """
    text = whole_text()
    words = F.regexp_extract_all(text, F.lit(r"[A-Za-z]{2,}"), F.lit(0))

    def sample(token: Column, is_random: bool) -> Column:
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    def both(all_words: Column) -> Column:
        def pair(i: Column) -> Column:
            three = [F.get(all_words, 3 * i + k) for k in range(3)]
            digest = F.sha2(F.concat_ws(" ", *three, i), 256)
            noise = F.translate(F.base64(F.unhex(digest)), "=", "")
            return F.array(
                sample(_identifier(three, digest, i % 7), False),
                sample(F.when(i % 2 == 0, noise).otherwise(F.translate(noise, "+/", "-_")), True),
            )

        groups = F.floor(F.size(all_words) / 3).cast("int")
        return F.when(groups > 0, F.flatten(F.transform(F.sequence(F.lit(0), groups - 1), pair)))

    secrets = F.transform(F.filter(pattern_spans(text), lambda s: s["kind"] != "hex"), lambda s: sample(s["value"], True))
    chosen = hash_sample(docs.select("doc_id", "text"), "doc_id", documents)
    none = F.array().cast("array<struct<token:string,is_random:boolean>>")
    return chosen.select(F.inline(F.concat(secrets, F.coalesce(let(words, both), none))))


def _identifier(words: list[Column], digest: Column, style: Column) -> Column:
    """An ordinary identifier of three words, with numbers drawn from ``digest``."""
    first, second, third = (F.lower(word) for word in words)
    drawn = F.conv(F.substring(digest, 1, 6), 16, 10).cast("int")
    year, small = (1990 + drawn % 50).cast("string"), (drawn % 13).cast("string")
    date = F.concat_ws("-", year, F.lpad((1 + drawn % 12).cast("string"), 2, "0"), F.lpad((1 + drawn % 28).cast("string"), 2, "0"))
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return (
        F.when(style == 0, F.concat_ws("_", first, second, year, third, F.concat(F.lit("v"), small)))
        .when(style == 1, F.concat(F.lit("/"), F.concat_ws("/", first, second, F.concat(F.initcap(third), small))))
        .when(style == 2, F.concat(first, F.initcap(second), F.initcap(third)))
        .when(style == 3, F.concat_ws("-", first, second, date))
        .when(style == 4, F.upper(F.concat_ws("_", first, second, third, small)))
        .when(style == 5, F.repeat(F.substring(F.lit("-_=/+"), 1 + drawn % 5, F.lit(1)), F.lit(4)))
        .otherwise(uuid)
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of printable ASCII characters.

    ``samples`` holds ``(token, is_random)``. Pairs are counted by Spark; only the
    table of at most 2 x 95 x 95 counts is collected. Either kind of sample may be missing.
    """
    characters = F.split("token", "")
    pairs = samples.where(F.length("token") > 1).select(
        "is_random",
        F.explode(
            let(characters, lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - 2), lambda i: _pair(c, i)))
        ).alias("pair"),
    )
    counts: dict[bool, Counter[int]] = {True: Counter(), False: Counter()}
    for r in pairs.where("pair >= 0").groupBy("is_random", "pair").count().collect():
        counts[r.is_random][r.pair] = r["count"]
    random, ordinary = _transitions(counts[True]), _transitions(counts[False])
    return [round(math.log(r / o), 4) for r, o in zip(random, ordinary)]


def _transitions(counts: Counter[int]) -> list[float]:
    """The probability of each pair's second character after its first.

    A fifth of it (more after rare characters) goes by the kinds of the two characters alone: small or
    capital letter, digit, sign. So a pair that no sample holds is not much less likely than its like.
    """
    kinds = [(chr(c + FIRST_CODE).islower(), chr(c + FIRST_CODE).isupper(), chr(c + FIRST_CODE).isdigit()) for c in range(CODES)]
    members, after, firsts = Counter(kinds), Counter(), Counter()
    for pair, n in counts.items():
        after[kinds[pair // CODES], kinds[pair % CODES]] += n
        firsts[pair // CODES] += n
    table = []
    for first in range(CODES):
        total = sum(after[kinds[first], kind] for kind in members)
        known = 0.8 * firsts[first] / (firsts[first] + 10)
        for second in range(CODES):
            by_kind = (after[kinds[first], kinds[second]] + 1) / (total + len(members)) / members[kinds[second]]
            seen = counts[first * CODES + second] / max(firsts[first], 1)
            table.append(known * seen + (1 - known) * by_kind)
    return table


def _pair(characters: Column, i: Column) -> Column:
    """Table index of the characters at ``i`` and ``i + 1``, or -1."""
    first, second = (F.ascii(F.get(characters, at)) - FIRST_CODE for at in (i, i + 1))
    known = first.between(0, CODES - 1) & second.between(0, CODES - 1)
    return F.when(known, first * CODES + second).otherwise(-1)


def log_ratio(token: Column, model: list[float]) -> Column:
    """Sum of the model's log-likelihood ratios over the token's character pairs."""
    table = number_table(model)

    def score(characters: Column) -> Column:
        steps = F.sequence(F.lit(0), F.size(characters) - 2)
        return F.aggregate(
            steps, F.lit(0.0), lambda total, i: total + F.coalesce(F.get(table, _pair(characters, i)), F.lit(0.0))
        )

    return F.when(F.length(token) > 1, let(F.split(token, ""), score)).otherwise(0.0)


def find_secrets(docs: DataFrame, model: list[float], evidence: float = 10.0) -> DataFrame:
    """All secrets of every text: ``docs`` with a column ``secrets`` of ``(start, rank, end, kind, value)``.

    Offsets count code points, the end is exclusive. The fixed patterns' spans are
    always kept; a token that touches none of them is added when its log-likelihood
    ratio reaches ``evidence``. NULL and empty texts have no secrets.
    """
    text = whole_text()
    tokens = _spans(text, RANDOM, TOKEN_PATTERN, 0, 0)

    def with_random(base: Column) -> Column:
        free = F.filter(
            tokens,
            lambda t: ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
            & (log_ratio(t["value"], model) >= evidence),
        )
        return F.array_sort(F.concat(base, free))

    return docs.withColumn("secrets", let(pattern_spans(text), with_random))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace the spans in ``secrets`` by ``mark`` and drop that column; overlapping spans become one mark."""
    text = whole_text()
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(
            (span["start"] >= state["at"]) & ((span["start"] > 0) | (F.size(state["parts"]) == 0)),
            F.concat(state["parts"], F.array(gap, F.lit(mark))),
        ).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    cut = F.aggregate("secrets", start, step)
    clean = let(cut, lambda c: F.concat(F.array_join(c["parts"], ""), F.substring(text, c["at"] + 1, F.length(text))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")
