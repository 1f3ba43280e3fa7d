"""Document fingerprints: invertible Bloom lookup sketches of a text's passages.

A sketch is a table of cells. Every passage (a sentence or a line) is hashed, and
its digest is added to one cell in each of three parts of the table: the cell
counts its digests and keeps the XOR of the digests and of their checks. Two
sketches can be subtracted cell by cell, which leaves only the passages in which
the texts differ; a cell with a single digest gives it away, and taking that
digest out of its other cells frees the next. If the table is too small for the
difference, the comparison is repeated with a larger one.

A stored sketch is the sorted array of its non-empty cells. Comparisons hold the
cells of all pairs as rows, so that subtracting and peeling are the same step for
all of them at once: put entries together and add up those of one cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.columns import let, whole_text
from linework.sinks.checkpoints import checkpointed

#: A passage is a sentence within a line, or 200 characters of a longer one, so that
#: texts of a single line also share passages with their edited versions.
PASSAGE = r"[^\n]{1,200}?(?:[.!?](?=\x20)|(?=\n|\z))|[^\n]{200}"
#: Cells in each of the three parts of a stored sketch.
STORED_SIZE = 16
#: Cells in each part for every passage of a compared pair: at first, then after a failure.
CELLS_PER_PASSAGE = (1, 8, 64)
PARTS, PEELING_ROUNDS = 3, 3
#: Documents in one slice of the order by id, as long as that takes no more than ``MOST_SLICES``.
SLICE_ROWS, MOST_SLICES = 2000, 10_000

_MOST_ENTRIES = 1 << 31
_CELL = "struct<cell:int,n:int,key:bigint,check:int>"


def passages(text: Column) -> Column:
    """Digests of the text's different passages."""
    parts = F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _cells(key: Column, size: Column) -> list[Column]:
    """The cell of the digest ``key`` in each part; a cell's remainder by ``PARTS`` tells its part."""
    return [
        (F.pmod(F.shiftrightunsigned(key, 20 * part), size) * PARTS + part).cast("int") for part in range(PARTS)
    ]


def _entries(key: Column, n: Column, size: Column) -> Column:
    """What adding ``n`` times the digest ``key`` changes: one entry in each part."""
    fields = n.cast("int").alias("n"), key.alias("key"), F.hash(key).alias("check")
    return F.array(*[F.struct(cell.alias("cell"), *fields) for cell in _cells(key, size)])


def _merged(entries: Column) -> Column:
    """Entries by cell, those of one cell added up, empty cells left out."""
    none = F.array().cast(f"array<{_CELL}>")
    start = F.struct(F.lit(None).cast(_CELL).alias("open"), none.alias("done"))

    def closed(state: Column) -> Column:
        last = state["open"]
        used = last.isNotNull() & ((last["n"] != 0) | (last["key"] != 0))
        return F.when(used, F.concat(state["done"], F.array(last))).otherwise(state["done"])

    def merge(all_entries: Column) -> Column:
        # Sorting numbers is much faster than sorting the entries themselves.
        places = F.transform(all_entries, lambda e, i: e["cell"].cast("long") * _MOST_ENTRIES + i)

        def step(state: Column, place: Column) -> Column:
            last, entry = state["open"], F.get(all_entries, (place % _MOST_ENTRIES).cast("int"))
            total = F.struct(
                last["cell"].alias("cell"),
                (last["n"] + entry["n"]).alias("n"),
                last["key"].bitwiseXOR(entry["key"]).alias("key"),
                last["check"].bitwiseXOR(entry["check"]).alias("check"),
            )
            return F.when(
                last["cell"].eqNullSafe((place / _MOST_ENTRIES).cast("int")),
                F.struct(total.alias("open"), state["done"].alias("done")),
            ).otherwise(F.struct(entry.alias("open"), closed(state).alias("done")))

        return F.aggregate(F.sort_array(places), start, step, closed)

    return let(entries, merge)


def sketch(keys: Column, size: int) -> Column:
    """The non-empty cells of a sketch with ``size`` cells in each part."""
    return _merged(F.flatten(F.transform(keys, lambda key: _entries(key, F.lit(1), F.lit(size)))))


def _merge(cells: DataFrame) -> DataFrame:
    """Add up the entries of each cell and leave out empty cells; recovered digests stay apart."""
    total = cells.groupBy("pair", "size", "digest", "cell").agg(
        F.sum("n").cast("int").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")
    )
    return total.where("n != 0 OR key != 0")


def _peel(cells: DataFrame, part: int) -> DataFrame:
    """Move digests that are alone in a cell of one part out of the table.

    A digest has one cell in each part, so none is taken out twice.
    """
    alone = F.col("digest").isNull() & F.col("n").isin(1, -1) & (F.col("check") == F.hash("key"))
    alone &= F.col("cell") % PARTS == part
    none, fields = F.lit(None).cast("bigint").alias("digest"), ["n", "key", "check"]
    elsewhere = [
        F.struct(none, cell.alias("cell"), (-F.col("n")).alias("n"), "key", "check")
        for other, cell in enumerate(_cells(F.col("key"), F.col("size")))
        if other != part
    ]
    recovered = F.struct(F.col("key").alias("digest"), F.lit(-1).alias("cell"), *fields)
    moved = F.when(alone, F.array(recovered, *elsewhere)).otherwise(F.array(F.struct("digest", "cell", *fields)))
    return _merge(cells.select("pair", "size", F.inline(moved)))


def differing(pairs: DataFrame) -> DataFrame:
    """Subtract the sketches of ``b`` from those of ``a`` and peel what is left.

    ``pairs`` has a unique ``pair``, the digests ``a`` and ``b``, and ``size``, the number of cells in each
    part of their sketches. The result has a row ``(pair, digest, n)`` for each digest that only ``a``
    (``n`` = 1) or only ``b`` (-1) holds. Rows with a NULL digest are cells that could not be peeled: the
    table is too small for that pair.
    """
    sides = F.array(
        F.struct(F.lit(1).alias("n"), F.col("a").alias("keys")), F.struct(F.lit(-1).alias("n"), F.col("b").alias("keys"))
    )
    # All cells of a pair stay in one task from here on, so none of the steps below shuffles.
    placed = pairs.repartition("pair").select("pair", F.col("size").cast("int").alias("size"), F.inline(sides))
    digests = placed.select("pair", "size", "n", F.explode("keys").alias("key"))
    entries = digests.select("pair", "size", F.inline(_entries(F.col("key"), F.col("n"), F.col("size"))))
    cells = _merge(entries.withColumn("digest", F.lit(None).cast("bigint")))
    for turn in range(PEELING_ROUNDS * PARTS):
        cells = _peel(cells, turn % PARTS)
    return cells.select("pair", "digest", "n")


def likeness(pairs: DataFrame) -> DataFrame:
    """``(pair, likeness)``: shared passages as a part of all passages of two texts; 1 for two texts without any.

    ``pairs`` is as in :func:`differing`, without ``size``. The sketches of a pair are as large
    as its passages may need, since unrelated texts differ in all of them; empty cells cost
    nothing. Pairs whose difference can't be recovered are kept with their digests and compared
    again by larger sketches. Should even the largest fail, the digests are compared themselves.
    """
    both, found = F.size("a") + F.size("b"), F.coalesce("found", F.lit(0))
    shared = F.when(both == 0, 1.0).otherwise((both - found) / (both + found)).alias("likeness")
    waiting, solved = pairs.select("pair", "a", "b"), []
    for cells in CELLS_PER_PASSAGE:
        sized = waiting.withColumn("size", F.greatest(F.lit(STORED_SIZE), both) * cells)
        counts = differing(sized).groupBy("pair").agg(
            F.count("digest").alias("found"), (F.count("*") > F.count("digest")).alias("stuck")
        )
        # The pairs lie where ``differing`` put them: with the same columns, ``size`` too, one shuffle serves both.
        joined = sized.repartition("pair").join(counts.hint("shuffle_hash"), "pair", "left")
        again = [F.when(F.col("stuck"), F.col(side)).alias(side) for side in ("a", "b")]
        compared = checkpointed(joined.select("pair", "size", F.coalesce("stuck", F.lit(False)).alias("stuck"), shared, *again))
        solved.append(compared.where("NOT stuck").select("pair", "likeness"))
        waiting = compared.where("stuck").select("pair", "a", "b")
        if waiting.isEmpty():
            break
    else:
        exact = F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))
        solved.append(waiting.withColumn("found", exact.cast("long")).select("pair", shared))
    return reduce(DataFrame.union, solved)


def fingerprint(keys: Column) -> Column:
    """The stored sketch in printable form: cell, count, digest and check of each cell, in hexadecimal."""
    return F.array_join(
        F.transform(sketch(keys, STORED_SIZE), lambda c: F.concat_ws(".", c["cell"], c["n"], F.hex(c["key"]), F.hex(c["check"]))), " "
    )


def _heads_up_to(value: Column, heads: Column, count: int) -> Column:
    """How many of the ``count`` ascending ``heads`` are not above ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(count.bit_length()))]) if count else F.array().cast("array<int>")
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(heads, found + step - 1) <= value, found + step).otherwise(found)
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add the following document's ``columns`` (as ``next_...``), by ascending ``doc_id``; the first follows the last.

    Rows with equal ids follow each other by text; NULL ids come first. The order
    is cut into slices at existing ids, and a slice's first row is also sent to the
    end of the slice before, so no task holds more than its slices.
    """
    ids = docs.where("doc_id IS NOT NULL")
    slices = min(max(1, ids.count() // SLICE_ROWS), MOST_SLICES)
    fractions = [i / slices for i in range(slices)]
    found = ids.agg(F.percentile_approx("doc_id", fractions, 100 * slices)).first()[0]
    heads = sorted(set(found or []))
    table = F.split(F.lit(",".join(map(str, heads))), ",").cast("array<bigint>") if heads else F.array().cast("array<bigint>")
    number = _heads_up_to(F.col("doc_id"), table, len(heads))
    has_null = docs.where("doc_id IS NULL").limit(1).count() > 0
    before = F.when(F.col("slice") > (0 if has_null else 1), F.col("slice") - 1).otherwise(len(heads))
    is_head = F.col("doc_id").isNull() | (F.get(table, F.col("slice") - 1) == F.col("doc_id"))
    own = F.struct(F.col("slice").alias("slice"), F.lit(False).alias("copy"))
    copy = F.struct(before.alias("slice"), F.lit(True).alias("copy"))
    placed = (
        docs.withColumn("slice", F.when(F.col("doc_id").isNull(), 0).otherwise(number))
        .withColumn("place", F.explode(F.when(is_head, F.array(own, copy)).otherwise(F.array(own))))
        .drop("slice")
    )
    order = Window.partitionBy("place.slice").orderBy("place.copy", F.asc_nulls_first("doc_id"), "text")
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("NOT place.copy").drop("place")
