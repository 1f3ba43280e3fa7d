"""Strict parsing of integer text fields.

A field is a valid 64-bit integer when it is an optional ``+`` or ``-``
followed by ASCII digits only, and its value fits in a signed 64-bit long.
``+7``, ``007`` and ``-0`` are valid; `` 7``, ``7.0``, ``1e3``, ``0x1F``,
full-width digits and empty text are not.

Spark's own string-to-long cast is more lenient (it trims white space), so
the shape is checked with a regular expression first and only the range is
left to ``try_cast``. Both are JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INTEGER = r"^[+-]?[0-9]+\z"


def strict_long(field: Column | str) -> Column:
    """The field as ``bigint``, or NULL when it is not a strict integer."""
    field = F.col(field) if isinstance(field, str) else field
    return F.when(field.rlike(STRICT_INTEGER), field.try_cast("bigint"))


def is_strict_long(field: Column | str) -> Column:
    """True when the field is a strict integer within 64 bits (never NULL for non-null input)."""
    return F.coalesce(strict_long(field).isNotNull(), F.lit(False))


def sum_or_fail(column: Column | str, what: str) -> Column:
    """``sum`` that fails the job if the total leaves 64 bits, whatever the ANSI setting.

    The sum is taken in 38 decimal digits, so only the total counts, not the
    order in which rows arrive. Partial (map-side) aggregation is preserved.
    """
    column = F.col(column) if isinstance(column, str) else column
    total = F.sum(column.cast("decimal(28,0)")).try_cast("bigint")
    return F.when(F.count(column) == 0, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(total, F.raise_error(F.lit(f"64-bit overflow while summing {what}")).cast("bigint"))
    )
