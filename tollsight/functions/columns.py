"""Reusable column expressions.

Everything here compiles to JVM-side expressions, so plans keep whole-stage
code generation and never leave the JVM for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent, surrounded by optional
# white space: the text a tag must have to be read as a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp; independent of the session zone."""
    return F.to_date(_col(ts))


def flag(condition: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def latest(*fields: str | Column) -> Column:
    """A struct whose ordering picks the latest row: compare with ``max``.

    The first field decides; later fields break ties deterministically.
    """
    return F.struct(*[_col(f) for f in fields])


def as_number(text: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number, else null.

    Overflow gives infinity, as a floating-point reader does.
    """
    c = _col(text)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def truncated_ratio(numerator: Column, denominator: Column, places: int = 5) -> Column:
    """``numerator / denominator`` truncated toward zero to ``places`` decimals.

    Integer division keeps the truncation exact (29/50 gives 0.58, not
    0.57999). A zero or null denominator gives null.
    """
    scale = 10**places
    scaled = numerator.cast("long") * F.lit(scale)
    whole = F.call_function("div", scaled, denominator.cast("long"))
    return F.when(denominator != 0, whole / F.lit(float(scale)))
