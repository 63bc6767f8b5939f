"""Display columns for report cards and unit tables.

Figures are formatted from the binary double value with half-even rounding
(``format_number``), so ``2.5`` prints as ``$2k`` and ``0.0625`` as ``6.2%``.
An undefined value stays NULL rather than printing ``nan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL.

    Both sides are cast to double first, so exact decimal sums are divided
    in floating point once, never producing NaN or infinity.
    """
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def growth(value: Column, base: Column) -> Column:
    """value / base - 1 as a double; NULL when base is NULL or 0. A negative base is used as is."""
    return ratio(value, base) - F.lit(1.0)


def money(value: Column) -> Column:
    """``$1,234k``; a loss reads ``$-15k``; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(value.cast("double"), 0), F.lit("k"))


def percent(value: Column) -> Column:
    """``12.3%`` from a ratio (one decimal, half-even, no thousands separator)."""
    digits = F.regexp_replace(F.format_number(value.cast("double") * F.lit(100.0), 1), ",", "")
    return F.concat(digits, F.lit("%"))


def signed_percent(value: Column) -> Column:
    """``+12.3%`` when the value is >= 0, ``-4.0%`` otherwise; NULL stays NULL."""
    return F.concat(F.when(value >= 0, F.lit("+")).otherwise(F.lit("")), percent(value))


def sign_class(value: Column) -> Column:
    """``pos`` when the value is >= 0, otherwise ``neg`` (an undefined value is ``neg``)."""
    return F.when(value >= 0, F.lit("pos")).otherwise(F.lit("neg"))
