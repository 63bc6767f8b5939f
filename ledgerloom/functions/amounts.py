"""Amounts typed by hand into workbook cells.

A cell counts as a number only when its text is a plain decimal number:
optional sign, digits, optional fraction, optional exponent. Anything else
(``1,200``, ``(500)``, ``$5``, ``-``, ``n/a``, error codes) is not a number
and is counted as zero by the loaders, which is what a spreadsheet-driven
report does; :mod:`ledgerloom.sources.workbooks` audits those cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,4)"

# Wide enough to hold every DECIMAL(18,4) value with 24 fraction digits, so the
# half-even rounding to 4 places below sees the exact typed digits.
_PARSE_TYPE = "decimal(38,24)"


def is_plain_number(text: Column) -> Column:
    """True when ``text`` is a plain decimal number; false for NULL."""
    return F.coalesce(text.rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def parse_amount(text: Column) -> Column:
    """Plain decimal text -> DECIMAL(18,4), rounded half-even; NULL otherwise.

    NULL also for values that do not fit DECIMAL(18,4) after rounding.
    """
    rounded = F.bround(text.try_cast(_PARSE_TYPE), 4)
    return F.when(is_plain_number(text), rounded.try_cast(AMOUNT_TYPE))


def coerce_amount(text: Column) -> Column:
    """Plain decimal text -> DECIMAL(18,4); anything else, blank or too large -> 0."""
    return F.coalesce(parse_amount(text), F.lit(0).cast(AMOUNT_TYPE))
