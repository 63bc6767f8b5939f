"""Month labels: parsing sheet headers and formatting reporting periods.

All expressions are built-in Spark functions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations, January first (lower case).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# A header label is a month abbreviation in any case, '/', and two year digits.
MONTH_LABEL_PATTERN = r"^[A-Za-z]{3}/[0-9]{2}\z"

# Two-digit years from this value up mean 19xx; below it, 20xx.
CENTURY_PIVOT = 69


def month_number(label: Column) -> Column:
    """1-12 for a label starting with a month abbreviation (any case), else 0."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, F.lower(F.substring(label, 1, 3))).cast("int")


def parse_month_label(label: Column) -> Column:
    """``Jan/24`` (any case) -> 2024-01-01; NULL when the label is not a month.

    Years 69-99 are read as 19xx and 00-68 as 20xx.
    """
    month = month_number(label)
    yy = F.substring(label, 5, 2).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    valid = label.rlike(MONTH_LABEL_PATTERN) & (month > 0)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def first_of_month(d: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month, as a date."""
    return F.trunc(d, "month")


def label_slash(d: Column) -> Column:
    """``Sep/24``."""
    return F.date_format(d, "MMM/yy")


def label_short(d: Column) -> Column:
    """``Sep 2024``."""
    return F.date_format(d, "MMM yyyy")


def label_long(d: Column) -> Column:
    """``September 2024``."""
    return F.date_format(d, "MMMM yyyy")


def label_slash_year(d: Column) -> Column:
    """``Sep/2024``."""
    return F.date_format(d, "MMM/yyyy")


def months_between_dates(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both firsts of months)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
