"""Reporting periods: month lists, stepping, calendars and gap filling.

Everything here runs on the monthly P&L or on per-entity month bounds, so the
work is proportional to entities x months, not to ledger rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import growth
from ledgerloom.functions.months import label_long, label_short, label_slash, label_slash_year, months_between_dates

SUM_TYPE = "decimal(38,4)"

_AMOUNTS = ("revenue", "cogs", "gross_profit", "opex", "ebitda")


def reporting_periods(pnl: DataFrame) -> DataFrame:
    """The months each entity can report on, ascending, with display labels."""
    seq = F.row_number().over(Window.partitionBy("entity").orderBy("date"))
    d = F.col("date")
    return pnl.select(
        "entity",
        "date",
        seq.alias("seq"),
        label_slash(d).alias("label_slash"),
        label_short(d).alias("label_short"),
        label_long(d).alias("label_long"),
        label_slash_year(d).alias("label_slash_year"),
    )


def period_step(pnl: DataFrame) -> DataFrame:
    """Previous and next present month of every month, clamped at both ends (gaps skipped)."""
    w = Window.partitionBy("entity").orderBy("date")
    return pnl.select(
        "entity",
        "date",
        F.coalesce(F.lag("date").over(w), F.col("date")).alias("prev_date"),
        F.coalesce(F.lead("date").over(w), F.col("date")).alias("next_date"),
    )


def each_month(rows: DataFrame, keys: Sequence[str] = ("entity",), n: int | None = None) -> DataFrame:
    """``rows`` (one per key and month) and a stand-in for every missing month up to the last one, marked ``missing``.

    Months start with the key's first one or, with ``n``, are the ``n`` last ones.
    A row also stands in for the gap before it, so the rows are read once and never joined.
    """
    whole = Window.partitionBy(*keys)
    first = F.min("date").over(whole) if n is None else F.add_months(F.max("date").over(whole), 1 - n)
    after_previous = F.add_months(F.lag("date").over(whole.orderBy("date")), 1)
    spans = rows.select("*", first.alias("_first"), F.greatest(first, after_previous).alias("_from")).where("date >= _first")
    months = F.explode(F.sequence("_from", "date", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    return spans.select("*", months).withColumn("missing", F.col("_month") < F.col("date")).withColumn(
        "date", F.col("_month")).drop("_month", "_from")


def month_calendar(pnl: DataFrame, n: int | None = None) -> DataFrame:
    """Consecutive calendar months per entity ending at its latest month.

    With ``n``, the ``n`` months ending there; without, every month from the
    entity's first reported month. ``present`` marks months with a P&L row.
    """
    if n is not None and n < 1:
        raise ValueError("n must be at least 1")
    return each_month(pnl.select("entity", "date"), n=n).select(
        "entity",
        "date",
        (months_between_dates(F.col("date"), F.col("_first")) + 1).cast("int").alias("seq"),
        (~F.col("missing")).alias("present"),
    )


def gap_filled_pnl(pnl: DataFrame) -> DataFrame:
    """Monthly P&L with every calendar month from an entity's first to last month.

    Missing months get zero amounts, NULL margins and ``filled`` true.
    """
    there = lambda name: F.when(~F.col("missing"), F.col(name))
    zero = F.lit(0).cast(SUM_TYPE)
    return each_month(pnl).select(
        "entity",
        "date",
        *[F.coalesce(there(c), zero).alias(c) for c in _AMOUNTS],
        there("gross_margin").alias("gross_margin"),
        there("ebitda_margin").alias("ebitda_margin"),
        F.col("missing").alias("filled"),
    )


def calendar_aligned_growth(filled: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year revenue growth against true calendar months.

    On the gap-filled P&L the previous row is the previous calendar month and
    the row twelve back is the same month a year earlier; missing months have
    revenue 0 and so give an undefined growth.
    """
    w = Window.partitionBy("entity").orderBy("date")
    return filled.select(
        "entity",
        "date",
        "revenue",
        "filled",
        growth(F.col("revenue"), F.lag("revenue", 1).over(w)).alias("rev_mom_cal"),
        growth(F.col("revenue"), F.lag("revenue", 12).over(w)).alias("rev_yoy_cal"),
    )
