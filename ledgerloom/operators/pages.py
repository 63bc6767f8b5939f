"""The complete monthly report page of every entity: cards, unit table and waterfall in one row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.functions.formatting import money, percent, ratio
from ledgerloom.operators import kpis
from ledgerloom.operators.display import card_columns
from ledgerloom.operators.pnl import SUM_TYPE, pnl_from_sums, role_sums, waterfall_steps


def _listed_units() -> Column:
    """The units gathered in ``_units`` by falling revenue, ties by name, with amounts, margin and share as printed."""
    total = F.aggregate("_units", F.lit(0).cast(SUM_TYPE), lambda total, unit: (total + unit["revenue"]).cast(SUM_TYPE))
    return F.transform(F.array_sort("_units"), lambda unit: F.struct(
        unit["business_unit"].alias("business_unit"),
        money(unit["revenue"]).alias("revenue"),
        money(unit["ebitda"]).alias("ebitda"),
        percent(ratio(unit["ebitda"], unit["revenue"])).alias("ebitda_margin"),
        percent(ratio(unit["revenue"], total)).alias("share"),
    ))


def report_pages(actuals: DataFrame, annual_budget: DataFrame, roles: AccountRoles, entities: DataFrame,
                 month: dt.date | None = None) -> DataFrame:
    """One page per entity that has actuals in ``month`` (default: each entity's latest month).

    The actuals are reduced once to sums per entity, month and unit, which give
    both the unit table and the company figures. Actuals dated after ``month``
    change nothing. Units are an ordered array; rows without a unit count for
    the company only, and a month of such rows has an empty array.
    """
    until = F.lit(True) if month is None else F.col("date") <= F.lit(month)
    ebitda = (F.col("revenue") - F.col("cogs") - F.col("opex")).cast(SUM_TYPE)
    # Sorted by the first field, then by name.
    unit = F.struct((-F.col("revenue")).alias("order"), "business_unit", "revenue", ebitda.alias("ebitda"))
    shown = F.col("business_unit").isNotNull() & (F.lit(True) if month is None else F.col("date") == F.lit(month))
    monthly = role_sums(actuals.where(until), ["entity", "date", "business_unit"], roles).groupBy("entity", "date").agg(
        *[F.sum(name).cast(SUM_TYPE).alias(name) for name in ("revenue", "cogs", "opex")],
        F.collect_list(F.when(shown, unit)).alias("_units"))
    details = ("cogs", "gross_profit", "opex", "_units")
    history = kpis.kpi_history(pnl_from_sums(monthly, extra=("_units",)), annual_budget, extra=details)
    chosen = kpis.kpi_snapshot(history) if month is None else history.where(F.col("month") == F.lit(month))
    names = entities.select("entity", "company_name")
    return chosen.join(names, "entity", "left").select(
        "entity", "month", *card_columns(), _listed_units().alias("units"),
        F.transform(waterfall_steps(), lambda step: step.dropFields("step")).alias("waterfall"))
