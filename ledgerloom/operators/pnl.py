"""Company and business-unit P&L.

Rows are first reduced to sums per account, which then get their roles; revenue,
COGS and OpEx are conditional sums over those, rather than a pivot.
Amounts stay exact decimals; margins are doubles divided once from the
exact sums and are NULL when revenue is 0.

Every operator accepts actuals or any finer-grained balances table with
``entity, date, business_unit, account, value`` columns, so a report refresh
can reduce the ledger once and derive everything from the reduced table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import COGS, OPEX, REVENUE, AccountRoles
from ledgerloom.functions.formatting import ratio

SUM_TYPE = "decimal(38,4)"

def _zero() -> Column:
    return F.lit(0).cast("decimal(18,4)")

# Pivot columns of the standard chart of accounts: (output column, account).
PIVOT_ACCOUNTS = (
    ("revenue", "Revenue"),
    ("cogs", "COGS"),
    ("sales_marketing", "Sales & Marketing"),
    ("g_and_a", "G&A"),
    ("r_and_d", "R&D"),
)


def _role_sum(role: str) -> Column:
    return F.sum(F.when(F.col("role") == role, F.col("value")).otherwise(_zero())).cast(SUM_TYPE)


def role_sums(rows: DataFrame, keys: list[str], roles: AccountRoles) -> DataFrame:
    """Revenue, COGS and OpEx sums per ``keys``."""
    per_account = rows.groupBy(*keys, "account").agg(F.sum("value").cast(SUM_TYPE).alias("value"))
    return roles.tag(per_account).groupBy(*keys).agg(
        _role_sum(REVENUE).alias("revenue"),
        _role_sum(COGS).alias("cogs"),
        _role_sum(OPEX).alias("opex"),
    )


def pnl_by_month(actuals: DataFrame, roles: AccountRoles, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Company P&L per entity (or other ``keys``) and month.

    One row per entity and month with any actuals row, whatever its account
    or unit (NULL units and accounts with no role still give the month a
    row). Months with no rows are absent, not zero.
    """
    return pnl_from_sums(role_sums(actuals, [*keys, "date"], roles), keys)


def pnl_from_sums(sums: DataFrame, keys: Sequence[str] = ("entity",), extra: Sequence[str] = ()) -> DataFrame:
    """P&L lines and margins from per-month revenue, COGS and OpEx sums; ``extra`` columns are kept."""
    gross = (F.col("revenue") - F.col("cogs")).cast(SUM_TYPE)
    ebitda = (F.col("revenue") - F.col("cogs") - F.col("opex")).cast(SUM_TYPE)
    return sums.select(
        *keys,
        "date",
        F.col("revenue").cast(SUM_TYPE).alias("revenue"),
        F.col("cogs").cast(SUM_TYPE).alias("cogs"),
        gross.alias("gross_profit"),
        F.col("opex").cast(SUM_TYPE).alias("opex"),
        ebitda.alias("ebitda"),
        ratio(gross, F.col("revenue")).alias("gross_margin"),
        ratio(ebitda, F.col("revenue")).alias("ebitda_margin"),
        *extra,
    )


def account_pivot(actuals: DataFrame, keys: list[str], accounts=PIVOT_ACCOUNTS) -> DataFrame:
    """Month x account table: one column per named account, duplicates summed, holes 0."""
    aggs = [
        F.sum(F.when(F.col("account") == F.lit(account), F.col("value")).otherwise(_zero())).cast(SUM_TYPE).alias(name)
        for name, account in accounts
    ]
    return actuals.groupBy(*keys).agg(*aggs)


def account_pivot_by_month(actuals: DataFrame) -> DataFrame:
    """One row per entity and month; other accounts are not shown but still give a row."""
    return account_pivot(actuals, ["entity", "date"])


def account_pivot_by_unit(actuals: DataFrame) -> DataFrame:
    """As :func:`account_pivot_by_month` per business unit; rows with a NULL unit are left out."""
    return account_pivot(actuals.where(F.col("business_unit").isNotNull()), ["entity", "date", "business_unit"])


def _unit_measures(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    sums = role_sums(actuals.where(F.col("business_unit").isNotNull()), ["entity", "date", "business_unit"], roles)
    ebitda = (F.col("revenue") - F.col("cogs") - F.col("opex")).cast(SUM_TYPE)
    return sums.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        ebitda.alias("ebitda"),
        ratio(ebitda, F.col("revenue")).alias("ebitda_margin"),
    )


def _revenue_rank(keys: list[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy(F.col("revenue").desc(), F.col("business_unit").asc())
    return F.row_number().over(w)


def unit_pnl_history(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    """Business-unit P&L for every month, ranked by revenue within each entity and month.

    NULL units drop out, so units need not add up to the company. Ties in
    revenue are ranked by unit name in binary order.
    """
    return _unit_measures(actuals, roles).withColumn("rank", _revenue_rank(["entity", "date"]))


def pnl_by_unit(actuals: DataFrame, roles: AccountRoles, month=None) -> DataFrame:
    """Business-unit P&L for one reporting month per entity, ranked by revenue.

    The reporting month is ``month`` when given, else each entity's latest
    month with any actuals row (of any unit, NULL included).
    """
    if month is not None:
        units = _unit_measures(actuals.where(F.col("date") == F.lit(month).cast("date")), roles)
        return units.withColumn("rank", _revenue_rank(["entity"]))
    # Reduce to (entity, month, unit) first; the latest month is found on the
    # reduced rows (NULL unit included) instead of on the raw ledger.
    per_unit = role_sums(actuals, ["entity", "date", "business_unit"], roles)
    latest = per_unit.withColumn("_latest", F.max("date").over(Window.partitionBy("entity")))
    at_latest = latest.where((F.col("date") == F.col("_latest")) & F.col("business_unit").isNotNull())
    ebitda = (F.col("revenue") - F.col("cogs") - F.col("opex")).cast(SUM_TYPE)
    units = at_latest.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        ebitda.alias("ebitda"),
        ratio(ebitda, F.col("revenue")).alias("ebitda_margin"),
    )
    return units.withColumn("rank", _revenue_rank(["entity"]))


def unit_ranking(unit_pnl: DataFrame) -> DataFrame:
    """Descending rank for tables and ascending rank for bar charts."""
    n_units = F.count(F.lit(1)).over(Window.partitionBy("entity", "date"))
    return unit_pnl.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        F.col("rank").alias("rank_desc"),
        (n_units + 1 - F.col("rank")).cast("int").alias("rank_asc"),
    )


def unit_revenue_share(unit_pnl: DataFrame) -> DataFrame:
    """Each unit's share of its entity's unit revenue in the month, with its margin."""
    total = F.sum("revenue").over(Window.partitionBy("entity", "date"))
    return unit_pnl.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        ratio(F.col("revenue"), total).alias("share"),
        "ebitda_margin",
    )


def waterfall_steps() -> Column:
    """The five steps of a P&L row as an array: Revenue, COGS, Gross Profit, OpEx, EBITDA."""
    zero = F.lit(0).cast(SUM_TYPE)
    rev, gp, ebitda = F.col("revenue"), F.col("gross_profit"), F.col("ebitda")

    def step(n, label, measure, amount, start, end):
        return F.struct(
            F.lit(n).alias("step"),
            F.lit(label).alias("label"),
            F.lit(measure).alias("measure"),
            amount.cast(SUM_TYPE).alias("amount"),
            start.cast(SUM_TYPE).alias("start_value"),
            end.cast(SUM_TYPE).alias("end_value"),
        )

    return F.array(
        step(1, "Revenue", "absolute", rev, zero, rev),
        step(2, "COGS", "relative", -F.col("cogs"), rev, gp),
        step(3, "Gross Profit", "total", gp, zero, gp),
        step(4, "OpEx", "relative", -F.col("opex"), gp, ebitda),
        step(5, "EBITDA", "total", ebitda, zero, ebitda),
    )


def waterfall(pnl: DataFrame, keys: Sequence[str] = ("entity", "date")) -> DataFrame:
    """Five waterfall steps per P&L row, a row each.

    Start and end of each bar are computed from the row itself, so no window
    or shuffle is needed. Step 5 ends at EBITDA. ``keys`` are the columns
    that identify a P&L row (add ``business_unit`` for unit waterfalls).
    """
    return pnl.select(*keys, F.inline(waterfall_steps()))


def pnl_waterfall(pnl: DataFrame, month=None) -> DataFrame:
    """Waterfall of each entity's reporting month (default: its latest month)."""
    if month is not None:
        chosen = pnl.where(F.col("date") == F.lit(month).cast("date"))
    else:
        latest = F.max("date").over(Window.partitionBy("entity"))
        chosen = pnl.withColumn("_latest", latest).where(F.col("date") == F.col("_latest")).drop("_latest")
    return waterfall(chosen)


def unit_pnl_lines(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    """All five P&L lines per entity, month and non-NULL business unit."""
    sums = role_sums(actuals.where(F.col("business_unit").isNotNull()), ["entity", "date", "business_unit"], roles)
    return sums.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        "cogs",
        (F.col("revenue") - F.col("cogs")).cast(SUM_TYPE).alias("gross_profit"),
        "opex",
        (F.col("revenue") - F.col("cogs") - F.col("opex")).cast(SUM_TYPE).alias("ebitda"),
    )


def unit_waterfall_history(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    """The five-step waterfall per business unit and month, for unit drill-downs."""
    return waterfall(unit_pnl_lines(actuals, roles), keys=("entity", "date", "business_unit"))


def trend_series(pnl: DataFrame, as_of=None) -> DataFrame:
    """Revenue, EBITDA and EBITDA margin per month up to ``as_of`` (default: all)."""
    rows = pnl if as_of is None else pnl.where(F.col("date") <= F.lit(as_of).cast("date"))
    return rows.select("entity", "date", "revenue", "ebitda", "ebitda_margin")
