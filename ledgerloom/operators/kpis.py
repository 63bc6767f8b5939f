"""KPIs: growth, year-to-date totals, budget proration and the KPI record.

All windows run on the monthly P&L (one row per entity and month), never on
the ledger, and are partitioned by entity, so the largest window partition is
one entity's months.

Semantics kept on purpose, as a management report reads them:

* growth counts reported rows, not calendar months: after a gap it compares
  with whichever row is ``n`` back (use :mod:`ledgerloom.operators.periods`
  for calendar-aligned growth);
* proration uses the number of months reported so far in the calendar year,
  not the month number;
* one annual budget serves every year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import REVENUE, AccountRoles
from ledgerloom.functions.formatting import growth, ratio, sign_class

SUM_TYPE = "decimal(38,4)"

MEASURES = ("revenue", "cogs", "gross_profit", "opex", "ebitda")

KPI_COLUMNS = [
    "entity",
    "month",
    "revenue",
    "ebitda",
    "gross_margin",
    "ebitda_margin",
    "rev_mom",
    "rev_yoy",
    "ytd_revenue",
    "ytd_ebitda",
    "rev_vs_budget",
]


def _by_month(*keys: str):
    return Window.partitionBy(*keys).orderBy("date")


def _ytd(*keys: str):
    return (
        Window.partitionBy(*keys, F.year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def period_growth(pnl: DataFrame, measure: str = "revenue", n: int = 1) -> DataFrame:
    """Growth of ``measure`` against its value ``n`` reported rows earlier."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    if n < 1:
        raise ValueError("n must be at least 1")
    base = F.lag(measure, n).over(_by_month("entity"))
    return (
        pnl.select("entity", "date", F.col(measure).alias("value"), base.alias("base"))
        .withColumn("growth", growth(F.col("value"), F.col("base")))
    )


def revenue_mom(pnl: DataFrame) -> DataFrame:
    """Month-over-month revenue growth (previous reported row)."""
    g = period_growth(pnl, "revenue", 1)
    return g.select("entity", "date", F.col("value").alias("revenue"), F.col("base").alias("prev_revenue"),
                    F.col("growth").alias("rev_mom"))


def revenue_yoy(pnl: DataFrame) -> DataFrame:
    """Year-over-year revenue growth against the row twelve reported rows earlier."""
    g = period_growth(pnl, "revenue", 12)
    return g.select("entity", "date", F.col("value").alias("revenue"), F.col("base").alias("base_revenue"),
                    F.col("growth").alias("rev_yoy"))


def ytd_totals(pnl: DataFrame) -> DataFrame:
    """Year-to-date revenue and EBITDA, resetting each January, with the count of months reported."""
    w = _ytd("entity")
    return pnl.select(
        "entity",
        "date",
        F.sum("revenue").over(w).cast(SUM_TYPE).alias("ytd_revenue"),
        F.sum("ebitda").over(w).cast(SUM_TYPE).alias("ytd_ebitda"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_ytd"),
    )


def annual_revenue_budget(current_budget: DataFrame, roles: AccountRoles,
                          keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Full-year revenue budget per entity over all its units; 0 when it has no revenue lines.

    One row per entity with any current budget line. Blank budgets are skipped.
    """
    return roles.tag(current_budget).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("role") == REVENUE, F.col("budget"))), F.lit(0)).cast(SUM_TYPE).alias("revenue_budget")
    )


def _with_budget(pnl: DataFrame, annual: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    # Both sides are reduced per entity; adaptive execution broadcasts the
    # budget side when its measured size allows, else it is a shuffle join.
    return pnl.join(annual, list(keys), "left").withColumn(
        "annual_budget", F.coalesce(F.col("revenue_budget"), F.lit(0).cast(SUM_TYPE))
    )


def _prorated(annual_budget, n_ytd):
    return annual_budget.cast("double") * n_ytd / F.lit(12.0)


def budget_proration(pnl: DataFrame, annual: DataFrame) -> DataFrame:
    """Annual revenue budget x months reported so far this year / 12."""
    ytd = pnl.select("entity", "date", F.count(F.lit(1)).over(_ytd("entity")).cast("int").alias("n_ytd"))
    joined = _with_budget(ytd, annual)
    return joined.select(
        "entity",
        "date",
        "n_ytd",
        "annual_budget",
        _prorated(F.col("annual_budget"), F.col("n_ytd")).alias("prorated_budget"),
    )


def kpi_history(pnl: DataFrame, annual: DataFrame, keys: Sequence[str] = ("entity",),
                extra: Sequence[str] = ()) -> DataFrame:
    """The ten-figure KPI record for every entity and month, each as of that month.

    Every figure at month ``m`` uses only rows up to ``m``: growth looks back,
    year-to-date sums run up to the current row, so the whole history is
    computed in one pass instead of once per selected month. ``extra`` columns
    of ``pnl`` are kept.
    """
    by_month = _by_month(*keys)
    ytd = _ytd(*keys)
    staged = pnl.select(
        *keys,
        "date",
        "revenue",
        "ebitda",
        "gross_margin",
        "ebitda_margin",
        F.lag("revenue", 1).over(by_month).alias("_prev1"),
        F.lag("revenue", 12).over(by_month).alias("_prev12"),
        F.sum("revenue").over(ytd).cast(SUM_TYPE).alias("ytd_revenue"),
        F.sum("ebitda").over(ytd).cast(SUM_TYPE).alias("ytd_ebitda"),
        F.count(F.lit(1)).over(ytd).alias("_n_ytd"),
        *extra,
    )
    joined = _with_budget(staged, annual, keys)
    prorated = _prorated(F.col("annual_budget"), F.col("_n_ytd"))
    return joined.select(
        *keys,
        F.col("date").alias("month"),
        "revenue",
        "ebitda",
        "gross_margin",
        "ebitda_margin",
        growth(F.col("revenue"), F.col("_prev1")).alias("rev_mom"),
        growth(F.col("revenue"), F.col("_prev12")).alias("rev_yoy"),
        "ytd_revenue",
        "ytd_ebitda",
        (ratio(F.col("ytd_revenue"), prorated) - F.lit(1.0)).alias("rev_vs_budget"),
        *extra,
    )


def _at_latest(kpis: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    latest = F.max("month").over(Window.partitionBy(*keys))
    return kpis.withColumn("_latest", latest).where(F.col("month") == F.col("_latest")).drop("_latest")


def kpi_snapshot(kpis: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """The KPI record of each entity's latest reporting month."""
    return _at_latest(kpis, keys)


def kpi_as_of(pnl: DataFrame, annual: DataFrame, as_of) -> DataFrame:
    """KPI record per entity at its greatest month <= ``as_of``, using no later actuals.

    The date filter is applied before the windows (the windows only look
    back, so this is exact) and lets the scan of later months be skipped.
    """
    history = pnl.where(F.col("date") <= F.lit(as_of).cast("date"))
    return _at_latest(kpi_history(history, annual))


def revenue_vs_budget_ytd(pnl: DataFrame, annual: DataFrame) -> DataFrame:
    """Year-to-date revenue beside the prorated budget, with the variance and its sign class."""
    ytd = _ytd("entity")
    staged = pnl.select(
        "entity",
        "date",
        F.sum("revenue").over(ytd).cast(SUM_TYPE).alias("ytd_revenue"),
        F.count(F.lit(1)).over(ytd).alias("_n_ytd"),
    )
    joined = _with_budget(staged, annual)
    prorated = _prorated(F.col("annual_budget"), F.col("_n_ytd"))
    variance = ratio(F.col("ytd_revenue"), F.col("prorated_budget")) - F.lit(1.0)
    return (
        joined.select("entity", "date", "ytd_revenue", prorated.alias("prorated_budget"))
        .withColumn("variance", variance)
        .withColumn("status", sign_class(F.col("variance")))
    )


def unit_kpi_history(unit_pnl: DataFrame) -> DataFrame:
    """Growth and year-to-date revenue per business unit over its own reported months."""
    by_month = _by_month("entity", "business_unit")
    ytd = _ytd("entity", "business_unit")
    return unit_pnl.select(
        "entity",
        "date",
        "business_unit",
        "revenue",
        "ebitda",
        "ebitda_margin",
        growth(F.col("revenue"), F.lag("revenue", 1).over(by_month)).alias("rev_mom"),
        growth(F.col("revenue"), F.lag("revenue", 12).over(by_month)).alias("rev_yoy"),
        F.sum("revenue").over(ytd).cast(SUM_TYPE).alias("ytd_revenue"),
    )


def unit_budget_variance(unit_pnl: DataFrame, pnl: DataFrame, current_budget: DataFrame,
                         roles: AccountRoles) -> DataFrame:
    """Year-to-date unit revenue against the unit's own prorated revenue budget.

    Proration uses the company's months reported this year, as for the
    company budget, so unit and company variances are on the same basis.
    """
    unit_budget = (
        roles.tag(current_budget).where((F.col("role") == REVENUE) & F.col("business_unit").isNotNull())
        .groupBy("entity", "business_unit")
        .agg(F.sum("budget").alias("unit_budget"))
    )
    n_ytd = pnl.select("entity", "date", F.count(F.lit(1)).over(_ytd("entity")).alias("n_ytd"))
    ytd = _ytd("entity", "business_unit")
    staged = unit_pnl.select(
        "entity", "date", "business_unit", F.sum("revenue").over(ytd).cast(SUM_TYPE).alias("ytd_revenue")
    )
    joined = (
        staged.join(n_ytd, ["entity", "date"], "left")
        .join(unit_budget, ["entity", "business_unit"], "left")
        .withColumn("unit_budget", F.coalesce(F.col("unit_budget"), F.lit(0)).cast(SUM_TYPE))
    )
    prorated = _prorated(F.col("unit_budget"), F.col("n_ytd"))
    return joined.select(
        "entity",
        "date",
        "business_unit",
        "ytd_revenue",
        "unit_budget",
        prorated.alias("prorated_budget"),
        (ratio(F.col("ytd_revenue"), prorated) - F.lit(1.0)).alias("variance"),
    )


def entity_revenue_topk(kpis_at_month: DataFrame, entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the largest revenue in one month, with margin and growth.

    The top ``k`` is taken with a distributed ordered limit (each partition
    keeps its own top ``k``), so only ``k`` rows per partition are merged; the
    rank window then runs over at most ``k`` rows.
    """
    top = kpis_at_month.orderBy(F.col("revenue").desc(), F.col("entity").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("entity").asc()))
    )
    names = entities.select("entity", "company_name")
    return ranked.join(names, "entity", "left").select(
        "rank", "entity", "company_name", "revenue", "ebitda_margin", "rev_yoy"
    )


def full_year_outlook(pnl: DataFrame, annual: DataFrame) -> DataFrame:
    """Where revenue and EBITDA of the whole year will land, as seen from every month, against the revenue budget.

    The rest of the year is taken to grow on last year as the months so far did, so
    a seasonal business is not judged by its weak or strong half. That needs all
    twelve months of last year; without them the outlook is NULL. Later months
    change nothing, and a December after eleven other months is its own outlook.
    """
    month_number = F.year("date") * 12 + F.month("date")
    year_ago = Window.partitionBy("entity").orderBy(month_number).rangeBetween(-12, -12)
    last_year = Window.partitionBy("entity").orderBy(F.year("date")).rangeBetween(-1, -1)
    ytd = _ytd("entity")
    dated = pnl.select(
        "entity", "date", "revenue", "ebitda",
        F.sum("revenue").over(year_ago).alias("_counterpart"),
        F.when(F.count(F.lit(1)).over(last_year) == 12, F.sum("revenue").over(last_year)).alias("_last_year"),
    )
    staged = dated.select(
        "entity", "date", "_last_year",
        F.sum("revenue").over(ytd).cast(SUM_TYPE).alias("ytd_revenue"),
        F.sum("ebitda").over(ytd).cast(SUM_TYPE).alias("ytd_ebitda"),
        F.sum("_counterpart").over(ytd).alias("_so_far"),
    )
    outlook = F.when(F.col("_so_far") > 0, F.col("ytd_revenue").cast("double") * ratio(F.col("_last_year"), F.col("_so_far")))
    return _with_budget(staged, annual).withColumn("outlook_revenue", outlook).select(
        "entity",
        F.col("date").alias("month"),
        "ytd_revenue",
        "ytd_ebitda",
        "outlook_revenue",
        (F.col("outlook_revenue") * ratio(F.col("ytd_ebitda"), F.col("ytd_revenue"))).alias("outlook_ebitda"),
        F.col("annual_budget").cast(SUM_TYPE).alias("revenue_budget"),
        growth(F.col("outlook_revenue"), F.col("annual_budget")).alias("outlook_vs_budget"),
    )
