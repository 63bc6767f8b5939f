"""Reports over loaded workbooks: per-version KPIs and reconciliation with the ledger.

The loaders themselves (validation, actuals, budget) are in
:mod:`ledgerloom.sources.workbooks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.functions.formatting import growth
from ledgerloom.operators import kpis
from ledgerloom.operators.pnl import pnl_by_month
from ledgerloom.sources.store import materialize
from ledgerloom.sources.workbooks import (
    current_workbook_cells,
    valid_workbooks,
    workbook_actuals_load,
    workbook_budget_load,
    workbook_validation,
)

WORKBOOK_KEYS = ("workbook_id", "entity")


def workbook_kpis(actuals: DataFrame, budget: DataFrame, roles: AccountRoles) -> DataFrame:
    """KPI history per workbook version from its own actuals and budget lines."""
    keys = WORKBOOK_KEYS
    pnl = pnl_by_month(actuals, roles, keys=keys)
    annual = kpis.annual_revenue_budget(budget, roles, keys=keys)
    return kpis.kpi_history(pnl, annual, keys=keys)


def workbook_kpi_history(cells: DataFrame, workbooks: DataFrame, roles: AccountRoles) -> DataFrame:
    """KPI history of every valid workbook version, to compare versions and restatements."""
    issues = materialize(workbook_validation(cells, workbooks))
    valid = valid_workbooks(workbooks, issues).select("workbook_id")
    actuals = workbook_actuals_load(cells, workbooks, issues).join(valid, "workbook_id", "left_semi")
    budget = workbook_budget_load(cells, workbooks, issues).join(valid, "workbook_id", "left_semi")
    return workbook_kpis(actuals, budget, roles)


def current_workbook_pnl(cells: DataFrame, workbooks: DataFrame, roles: AccountRoles) -> DataFrame:
    """Monthly P&L of each entity's current workbook, when it is valid."""
    cur_cells, cur_books = current_workbook_cells(cells, workbooks)
    issues = materialize(workbook_validation(cur_cells, cur_books))
    valid = valid_workbooks(cur_books, issues).select("workbook_id")
    actuals = workbook_actuals_load(cur_cells, cur_books, issues).join(valid, "workbook_id", "left_semi")
    return pnl_by_month(actuals, roles)


def workbook_ledger_reconciliation(cells: DataFrame, workbooks: DataFrame, ledger_pnl: DataFrame,
                                   roles: AccountRoles) -> DataFrame:
    """Current workbook against the ledger, month by month, on revenue and EBITDA."""
    wb = current_workbook_pnl(cells, workbooks, roles).select(
        "entity", "date", F.col("revenue").alias("wb_revenue"), F.col("ebitda").alias("wb_ebitda")
    )
    ledger = ledger_pnl.select(
        "entity", "date", F.col("revenue").alias("ledger_revenue"), F.col("ebitda").alias("ledger_ebitda")
    )
    zero = F.lit(0).cast("decimal(38,4)")
    return wb.join(ledger, ["entity", "date"], "left").select(
        "entity",
        "date",
        "wb_revenue",
        "ledger_revenue",
        (F.col("wb_revenue") - F.coalesce(F.col("ledger_revenue"), zero)).cast("decimal(38,4)").alias("revenue_diff"),
        "wb_ebitda",
        "ledger_ebitda",
        (F.col("wb_ebitda") - F.coalesce(F.col("ledger_ebitda"), zero)).cast("decimal(38,4)").alias("ebitda_diff"),
    )


def workbook_version_diff(cells: DataFrame, workbooks: DataFrame, roles: AccountRoles) -> DataFrame:
    """Months restated between consecutive valid workbook versions of an entity.

    Versions are ordered by upload time (then id); each valid version is
    compared with the entity's previous valid version on the months both
    cover, and a row is kept where revenue or EBITDA differ. Months a
    version adds or drops are coverage, not restatements, and are left out.
    """
    issues = materialize(workbook_validation(cells, workbooks))
    valid = valid_workbooks(workbooks, issues)
    actuals = workbook_actuals_load(cells, workbooks, issues).join(valid.select("workbook_id"), "workbook_id",
                                                                   "left_semi")
    pnl = pnl_by_month(actuals, roles, keys=WORKBOOK_KEYS).select(
        "workbook_id", "entity", "date", "revenue", "ebitda"
    )
    order = Window.partitionBy("entity").orderBy("uploaded_at", "workbook_id")
    pairs = valid.select(
        "entity", "workbook_id", F.lag("workbook_id").over(order).alias("prev_workbook_id")
    ).where(F.col("prev_workbook_id").isNotNull())
    after = pnl.join(pairs, ["workbook_id", "entity"])
    before = pnl.select(
        F.col("workbook_id").alias("prev_workbook_id"),
        "date",
        F.col("revenue").alias("revenue_before"),
        F.col("ebitda").alias("ebitda_before"),
    )
    joined = after.join(before, ["prev_workbook_id", "date"])
    changed = (F.col("revenue") != F.col("revenue_before")) | (F.col("ebitda") != F.col("ebitda_before"))
    return joined.where(changed).select(
        "entity",
        "workbook_id",
        "prev_workbook_id",
        "date",
        "revenue_before",
        F.col("revenue").alias("revenue_after"),
        "ebitda_before",
        F.col("ebitda").alias("ebitda_after"),
        (F.col("revenue") - F.col("revenue_before")).cast("decimal(38,4)").alias("revenue_change"),
        (F.col("ebitda") - F.col("ebitda_before")).cast("decimal(38,4)").alias("ebitda_change"),
    )


def merge_workbook_history(actuals: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One history per entity from all workbook versions: each month whole from the newest upload that has it.

    Returns balances by month, unit and account with the workbook they come from and
    the number of workbooks that have the month. Nothing of older uploads mixes in.
    """
    per_month = actuals.groupBy("workbook_id", "entity", "date", "business_unit", "account").agg(
        F.sum("value").cast("decimal(38,4)").alias("value"))
    dated = per_month.join(workbooks.select("workbook_id", "uploaded_at"), "workbook_id")
    months = Window.partitionBy("entity", "date")
    newest = months.orderBy(F.desc("uploaded_at"), F.desc("workbook_id"))
    return dated.select(
        "entity", "date", "workbook_id", "business_unit", "account", "value",
        F.first("workbook_id").over(newest).alias("_newest"),
        F.size(F.collect_set("workbook_id").over(months)).cast("long").alias("n_workbooks"),
    ).where(F.col("workbook_id") == F.col("_newest")).drop("_newest")


def merged_history_kpis(merged: DataFrame, roles: AccountRoles) -> DataFrame:
    """The P&L of a merged history with growth against calendar months and the year to date."""
    keys = ("entity", "workbook_id", "n_workbooks")
    pnl = pnl_by_month(merged, roles, keys=keys)
    months = Window.partitionBy("entity").orderBy(F.year("date") * 12 + F.month("date"))
    ytd = Window.partitionBy("entity", F.year("date")).orderBy("date")
    revenue_before = lambda n: F.sum("revenue").over(months.rangeBetween(-n, -n))
    return pnl.select(
        "entity", F.col("date").alias("month"), "workbook_id", "n_workbooks", "revenue", "ebitda", "gross_margin",
        "ebitda_margin", growth(F.col("revenue"), revenue_before(1)).alias("rev_mom"),
        growth(F.col("revenue"), revenue_before(12)).alias("rev_yoy"),
        F.sum("revenue").over(ytd).cast("decimal(38,4)").alias("ytd_revenue"),
        F.sum("ebitda").over(ytd).cast("decimal(38,4)").alias("ytd_ebitda"),
    )
