"""Report refresh: compute every report table once and write it.

One entry point refreshes all outputs for all entities. The source is read
once per run: its reduced form is written first and every other table is
derived from what was written, which also cuts the lineage so a lost
executor only recomputes from the last written table. Tables are overwritten
on each refresh, so a rerun after a failure gives the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.operators import actuals as act
from ledgerloom.operators import kpis
from ledgerloom.operators import pages as pg
from ledgerloom.operators import pnl as pl
from ledgerloom.sources import workbooks as wb
from ledgerloom.sources.ledger import actuals_from_ledger, budget_current
from ledgerloom.sources.store import materialize


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def refresh_ledger_reports(spark: SparkSession, delivered: DataFrame, budget_lines: DataFrame,
                           roles: AccountRoles, out_dir: str) -> DataFrame:
    """Write actuals, budget, balances, pnl, unit_pnl and kpis under ``out_dir``.

    Each refresh replaces these tables (and only these) under ``out_dir``.

    Returns each entity's KPI record at its latest month, read back from the
    written ``kpis`` table.
    """
    out = out_dir.rstrip("/")
    _write(actuals_from_ledger(delivered), f"{out}/actuals")
    actuals = spark.read.parquet(f"{out}/actuals")
    _write(act.monthly_account_balances(actuals), f"{out}/balances")
    _write(budget_current(budget_lines), f"{out}/budget")
    balances = spark.read.parquet(f"{out}/balances")
    budget = spark.read.parquet(f"{out}/budget")
    _write(pl.pnl_by_month(balances, roles), f"{out}/pnl")
    _write(pl.unit_pnl_history(balances, roles), f"{out}/unit_pnl")
    pnl = spark.read.parquet(f"{out}/pnl")
    _write(kpis.kpi_history(pnl, kpis.annual_revenue_budget(budget, roles)), f"{out}/kpis")
    return kpis.kpi_snapshot(spark.read.parquet(f"{out}/kpis"))


def refresh_workbook_reports(spark: SparkSession, cells: DataFrame, workbooks: DataFrame,
                             roles: AccountRoles, out_dir: str) -> DataFrame:
    """Write the report tables of each entity's current workbook under ``out_dir``.

    Each refresh replaces these tables (and only these) under ``out_dir``.

    Entities whose current workbook fails validation are written to the
    ``quarantine`` table and get no report rows. Returns each entity's KPI
    record at its latest month, read back from the written ``kpis`` table.
    """
    out = out_dir.rstrip("/")
    cur_cells, cur_books = wb.current_workbook_cells(cells, workbooks)
    _write(cur_cells, f"{out}/cells")  # the uploads are read once; validation and loading share this table
    cur_cells = spark.read.parquet(f"{out}/cells")
    _write(wb.workbook_validation(cur_cells, cur_books), f"{out}/quarantine")
    issues = spark.read.parquet(f"{out}/quarantine")
    valid = wb.valid_workbooks(cur_books, issues).select("workbook_id")
    _write(wb.workbook_actuals_load(cur_cells, cur_books, issues).join(valid, "workbook_id", "left_semi"),
           f"{out}/actuals")
    _write(wb.workbook_budget_load(cur_cells, cur_books, issues).join(valid, "workbook_id", "left_semi"),
           f"{out}/budget")
    actuals = spark.read.parquet(f"{out}/actuals")
    budget = spark.read.parquet(f"{out}/budget")
    _write(pl.pnl_by_month(actuals, roles), f"{out}/pnl")
    _write(pl.pnl_by_unit(actuals, roles), f"{out}/unit_pnl")
    pnl = spark.read.parquet(f"{out}/pnl")
    _write(kpis.kpi_history(pnl, kpis.annual_revenue_budget(budget, roles)), f"{out}/kpis")
    return kpis.kpi_snapshot(spark.read.parquet(f"{out}/kpis"))


def refresh_workbook_pages(spark: SparkSession, cells: DataFrame, workbooks: DataFrame, roles: AccountRoles,
                           entities: DataFrame, out_dir: str, month: dt.date | None = None) -> DataFrame:
    """Add the report page of each entity's current workbook to ``out_dir``; returns the current pages.

    Pages are those of ``month``, or of each workbook's latest one. Entities whose
    current workbook fails validation have no page and are listed in the
    ``left_out`` table with the number of cells at fault; no older workbook stands
    in. Nothing is deleted: the pages of a refresh replace earlier ones of the same
    months for whoever reads through :func:`current_pages`.
    """
    out = out_dir.rstrip("/")
    cur_cells, cur_books = wb.current_workbook_cells(cells, workbooks)
    cur_cells = materialize(cur_cells)
    issues = materialize(wb.workbook_validation(cur_cells, cur_books))
    valid = wb.valid_workbooks(cur_books, issues).select("workbook_id")
    actuals = wb.workbook_actuals_load(cur_cells, cur_books, issues).join(valid, "workbook_id", "left_semi")
    budget = wb.workbook_budget_load(cur_cells, cur_books, issues).join(valid, "workbook_id", "left_semi")
    pages = pg.report_pages(actuals, kpis.annual_revenue_budget(budget, roles), roles, entities, month)
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    left_out = issues.groupBy("entity", "workbook_id").agg(F.count(F.lit(1)).alias("n_issues"))
    left_out.withColumn("refreshed_at", now).write.mode("append").parquet(f"{out}/left_out")
    pages.withColumn("refreshed_at", now).write.mode("append").parquet(f"{out}/pages")
    return current_pages(spark, out)


def current_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """For every month the pages of its last refresh under ``out_dir``."""
    pages = spark.read.parquet(f"{out_dir}/pages")
    last = pages.groupBy(F.col("month").alias("_month")).agg(F.max("refreshed_at").alias("_last"))
    return pages.join(last, (F.col("month") == F.col("_month")) & (F.col("refreshed_at") == F.col("_last"))).drop(
        "_month", "_last", "refreshed_at")
