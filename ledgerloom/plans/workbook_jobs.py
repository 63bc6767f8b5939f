"""Report jobs over uploaded P&L workbooks (decoded cells and the upload manifest).

Each job takes a Spark session and a folder of input tables and returns a
DataFrame. The refresh jobs also write their tables under the session's
shared folder (see :mod:`ledgerloom.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import bundle
from ledgerloom.plans import ledger_jobs
from ledgerloom.plans import workbooks as wb_reports
from ledgerloom.sources import workbooks as wb
from ledgerloom.sources.store import job_dir, materialize
from ledgerloom.sources.tables import read_table


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def latest_workbook_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's current workbook."""
    return wb.latest_workbook_per_entity(manifest(spark, data_dir))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that make a workbook unloadable (the quarantine list)."""
    return wb.workbook_validation(cells(spark, data_dir), manifest(spark, data_dir))


def workbook_actuals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy actuals of every loadable workbook."""
    c, m = cells(spark, data_dir), manifest(spark, data_dir)
    return wb.workbook_actuals_load(c, m, materialize(wb.workbook_validation(c, m)))


def workbook_budget_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget rows of every workbook with a valid budget sheet."""
    c, m = cells(spark, data_dir), manifest(spark, data_dir)
    return wb.workbook_budget_load(c, m, materialize(wb.workbook_validation(c, m)))


def raw_sheet_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit view of every P&L sheet below its header."""
    return wb.raw_sheet_view(cells(spark, data_dir))


def month_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month header label and the month it names."""
    return wb.month_label_parse(cells(spark, data_dir))


def coerced_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount cells silently counted as zero."""
    c, m = cells(spark, data_dir), manifest(spark, data_dir)
    return wb.coerced_amount_audit(c, m, materialize(wb.workbook_validation(c, m)))


def workbook_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI history of every valid workbook version."""
    return wb_reports.workbook_kpi_history(cells(spark, data_dir), manifest(spark, data_dir),
                                   ledger_jobs.roles(spark, data_dir))


def workbook_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's current workbook against its ledger, per month."""
    return wb_reports.workbook_ledger_reconciliation(
        cells(spark, data_dir), manifest(spark, data_dir), ledger_jobs.monthly_pnl(spark, data_dir),
        ledger_jobs.roles(spark, data_dir),
    )


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all report tables from each entity's current workbook; KPI record at the latest month."""
    return bundle.refresh_workbook_reports(
        spark, cells(spark, data_dir), manifest(spark, data_dir), ledger_jobs.roles(spark, data_dir),
        job_dir(spark, "report_bundle"),
    )


def ledger_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all report tables from the ledger and budgets; KPI record at each entity's latest month."""
    return bundle.refresh_ledger_reports(
        spark, ledger_jobs.ledger(spark, data_dir), read_table(spark, data_dir, "budget_lines"),
        ledger_jobs.roles(spark, data_dir), job_dir(spark, "ledger_report_bundle"),
    )


def workbook_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months restated between consecutive valid workbook versions of each entity."""
    return wb_reports.workbook_version_diff(cells(spark, data_dir), manifest(spark, data_dir),
                                            ledger_jobs.roles(spark, data_dir))


def workbook_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report page of every entity for the latest month of its current workbook."""
    return bundle.refresh_workbook_pages(
        spark, cells(spark, data_dir), manifest(spark, data_dir), ledger_jobs.roles(spark, data_dir),
        read_table(spark, data_dir, "entities"), job_dir(spark, "workbook_report_pages"),
    )


def workbook_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each entity's whole history from all its workbooks, and report on it."""
    path = job_dir(spark, "workbook_history")
    actuals = workbook_actuals_load(spark, data_dir)
    wb_reports.merge_workbook_history(actuals, manifest(spark, data_dir)).write.parquet(path)
    return wb_reports.merged_history_kpis(spark.read.parquet(path), ledger_jobs.roles(spark, data_dir))
