"""The refresh jobs write every report table and return the latest KPI records."""

import os

from frames import assert_same_rows, data_dir, duck_rows
from ledgerloom.plans import bundle, ledger_jobs, ledger_sql
from ledgerloom.sources.tables import read_table


def test_ledger_refresh_writes_tables_and_matches_snapshot(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "reports")
    result = bundle.refresh_ledger_reports(
        spark, ledger_jobs.ledger(spark, folder), read_table(spark, folder, "budget_lines"),
        ledger_jobs.roles(spark, folder), out,
    )
    cols, rows = duck_rows(folder, ledger_sql.KPI_SNAPSHOT_SQL)
    assert_same_rows(result, cols, rows, "ledger refresh")
    for table in ("actuals", "budget", "balances", "pnl", "unit_pnl", "kpis"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0
    # A second refresh overwrites rather than appends.
    again = bundle.refresh_ledger_reports(
        spark, ledger_jobs.ledger(spark, folder), read_table(spark, folder, "budget_lines"),
        ledger_jobs.roles(spark, folder), out,
    )
    assert_same_rows(again, cols, rows, "ledger refresh rerun")
    cols, rows = duck_rows(folder, ledger_sql.KPI_HISTORY_SQL)
    assert_same_rows(spark.read.parquet(os.path.join(out, "kpis")).select(*cols), cols, rows, "kpis table")


def test_workbook_refresh_writes_tables_and_quarantine(spark, scratch_dir):
    from ledgerloom.plans import workbook_sql
    from ledgerloom.sources.workbooks import latest_workbook_per_entity

    folder = data_dir("sf0.1")
    out = os.path.join(scratch_dir, "workbook-reports")
    cells = read_table(spark, folder, "sheet_cells")
    books = read_table(spark, folder, "workbook_files")
    result = bundle.refresh_workbook_reports(spark, cells, books, ledger_jobs.roles(spark, folder), out)
    cols, rows = duck_rows(folder, workbook_sql.REPORT_BUNDLE_SQL)
    assert_same_rows(result, cols, rows, "workbook refresh")
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    current = {r.workbook_id for r in latest_workbook_per_entity(books).collect()}
    assert {r.workbook_id for r in quarantine.collect()} <= current
    quarantined_entities = {r.entity for r in quarantine.collect()}
    assert quarantined_entities.isdisjoint({r.entity for r in result.collect()})
    for table in ("actuals", "budget", "pnl", "unit_pnl", "kpis"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0
