"""Workbook validation on a made-up sheet with every kind of unloadable cell."""

from ledgerloom.sources.workbooks import (
    workbook_actuals_load,
    workbook_budget_load,
    workbook_validation,
)

CELL_DDL = "workbook_id long, sheet string, row_idx int, col_idx int, cell_type string, text string, formula string"


def test_every_reason_and_quarantine(spark):
    rows = [
        # Workbook 1: a Total column, a repeated month, a numeric-looking bad
        # label, and values in column 9 which has no header.
        (1, "P&L", 4, 1, "s", "Business Unit", None), (1, "P&L", 4, 2, "s", "Account", None),
        (1, "P&L", 4, 3, "s", "Jan/24", None), (1, "P&L", 4, 4, "s", "jan/24", None),
        (1, "P&L", 4, 5, "s", "Total", None), (1, "P&L", 4, 6, "n", "45292", None),
        (1, "P&L", 4, 7, "s", "Feb/24", None),
        (1, "P&L", 6, 2, "s", "Revenue", None), (1, "P&L", 6, 9, "n", "5", None),
        (1, "P&L", 8, 9, "n", "6", None),
        # Workbook 2: a clean P&L, but a text budget.
        (2, "P&L", 4, 1, "s", "Business Unit", None), (2, "P&L", 4, 2, "s", "Account", None),
        (2, "P&L", 4, 3, "s", "Dec/99", None), (2, "P&L", 4, 4, "s", "Jan/00", None),
        (2, "P&L", 5, 1, "s", "North", None), (2, "P&L", 5, 2, "s", "Revenue", None),
        (2, "P&L", 5, 3, "n", "10", None), (2, "P&L", 5, 4, "s", "(5)", None),
        (2, "Budget FY", 3, 1, "s", "Business Unit", None), (2, "Budget FY", 3, 2, "s", "Account", None),
        (2, "Budget FY", 3, 3, "s", "Full-Year Budget", None), (2, "Budget FY", 3, 4, "s", "Notes", None),
        (2, "Budget FY", 4, 1, "s", "North", None), (2, "Budget FY", 4, 2, "s", "Revenue", None),
        (2, "Budget FY", 4, 3, "s", "tbd", None), (2, "Budget FY", 4, 4, "s", "ask CFO", None),
    ]
    cells = spark.createDataFrame(rows, CELL_DDL)
    books = spark.createDataFrame([(1, "A"), (2, "B")], "workbook_id long, entity string")
    issues = sorted((r.workbook_id, r.sheet, r.row_idx, r.col_idx, r.reason, r.text)
                    for r in workbook_validation(cells, books).collect())
    assert issues == [
        (1, "P&L", 4, 4, "repeated_month", "jan/24"),
        (1, "P&L", 4, 5, "bad_label", "Total"),
        (1, "P&L", 4, 6, "bad_label", "45292"),
        (1, "P&L", 6, 9, "unnamed_column", "5"),
        (2, "Budget FY", 4, 3, "budget_not_numeric", "tbd"),
    ]
    actuals = workbook_actuals_load(cells, books)
    assert {r.workbook_id for r in actuals.collect()} == {2}
    values = sorted((str(r.date), r.value) for r in actuals.collect())
    assert [v for _, v in values] == [10, 0]
    assert [d for d, _ in values] == ["1999-12-01", "2000-01-01"]
    assert workbook_budget_load(cells, books).count() == 0
