"""A small messy workbook worked out by hand, through loading, P&L, KPIs, units and waterfall."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.config import AccountRoles
from ledgerloom.operators import kpis
from ledgerloom.operators.pnl import pnl_by_month, pnl_by_unit, waterfall
from ledgerloom.sources.workbooks import workbook_actuals_load, workbook_budget_load, workbook_validation

MONTHS = ["Dec/23", "Jan/24", "Feb/24", "Apr/24", "Jun/24"]

# Made-up sheet: banner, header, a revenue line above the first unit, two
# unit blocks, a text amount, a blank cell, a unit-only row, a blank row,
# a repeated account row and an account with no role.
LINES = {
    5: (None, "Revenue", ["0", "0", "0", "10", "0"]),
    6: ("North", "Revenue", ["100", "200", "0", "300", "400"]),
    7: (None, "COGS", ["60", "120", "10", "150", "200"]),
    8: (None, "G&A", ["10", "20", "1,200", "30", "40"]),
    10: ("South", None, [None] * 5),
    11: (None, "Revenue", ["100", "50", None, "60", "100"]),
    12: (None, "Revenue", ["0", "0", "0", "30", "0"]),
    13: (None, "R&D", ["5", "5", "5", "9", "10"]),
    14: (None, "Interest", ["7", "7", "7", "7", "7"]),
}
BUDGET = [("North", "Revenue", "1800"), ("South", "Revenue", "600"), ("North", "COGS", "900")]


def _cells(spark):
    rows = [(1, "P&L", 1, 1, "s", "Demo Co", None), (1, "P&L", 2, 1, "s", "Management P&L", None),
            (1, "P&L", 4, 1, "s", "Business Unit", None), (1, "P&L", 4, 2, "s", "Account", None)]
    rows += [(1, "P&L", 4, 3 + i, "s", m, None) for i, m in enumerate(MONTHS)]
    for r, (unit, account, amounts) in LINES.items():
        if unit is not None:
            rows.append((1, "P&L", r, 1, "s", unit, None))
        if account is not None:
            rows.append((1, "P&L", r, 2, "s", account, None))
        for i, a in enumerate(amounts):
            if a is not None:
                rows.append((1, "P&L", r, 3 + i, "n" if a[0].isdigit() and "," not in a else "s", a, None))
    rows += [(1, "Budget FY", 1, 1, "s", "Annual budget", None), (1, "Budget FY", 3, 1, "s", "Business Unit", None),
             (1, "Budget FY", 3, 2, "s", "Account", None), (1, "Budget FY", 3, 3, "s", "Full-Year Budget", None)]
    for i, (u, a, b) in enumerate(BUDGET):
        rows += [(1, "Budget FY", 4 + i, 1, "s", u, None), (1, "Budget FY", 4 + i, 2, "s", a, None),
                 (1, "Budget FY", 4 + i, 3, "n", b, None)]
    cells = spark.createDataFrame(rows, "workbook_id long, sheet string, row_idx int, col_idx int, "
                                        "cell_type string, text string, formula string")
    books = spark.createDataFrame([(1, "E")], "workbook_id long, entity string")
    return cells, books


@pytest.fixture(scope="module")
def loaded(spark):
    cells, books = _cells(spark)
    issues = workbook_validation(cells, books)
    assert issues.count() == 0
    actuals = workbook_actuals_load(cells, books, issues)
    budget = workbook_budget_load(cells, books, issues)
    return actuals, budget


def D(x):
    return Decimal(str(x))


def test_actuals_rows(loaded):
    actuals, _ = loaded
    assert actuals.count() == 40
    units = {(r.row_idx, r.business_unit) for r in actuals.select("row_idx", "business_unit").distinct().collect()}
    assert units == {(5, None), (6, "North"), (7, "North"), (8, "North"), (11, "South"), (12, "South"),
                     (13, "South"), (14, "South")}


def test_monthly_pnl(loaded):
    actuals, _ = loaded
    got = {r.date: r for r in pnl_by_month(actuals, AccountRoles()).collect()}
    expected = {
        dt.date(2023, 12, 1): (200, 60, 140, 15, 125, 0.7, 0.625),
        dt.date(2024, 1, 1): (250, 120, 130, 25, 105, 0.52, 0.42),
        dt.date(2024, 2, 1): (0, 10, -10, 5, -15, None, None),
        dt.date(2024, 4, 1): (400, 150, 250, 39, 211, 0.625, 0.5275),
        dt.date(2024, 6, 1): (500, 200, 300, 50, 250, 0.6, 0.5),
    }
    assert set(got) == set(expected)
    for d, (rev, cogs, gp, opex, ebitda, gm, em) in expected.items():
        r = got[d]
        assert (r.revenue, r.cogs, r.gross_profit, r.opex, r.ebitda) == (D(rev), D(cogs), D(gp), D(opex), D(ebitda))
        assert r.gross_margin == (pytest.approx(gm) if gm is not None else None)
        assert r.ebitda_margin == (pytest.approx(em) if em is not None else None)


def test_kpis(loaded):
    actuals, budget = loaded
    roles = AccountRoles()
    history = kpis.kpi_history(pnl_by_month(actuals, roles), kpis.annual_revenue_budget(budget, roles))
    got = {r.month: r for r in history.collect()}
    expected = {
        dt.date(2023, 12, 1): (None, 200, 125, 0.0),
        dt.date(2024, 1, 1): (0.25, 250, 105, 0.25),
        dt.date(2024, 2, 1): (-1.0, 250, 90, -0.375),
        dt.date(2024, 4, 1): (None, 650, 301, 650 / 600 - 1),
        dt.date(2024, 6, 1): (0.25, 1150, 551, 0.4375),
    }
    for d, (mom, ytd_rev, ytd_ebitda, vs_budget) in expected.items():
        r = got[d]
        assert r.rev_mom == (pytest.approx(mom) if mom is not None else None)
        assert r.rev_yoy is None
        assert (r.ytd_revenue, r.ytd_ebitda) == (D(ytd_rev), D(ytd_ebitda))
        assert r.rev_vs_budget == pytest.approx(vs_budget)


def test_april_units_and_waterfall(loaded):
    actuals, _ = loaded
    roles = AccountRoles()
    units = {r.business_unit: r for r in pnl_by_unit(actuals, roles, month=dt.date(2024, 4, 1)).collect()}
    assert (units["North"].revenue, units["North"].ebitda, units["North"].rank) == (D(300), D(120), 1)
    assert units["North"].ebitda_margin == pytest.approx(0.4)
    assert (units["South"].revenue, units["South"].ebitda, units["South"].rank) == (D(90), D(81), 2)
    assert units["South"].ebitda_margin == pytest.approx(0.9)
    april = pnl_by_month(actuals, roles).where("date = DATE'2024-04-01'")
    steps = [(r.label, r.amount, r.start_value, r.end_value) for r in waterfall(april).orderBy("step").collect()]
    assert steps == [("Revenue", D(400), D(0), D(400)), ("COGS", D(-150), D(400), D(250)),
                     ("Gross Profit", D(250), D(0), D(250)), ("OpEx", D(-39), D(250), D(211)),
                     ("EBITDA", D(211), D(0), D(211))]


def test_growth_after_negative_base_and_short_history(spark):
    rows = [("E", dt.date(2020, m, 1), D(v)) for m, v in [(1, -100), (2, 50)]]
    rows += [("F", dt.date(2019 + (m - 1) // 12, (m - 1) % 12 + 1, 1), D(100 + 10 * (m - 1))) for m in range(1, 14)]
    pnl = spark.createDataFrame(rows, "entity string, date date, revenue decimal(38,4)")
    mom = {(r.entity, r.date): r.rev_mom for r in kpis.revenue_mom(pnl).collect()}
    assert mom[("E", dt.date(2020, 2, 1))] == pytest.approx(-1.5)
    yoy = sorted((r.date, r.rev_yoy) for r in kpis.revenue_yoy(pnl).where("entity = 'F'").collect())
    assert [y for _, y in yoy[:12]] == [None] * 12
    assert yoy[12][1] == pytest.approx(1.2)


def test_wide_table_loads_like_cells(spark, loaded):
    from ledgerloom.sources.workbooks import cells_from_wide

    actuals, _ = loaded
    rows = [(1, r, unit, account, *amounts) for r, (unit, account, amounts) in LINES.items()]
    cols = ["workbook_id", "row_idx", "Business Unit", "Account", *MONTHS]
    wide = spark.createDataFrame(rows, cols)
    books = spark.createDataFrame([(1, "E")], "workbook_id long, entity string")
    got = workbook_actuals_load(cells_from_wide(wide), books)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in actuals.collect())
