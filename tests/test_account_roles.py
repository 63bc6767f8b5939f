"""Reports with a role table swapped in; its accounts and postings are made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerloom.config import AccountRoles
from ledgerloom.operators.actuals import unmapped_accounts
from ledgerloom.operators.pnl import pnl_by_month

JANUARY = dt.date(2024, 1, 1)


def test_a_large_role_table_applies_as_a_whole(spark):
    table = spark.range(30_000).selectExpr(
        "concat('account ', id) AS account", "element_at(array('revenue', 'cogs', 'opex'), cast(id % 3 AS int) + 1) AS role",
        "cast(id AS int) AS line_order")
    roles = AccountRoles.from_table(table.union(table.limit(5)))  # some accounts are listed twice
    actuals = spark.range(30_000).selectExpr(
        "'one' AS entity", "DATE'2024-01-01' AS date", "'unit' AS business_unit", "concat('account ', id) AS account",
        "cast(element_at(array(5, 2, 1), cast(id % 3 AS int) + 1) AS decimal(18,4)) AS value")
    odd = spark.createDataFrame(
        [("one", JANUARY, None, "Account 7 ", Decimal(9)), ("one", JANUARY, None, None, Decimal(9))],
        "entity string, date date, business_unit string, account string, value decimal(18,4)")
    row = pnl_by_month(actuals.union(odd), roles).first()
    assert (row.revenue, row.cogs, row.opex, row.ebitda) == (50_000, 20_000, 10_000, 20_000)
    assert {(r.account, r.value, r.variant) for r in unmapped_accounts(actuals.union(odd), roles).collect()} == {
        ("Account 7 ", 9, True), (None, 9, False)}
