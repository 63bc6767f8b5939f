"""Reports with non-default parameters, cross-checked against other reports or SQL."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir, duck_rows, normalized
from ledgerloom.operators import actuals as act
from ledgerloom.operators import budget as bud
from ledgerloom.operators import kpis, periods
from ledgerloom.operators import pnl as pl
from ledgerloom.operators import quality
from ledgerloom.plans import ledger_jobs, ledger_sql
from ledgerloom.sources.ledger import ledger_current_state

ODD = data_dir("odd")


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def test_period_growth_generalizes_mom_and_yoy(spark):
    pnl = ledger_jobs.monthly_pnl(spark, ODD)
    assert rows_of(kpis.period_growth(pnl, "revenue", 1)) == rows_of(kpis.revenue_mom(pnl))
    assert rows_of(kpis.period_growth(pnl, "revenue", 12)) == rows_of(kpis.revenue_yoy(pnl))


def test_month_filters_match_history_rows(spark):
    r = ledger_jobs.roles(spark, ODD)
    a = ledger_jobs.actuals(spark, ODD)
    pnl = pl.pnl_by_month(a, r)
    month = dt.date(2003, 7, 1)
    units = pl.pnl_by_unit(a, r, month=month)
    history = pl.unit_pnl_history(a, r).where(F.col("date") == F.lit(month))
    assert rows_of(units) == rows_of(history)
    assert rows_of(pl.pnl_waterfall(pnl, month=month)) == rows_of(pl.waterfall(pnl).where(F.col("date") == F.lit(month)))
    assert rows_of(pl.trend_series(pnl, as_of=month)) == rows_of(
        pnl.where(F.col("date") <= F.lit(month)).select("entity", "date", "revenue", "ebitda", "ebitda_margin"))


def test_short_calendar_ends_at_latest_month(spark):
    pnl = ledger_jobs.monthly_pnl(spark, ODD)
    cal = periods.month_calendar(pnl, n=6)
    per_entity = cal.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"),
                                           F.min("seq").alias("s0"), F.max("seq").alias("s1"))
    latest = pnl.groupBy("entity").agg(F.max("date").alias("last"))
    assert per_entity.where((F.col("n") != 6) | (F.col("s0") != 1) | (F.col("s1") != 6)).count() == 0
    assert rows_of(per_entity.select("entity", "last")) == rows_of(latest)


def test_late_postings_with_no_grace_days(spark):
    current = ledger_current_state(ledger_jobs.ledger(spark, ODD))
    sql = ledger_sql.LATE_POSTINGS_SQL.replace("15 * 86400000000", "0 * 86400000000")
    cols, rows = duck_rows(ODD, sql)
    assert_same_rows(quality.late_postings(current, close_days=0), cols, rows, "late_postings close 0")


def test_budget_draft_with_other_window_and_factors(spark):
    r = ledger_jobs.roles(spark, ODD)
    balances = act.monthly_account_balances(ledger_jobs.actuals(spark, ODD))
    pnl = pl.pnl_by_month(balances, r)
    got = bud.budget_from_trailing(balances, r, n=3, revenue_factor=Decimal("1.1"), other_factor="0.9")
    sql = (ledger_sql.BUDGET_FROM_TRAILING_SQL.replace("ORDER BY date DESC) <= 12", "ORDER BY date DESC) <= 3")
           .replace("THEN 1.05 ELSE 0.98", "THEN 1.1 ELSE 0.9"))
    cols, rows = duck_rows(ODD, sql)
    assert_same_rows(got, cols, rows, "budget draft n=3")
