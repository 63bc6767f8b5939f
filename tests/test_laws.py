"""Laws the reports promise, checked on the odd tables (copies, corrections, NULLs)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import data_dir, normalized
from ledgerloom.config import AccountRoles
from ledgerloom.operators import kpis
from ledgerloom.operators.pnl import pnl_by_month, waterfall
from ledgerloom.plans import ledger_jobs
from ledgerloom.sources.ledger import actuals_from_ledger, ledger_current_state, upsert_ledger
from ledgerloom.sources.tables import read_table

ODD = data_dir("odd")


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


def test_pnl_ignores_row_order_and_partitioning(spark):
    ledger = read_table(spark, ODD, "ledger_entries")
    roles = ledger_jobs.roles(spark, ODD)
    base = rows_of(pnl_by_month(actuals_from_ledger(ledger), roles))
    shuffled = ledger.orderBy(F.rand(11)).repartition(7)
    assert rows_of(pnl_by_month(actuals_from_ledger(shuffled), roles)) == base
    assert rows_of(pnl_by_month(actuals_from_ledger(ledger.coalesce(1)), roles)) == base


def test_current_state_merge_is_idempotent_and_order_free(spark):
    ledger = read_table(spark, ODD, "ledger_entries")
    current = ledger_current_state(ledger)
    base = rows_of(current)
    assert rows_of(ledger_current_state(current.unionByName(ledger))) == base
    early = ledger.where(F.col("loaded_at") < F.lit(dt.datetime(2010, 1, 1)))
    late = ledger.where(F.col("loaded_at") >= F.lit(dt.datetime(2010, 1, 1)))
    # Late rows first, then the early ones arriving afterwards.
    assert rows_of(ledger_current_state(ledger_current_state(late).unionByName(early))) == base


def test_upsert_in_chunks_and_rerun_equals_batch(spark, scratch_dir):
    ledger = read_table(spark, ODD, "ledger_entries")
    path = os.path.join(scratch_dir, "current")
    chunks = [ledger.where(F.pmod(F.col("entry_id"), F.lit(3)) == i) for i in range(3)]
    for chunk in chunks:
        upsert_ledger(spark, chunk, path)
    got = upsert_ledger(spark, chunks[1], path).select(*ledger.columns)
    assert rows_of(got) == rows_of(ledger_current_state(ledger))


def test_entities_do_not_affect_each_other(spark):
    ledger = read_table(spark, ODD, "ledger_entries")
    roles = ledger_jobs.roles(spark, ODD)
    one = "CO000-0000"
    alone = pnl_by_month(actuals_from_ledger(ledger.where(F.col("entity") == one)), roles)
    together = pnl_by_month(actuals_from_ledger(ledger), roles).where(F.col("entity") == one)
    assert rows_of(alone) == rows_of(together)


def test_kpi_as_of_equals_history_row(spark):
    pnl = ledger_jobs.monthly_pnl(spark, ODD)
    annual = ledger_jobs.annual_budget(spark, ODD)
    as_of = dt.date(2005, 3, 1)
    history = kpis.kpi_history(pnl, annual)
    latest = history.where(F.col("month") <= F.lit(as_of)).groupBy("entity").agg(F.max("month").alias("month"))
    expected = history.join(latest, ["entity", "month"]).select(*history.columns)
    assert rows_of(kpis.kpi_as_of(pnl, annual, as_of)) == rows_of(expected)


def test_waterfall_ends_at_ebitda_and_units_add_up(spark):
    pnl = ledger_jobs.monthly_pnl(spark, ODD)
    steps = waterfall(pnl).where("step = 5").join(pnl.select("entity", "date", "ebitda"), ["entity", "date"])
    assert steps.where(F.col("end_value") != F.col("ebitda")).count() == 0
    roles = AccountRoles.from_table(read_table(spark, ODD, "account_roles"))
    ledger = read_table(spark, ODD, "ledger_entries").where(F.col("business_unit").isNotNull())
    actuals = actuals_from_ledger(ledger)
    company = pnl_by_month(actuals, roles)
    units = ledger_jobs.pl.unit_pnl_history(actuals, roles).groupBy("entity", "date").agg(F.sum("revenue").alias("u"))
    assert company.join(units, ["entity", "date"]).where(F.col("u") != F.col("revenue")).count() == 0


def test_budget_upsert_in_any_order_equals_batch(spark, scratch_dir):
    from ledgerloom.sources.ledger import budget_current, upsert_budget

    lines = read_table(spark, ODD, "budget_lines")
    path = os.path.join(scratch_dir, "budget")
    later = lines.where(F.col("submitted_at") >= F.lit(dt.datetime(2015, 1, 1)))
    earlier = lines.where(F.col("submitted_at") < F.lit(dt.datetime(2015, 1, 1)))
    # Later submissions first: an earlier one arriving afterwards must not win.
    upsert_budget(spark, later, path)
    upsert_budget(spark, earlier, path)
    got = upsert_budget(spark, later, path)
    want = budget_current(lines)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
