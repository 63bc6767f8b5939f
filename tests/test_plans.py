"""Plan shape of every batch report: no Python evaluation and no single-partition exchange."""

import inspect
import re

import pytest

from frames import data_dir
from ledgerloom.plans import ledger_jobs, workbook_jobs
from ledgerloom.sources.store import materialize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas",
                "AggregateInPandas", "WindowInPandas")
# Refresh jobs execute eagerly and return a read of their written table.
EAGER = {"report_bundle", "ledger_report_bundle", "workbook_report_pages"}
# A top-k report ranks at most k rows after a distributed ordered limit.
BOUNDED_SINGLE_PARTITION = {"entity_revenue_topk"}


def _reports():
    for module in (ledger_jobs, workbook_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and fn.__doc__ and name not in EAGER:
                yield module, name


@pytest.mark.parametrize("module,name", list(_reports()), ids=lambda x: getattr(x, "__name__", x))
def test_plan_shape(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], f"{name} evaluates Python"
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, f"{name} moves all rows into one partition"


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    known = ledger_jobs.pnl_as_known_at(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(loaded_at" in known
    flagship = ledger_jobs.kpi_history(spark, folder)._jdf.queryExecution().executedPlan().toString()
    ledger_scans = [line for line in flagship.split("\n") if "ledger_entries" in line and "FileScan" in line]
    assert ledger_scans and all("memo" not in line for line in ledger_scans)
    cells = workbook_jobs.workbook_validation(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sheet,P&L)" in cells


# Reports that use the current ledger in several places write a reduced table first and read that.
ONE_LEDGER_SCAN = ["unit_budget_variance", "budget_from_trailing", "budget_vs_actual_by_account", "gap_filled_pnl",
                   "calendar_aligned_growth", "month_calendar", "revenue_forecast", "unit_revenue_forecast",
                   "seasonal_trend_fit", "latest_month_ledger", "trailing_periods", "posting_anomaly_scores",
                   "ledger_report_pages", "ebitda_change_drivers", "group_consolidated_pnl", "entity_peer_ranking"]


@pytest.mark.parametrize("name", ONE_LEDGER_SCAN)
def test_ledger_is_scanned_once(spark, monkeypatch, name):
    scans = []

    def counted(df):
        scans.append(df)
        return materialize(df)

    monkeypatch.setattr(ledger_jobs, "materialize", counted)
    scans.append(getattr(ledger_jobs, name)(spark, data_dir("sf0.001")))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in scans]
    assert sum(line.count("memo#") for plan in plans for line in plan.split("\n") if "Relation" in line) == 1


def test_validation_reads_the_cells_once(spark):
    plan = workbook_jobs.workbook_validation(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("formula#" in line for line in plan.split("\n") if "Relation" in line) == 1


def test_quality_summary_holds_postings_once(spark):
    """A task keeps one table of its delivered postings, not another one of their ids."""
    plan = ledger_jobs.ledger_quality_summary(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = [re.sub(r"#\d+L?", "", found) for found in re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)]
    assert "entity, entry_id, loaded_at" in keys
    assert "entity, entry_id" not in keys
