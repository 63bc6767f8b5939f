"""Report jobs over the transaction ledger and budget submissions.

Each job takes a Spark session and a folder of input tables and returns the
report as a DataFrame (a lazy plan; nothing runs until the caller acts).
Parameters that a report page would choose (a month, a cut-off, ``k``) have
defaults here and are plain arguments of the operators underneath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.operators import actuals as act
from ledgerloom.operators import anomaly
from ledgerloom.operators import breakdown
from ledgerloom.operators import budget as bud
from ledgerloom.operators import display
from ledgerloom.operators import distribution
from ledgerloom.operators import forecast
from ledgerloom.operators import group
from ledgerloom.operators import kpis
from ledgerloom.operators import pages
from ledgerloom.operators import periods
from ledgerloom.operators import pnl as pl
from ledgerloom.operators import quality
from ledgerloom.operators import statements
from ledgerloom.sources.ledger import (
    actuals_from_ledger,
    budget_current as _budget_current,
    ledger_current_state as _ledger_current_state,
)
from ledgerloom.sources.store import materialize
from ledgerloom.sources.tables import read_table

UTC = dt.timezone.utc

# Default report parameters of the jobs below.
AS_OF_MONTH = dt.date(2010, 6, 1)
TOPK_MONTH = dt.date(2010, 6, 1)
PAGE_MONTH = dt.date(2015, 12, 1)
STATEMENT_END = dt.date(2000, 12, 1)
KNOWN_AT = dt.datetime(2010, 1, 1, tzinfo=UTC)
RESTATEMENT_T1 = dt.datetime(2009, 12, 31, tzinfo=UTC)
RESTATEMENT_T2 = dt.datetime(2010, 12, 31, tzinfo=UTC)


def roles(spark: SparkSession, data_dir: str) -> AccountRoles:
    return AccountRoles.from_table(read_table(spark, data_dir, "account_roles"))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_entries")


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return actuals_from_ledger(ledger(spark, data_dir))


def monthly_pnl(spark: SparkSession, data_dir: str, r: AccountRoles | None = None) -> DataFrame:
    return pl.pnl_by_month(actuals(spark, data_dir), r or roles(spark, data_dir))


def current_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return _budget_current(read_table(spark, data_dir, "budget_lines"))


def annual_budget(spark: SparkSession, data_dir: str, r: AccountRoles | None = None) -> DataFrame:
    return kpis.annual_revenue_budget(current_budget(spark, data_dir), r or roles(spark, data_dir))


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current actuals reduced to entity x month x unit x account, the base of most reports."""
    return act.monthly_account_balances(actuals(spark, data_dir))


def reduced_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balances written to the shared folder, for reports that use them in several places: the ledger is read once."""
    return materialize(balances(spark, data_dir))


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.unit_pnl_history(actuals(spark, data_dir), roles(spark, data_dir))


# --- current state -------------------------------------------------------

def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting: its latest delivered version."""
    return _ledger_current_state(ledger(spark, data_dir))


def budget_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest submitted budget per entity, unit and account."""
    return current_budget(spark, data_dir)


# --- P&L ------------------------------------------------------------------

def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums per entity, month, unit and account."""
    return act.monthly_account_balances(actuals(spark, data_dir))


def pnl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company P&L per entity and month."""
    return monthly_pnl(spark, data_dir)


def account_pivot_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month x account sums per entity."""
    return pl.account_pivot_by_month(actuals(spark, data_dir))


def account_pivot_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit x account sums per entity and month."""
    return pl.account_pivot_by_unit(actuals(spark, data_dir))


def pnl_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit P&L of each entity's latest month, ranked by revenue."""
    return pl.pnl_by_unit(actuals(spark, data_dir), roles(spark, data_dir))


def unit_pnl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit P&L of every month, ranked by revenue."""
    return unit_history(spark, data_dir)


def unit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ranked by revenue, both directions."""
    return pl.unit_ranking(unit_history(spark, data_dir))


def unit_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's share of the month's unit revenue."""
    return pl.unit_revenue_share(unit_history(spark, data_dir))


def pnl_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall of each entity's latest month."""
    return pl.pnl_waterfall(monthly_pnl(spark, data_dir))


def waterfall_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall of every month."""
    return pl.waterfall(monthly_pnl(spark, data_dir))


def unit_waterfall_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall of every business unit and month."""
    return pl.unit_waterfall_history(actuals(spark, data_dir), roles(spark, data_dir))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, EBITDA and margin per month (no limit)."""
    return pl.trend_series(monthly_pnl(spark, data_dir))


# --- actuals views ----------------------------------------------------------

def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent reporting month per entity."""
    return act.latest_month(actuals(spark, data_dir))


def latest_month_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals rows of each entity's latest month."""
    return act.latest_month_ledger(materialize(actuals(spark, data_dir)))


def trailing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals rows of each entity's 12 latest months."""
    return act.trailing_periods(materialize(actuals(spark, data_dir)), 12)


def account_role_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current posting tagged with its role."""
    return act.assign_roles(actuals(spark, data_dir), roles(spark, data_dir))


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that count nothing in the P&L."""
    return act.unmapped_accounts(actuals(spark, data_dir), roles(spark, data_dir))


# --- KPIs -----------------------------------------------------------------

def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI record of every entity and month."""
    r = roles(spark, data_dir)
    return kpis.kpi_history(monthly_pnl(spark, data_dir, r), annual_budget(spark, data_dir, r))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI record at each entity's latest month."""
    return kpis.kpi_snapshot(kpi_history(spark, data_dir))


def kpi_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_MONTH) -> DataFrame:
    """KPI record per entity as of a chosen month."""
    r = roles(spark, data_dir)
    return kpis.kpi_as_of(monthly_pnl(spark, data_dir, r), annual_budget(spark, data_dir, r), as_of)


def annual_revenue_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-year revenue budget per entity."""
    return annual_budget(spark, data_dir)


def budget_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual revenue budget prorated by months reported this year."""
    r = roles(spark, data_dir)
    return kpis.budget_proration(monthly_pnl(spark, data_dir, r), annual_budget(spark, data_dir, r))


def revenue_vs_budget_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue against the prorated budget."""
    r = roles(spark, data_dir)
    return kpis.revenue_vs_budget_ytd(monthly_pnl(spark, data_dir, r), annual_budget(spark, data_dir, r))


def period_growth(spark: SparkSession, data_dir: str, measure: str = "ebitda", n: int = 3) -> DataFrame:
    """Growth of a P&L measure against ``n`` reported months earlier."""
    return kpis.period_growth(monthly_pnl(spark, data_dir), measure, n)


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return kpis.revenue_mom(monthly_pnl(spark, data_dir))


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year revenue growth."""
    return kpis.revenue_yoy(monthly_pnl(spark, data_dir))


def ytd_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue and EBITDA."""
    return kpis.ytd_totals(monthly_pnl(spark, data_dir))


def unit_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and year-to-date revenue per business unit."""
    return kpis.unit_kpi_history(unit_history(spark, data_dir))


def unit_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit year-to-date revenue against the unit's prorated budget."""
    r = roles(spark, data_dir)
    b = reduced_once(spark, data_dir)  # company and unit P&L both come from it
    return kpis.unit_budget_variance(
        pl.unit_pnl_history(b, r), pl.pnl_by_month(b, r), current_budget(spark, data_dir), r
    )


def entity_revenue_topk(spark: SparkSession, data_dir: str, month: dt.date = TOPK_MONTH, k: int = 10) -> DataFrame:
    """The k entities with the largest revenue in a month."""
    r = roles(spark, data_dir)
    history = monthly_pnl(spark, data_dir, r).where(F.col("date") <= F.lit(month))
    at_month = kpis.kpi_history(history, annual_budget(spark, data_dir, r)).where(F.col("month") == F.lit(month))
    return kpis.entity_revenue_topk(at_month, read_table(spark, data_dir, "entities"), k)


# --- periods ----------------------------------------------------------------

def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each entity can report on, with labels."""
    return periods.reporting_periods(monthly_pnl(spark, data_dir))


def period_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next reporting month of every month."""
    return periods.period_step(monthly_pnl(spark, data_dir))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar per entity from its first to its latest month."""
    return periods.month_calendar(monthly_pnl(spark, data_dir))


def gap_filled_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly P&L with missing months filled with zeros."""
    return periods.gap_filled_pnl(monthly_pnl(spark, data_dir))


def calendar_aligned_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth against true calendar months."""
    return periods.calendar_aligned_growth(periods.gap_filled_pnl(monthly_pnl(spark, data_dir)))


# --- budgets ----------------------------------------------------------------

def budget_from_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft budget from the last twelve reported months."""
    return bud.budget_from_trailing(balances(spark, data_dir), roles(spark, data_dir))


def budget_trailing_vs_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted budget lines beside the trailing draft."""
    return bud.budget_trailing_vs_submitted(current_budget(spark, data_dir), budget_from_trailing(spark, data_dir))


# --- quality and restatements ---------------------------------------------

def duplicate_entries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings delivered more than once."""
    return quality.duplicate_entries_report(ledger(spark, data_dir))


def late_postings(spark: SparkSession, data_dir: str, close_days: int = 15) -> DataFrame:
    """Postings that arrived after their month's close."""
    return quality.late_postings(_ledger_current_state(ledger(spark, data_dir)), close_days)


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger data quality per entity."""
    return quality.ledger_quality_summary(ledger(spark, data_dir), roles(spark, data_dir))


def pnl_as_known_at(spark: SparkSession, data_dir: str, as_of: dt.datetime = KNOWN_AT) -> DataFrame:
    """Monthly P&L as known at a past load time."""
    return quality.pnl_as_known_at(ledger(spark, data_dir), roles(spark, data_dir), as_of)


def restatement_diff(spark: SparkSession, data_dir: str, t1: dt.datetime = RESTATEMENT_T1,
                     t2: dt.datetime = RESTATEMENT_T2) -> DataFrame:
    """Entity months changed between two load cut-offs."""
    return quality.restatement_diff(ledger(spark, data_dir), roles(spark, data_dir), t1, t2)


# --- statements -------------------------------------------------------------


def wide_statement(spark: SparkSession, data_dir: str, end: dt.date = STATEMENT_END, n: int = 24) -> DataFrame:
    """Statement lines with one amount per month, for the n months ending at ``end``."""
    return statements.wide_statement(balances(spark, data_dir), end, n)


def statement_export(spark: SparkSession, data_dir: str, end: dt.date = STATEMENT_END, n: int = 24) -> DataFrame:
    """Hand-kept statement layout per entity."""
    wide = statements.wide_statement(balances(spark, data_dir), end, n)
    return statements.statement_export(wide, roles(spark, data_dir))


def statement_round_trip(spark: SparkSession, data_dir: str, end: dt.date = STATEMENT_END, n: int = 24) -> DataFrame:
    """Export balances as statement sheets and load them back."""
    return statements.statement_round_trip(balances(spark, data_dir), roles(spark, data_dir), end, n)


# --- display ------------------------------------------------------------------

def management_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted front-page KPI cards at each entity's latest month."""
    return display.management_report_cards(kpi_snapshot(spark, data_dir), read_table(spark, data_dir, "entities"))


def unit_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted business-unit table at each entity's latest month."""
    return display.unit_display_rows(pnl_by_unit(spark, data_dir))


# --- distributions --------------------------------------------------------------

def posting_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of current posting amounts per entity and account."""
    return distribution.posting_amount_percentiles(_ledger_current_state(ledger(spark, data_dir)))


def margin_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread of EBITDA margins across entities per month."""
    return distribution.margin_distribution_approx(kpi_history(spark, data_dir))


# --- models -------------------------------------------------------------------

def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend x seasonal fit per entity and account, with residuals per month."""
    return forecast.seasonal_trend_fit(reduced_once(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the next twelve months per entity."""
    return forecast.revenue_forecast(pl.pnl_by_month(reduced_once(spark, data_dir), roles(spark, data_dir)), horizon)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each current posting is for its entity and unit."""
    columns = ["entry_id", "entity", "business_unit", "account", "posting_date", "amount", "loaded_at"]
    return anomaly.posting_anomaly_scores(materialize(_ledger_current_state(ledger(spark, data_dir), columns)))



# --- account breakdowns ---------------------------------------------------------

def opex_breakdown_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each OpEx account's amount and share of revenue and OpEx per entity and month."""
    b = balances(spark, data_dir)
    r = roles(spark, data_dir)
    return breakdown.opex_breakdown_history(b, pl.pnl_by_month(b, r), r)


def budget_vs_actual_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date actuals of every role account against its prorated budget."""
    b = reduced_once(spark, data_dir)
    r = roles(spark, data_dir)
    return breakdown.budget_vs_actual_by_account(b, pl.pnl_by_month(b, r), current_budget(spark, data_dir), r)


def unit_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the next twelve months per business unit."""
    return forecast.unit_revenue_forecast(pl.unit_pnl_history(reduced_once(spark, data_dir), roles(spark, data_dir)), horizon)


# --- pages and group views ---------------------------------------------------

def ledger_report_pages(spark: SparkSession, data_dir: str, month: dt.date = PAGE_MONTH) -> DataFrame:
    """The whole report page of every entity for one month."""
    return pages.report_pages(actuals(spark, data_dir), annual_budget(spark, data_dir), roles(spark, data_dir),
                              read_table(spark, data_dir, "entities"), month)


def group_consolidated_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly P&L of all entities, with a row per country."""
    return group.group_consolidated_pnl(monthly_pnl(spark, data_dir), read_table(spark, data_dir, "entities"))


def ebitda_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each unit and account did to EBITDA since the previous reported month."""
    return group.ebitda_change_drivers(balances(spark, data_dir), roles(spark, data_dir))


def entity_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's place among those of its country on growth and margin."""
    history = kpis.kpi_history(monthly_pnl(spark, data_dir), annual_budget(spark, data_dir))
    return group.entity_peer_ranking(history, read_table(spark, data_dir, "entities"))


def full_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue and EBITDA of the whole year, as of every month."""
    return kpis.full_year_outlook(monthly_pnl(spark, data_dir), annual_budget(spark, data_dir))
