"""Random small ledgers against a plain-Python model of current state, P&L and KPIs."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.config import AccountRoles
from ledgerloom.operators import kpis
from ledgerloom.operators.pnl import pnl_by_month
from ledgerloom.sources.ledger import actuals_from_ledger, budget_current
from ledgerloom.sources.tables import BUDGET_LINES, LEDGER_ENTRIES

ACCOUNTS = ["Revenue", "COGS", "G&A", "R&D", "Interest", "revenue", "Revenue "]
ROLE = {"Revenue": "revenue", "COGS": "cogs", "Sales & Marketing": "opex", "G&A": "opex", "R&D": "opex"}
DAYS = [dt.date(2019, 11, 3), dt.date(2019, 12, 30), dt.date(2020, 1, 2), dt.date(2020, 3, 9), dt.date(2021, 3, 1)]

version = st.tuples(
    st.sampled_from(["A", "B"]),
    st.sampled_from(["U", None, "u "]),
    st.sampled_from(ACCOUNTS),
    st.sampled_from(DAYS),
    st.one_of(st.none(), st.integers(-500, 2000).map(lambda c: Decimal(c) / 4)),
)
# entry id -> {load hour -> version}, each version delivered 1-3 times.
ledger_strategy = st.dictionaries(
    st.integers(1, 12),
    st.dictionaries(st.integers(0, 5), st.tuples(version, st.integers(1, 3)), min_size=1, max_size=3),
    min_size=1, max_size=12,
)
budget_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["U", None]), st.sampled_from(["Revenue", "COGS"]),
              st.one_of(st.none(), st.integers(0, 5000).map(Decimal)), st.integers(0, 3)),
    max_size=6,
)


def _rows(ledger):
    rows = []
    for entry, versions in ledger.items():
        for hour, ((entity, unit, account, day, amount), copies) in versions.items():
            loaded = dt.datetime(2021, 6, 1, hour, tzinfo=dt.timezone.utc)
            rows += [(entry, entity, unit, account, day, amount, None, loaded)] * copies
    return rows


def _model_pnl(ledger):
    sums = defaultdict(lambda: {"revenue": Decimal(0), "cogs": Decimal(0), "opex": Decimal(0)})
    for versions in ledger.values():
        (entity, unit, account, day, amount), _ = versions[max(versions)]
        key = (entity, day.replace(day=1))
        role = ROLE.get(account)
        sums[key]
        if role:
            sums[key][role] += amount or Decimal(0)
    return sums


def _model_kpis(pnl, budgets):
    current = {}
    for i, (entity, unit, account, amount, sub) in enumerate(budgets):
        key = (entity, unit, account)
        if key not in current or (sub, i) > current[key][0]:
            current[key] = ((sub, i), amount)
    annual = defaultdict(Decimal)
    for (entity, _, account), (_, amount) in current.items():
        if account == "Revenue" and amount is not None:
            annual[entity] += amount
    out = {}
    for entity in {e for e, _ in pnl}:
        months = sorted(d for e, d in pnl if e == entity)
        for i, d in enumerate(months):
            rev = pnl[(entity, d)]["revenue"]
            prev = pnl[(entity, months[i - 1])]["revenue"] if i >= 1 else None
            ytd = [m for m in months[: i + 1] if m.year == d.year]
            ytd_rev = sum(pnl[(entity, m)]["revenue"] for m in ytd)
            prorated = float(annual[entity]) * len(ytd) / 12.0
            mom = float(rev) / float(prev) - 1 if prev else None
            vs = float(ytd_rev) / prorated - 1 if prorated else None
            out[(entity, d)] = (mom, ytd_rev, vs)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledger=ledger_strategy, budgets=budget_strategy)
def test_pnl_and_kpis_match_model(spark, ledger, budgets):
    roles = AccountRoles()
    delivered = spark.createDataFrame(_rows(ledger), LEDGER_ENTRIES)
    pnl = pnl_by_month(actuals_from_ledger(delivered), roles)
    model = _model_pnl(ledger)
    got = {(r.entity, r.date): r for r in pnl.collect()}
    assert set(got) == set(model)
    for key, m in model.items():
        r = got[key]
        assert (r.revenue, r.cogs, r.opex) == (m["revenue"], m["cogs"], m["opex"])
        assert r.ebitda == m["revenue"] - m["cogs"] - m["opex"]
        assert _close(r.ebitda_margin, float(r.ebitda) / float(r.revenue) if r.revenue else None)

    lines = spark.createDataFrame(
        [(i, e, u, a, b, dt.datetime(2020, 1, 1 + s, tzinfo=dt.timezone.utc)) for i, (e, u, a, b, s) in enumerate(budgets)],
        BUDGET_LINES,
    )
    history = kpis.kpi_history(pnl, kpis.annual_revenue_budget(budget_current(lines), roles))
    expected = _model_kpis(model, budgets)
    for r in history.collect():
        mom, ytd_rev, vs = expected[(r.entity, r.month)]
        assert _close(r.rev_mom, mom)
        assert r.ytd_revenue == ytd_rev
        assert _close(r.rev_vs_budget, vs)
