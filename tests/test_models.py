"""Trend x season fits, forecasts and anomaly scores against NumPy/pandas brute force."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerloom.operators.anomaly import posting_anomaly_scores
from ledgerloom.operators.forecast import revenue_forecast, seasonal_trend_fit


def _months(start: dt.date, n: int) -> list[dt.date]:
    out = []
    y, m = start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def _brute_fit(dates, ys):
    t = np.array([d.year * 12 + d.month - 1 for d in dates], dtype=float)
    y = np.array(ys, dtype=float)
    var = ((t - t.mean()) ** 2).mean()
    slope = (((t - t.mean()) * (y - y.mean())).mean() / var) if var > 0 else 0.0
    intercept = y.mean() - slope * t.mean()
    trend = intercept + slope * t
    ratios = {}
    for m in range(1, 13):
        idx = [i for i, d in enumerate(dates) if d.month == m]
        if idx and trend[idx].sum() != 0:
            ratios[m] = y[idx].sum() / trend[idx].sum()
    mean = np.mean(list(ratios.values())) if ratios else 0.0
    season = {m: (ratios[m] / mean if m in ratios and mean != 0 else 1.0) for m in range(1, 13)}
    return intercept, slope, season


def test_seasonal_fit_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up balances: a seasonal revenue series with a gap, a one-month
    # account, a flat-zero account and a negative-trend account.
    dates = [d for d in _months(dt.date(1999, 3, 1), 30) if d != dt.date(2000, 2, 1)]
    for d in dates:
        rows.append(("E1", d, "U", "Revenue", Decimal(f"{100 + 3 * d.month + rng.integers(0, 9)}.5000")))
        rows.append(("E1", d, "V", "Revenue", Decimal("1.0000")))
        rows.append(("E1", d, "U", "Interest", Decimal("0.0000")))
        rows.append(("E2", d, None, "COGS", Decimal(f"{500 - 4 * (d.year - 1999) * 12 - d.month}.0000")))
    rows.append(("E3", dt.date(2001, 1, 1), "U", "R&D", Decimal("42.0000")))
    df = spark.createDataFrame(rows, "entity string, date date, business_unit string, account string, value decimal(38,4)")
    got = {(r.entity, r.account, r.date): r for r in seasonal_trend_fit(df).collect()}
    pdf = pd.DataFrame(rows, columns=["entity", "date", "unit", "account", "value"])
    pdf["value"] = pdf["value"].astype(float)
    series = pdf.groupby(["entity", "account", "date"], as_index=False)["value"].sum()
    assert len(got) == len(series)
    for (entity, account), g in series.groupby(["entity", "account"]):
        intercept, slope, season = _brute_fit(list(g["date"]), list(g["value"]))
        for d, y in zip(g["date"], g["value"]):
            r = got[(entity, account, d)]
            trend = intercept + slope * (d.year * 12 + d.month - 1)
            assert r.actual == pytest.approx(y)
            assert r.trend == pytest.approx(trend, rel=1e-9, abs=1e-6)
            assert r.seasonal_index == pytest.approx(season[d.month], rel=1e-9, abs=1e-9)
            assert r.residual == pytest.approx(y - trend * season[d.month], rel=1e-6, abs=1e-6)


def _pnl_frame(spark, revenue_by_date):
    rows = [("E1", d, Decimal(f"{v:.4f}"), Decimal(0), Decimal(f"{v:.4f}"), Decimal(0), Decimal(f"{v:.4f}"), 1.0, 1.0)
            for d, v in revenue_by_date]
    return spark.createDataFrame(
        rows,
        "entity string, date date, revenue decimal(38,4), cogs decimal(38,4), gross_profit decimal(38,4), "
        "opex decimal(38,4), ebitda decimal(38,4), gross_margin double, ebitda_margin double",
    )


def test_forecast_continues_a_pure_trend(spark):
    dates = _months(dt.date(2010, 1, 1), 36)
    pnl = _pnl_frame(spark, [(d, 1000 + 10 * i) for i, d in enumerate(dates)])
    got = sorted(revenue_forecast(pnl).collect(), key=lambda r: r.horizon)
    assert [r.horizon for r in got] == list(range(1, 13))
    assert got[0].date == dt.date(2013, 1, 1)
    for r in got:
        assert r.forecast == pytest.approx(1000 + 10 * (35 + r.horizon), rel=1e-9)


def test_forecast_held_out_year_is_close(spark):
    # Made-up seasonal history; the last year is held out and predicted.
    dates = _months(dt.date(2005, 1, 1), 72)
    season = [0.8, 0.85, 0.95, 1.0, 1.05, 1.1, 1.2, 1.15, 1.05, 1.0, 0.95, 0.9]
    values = [(d, (2000 + 15 * i) * season[d.month - 1]) for i, d in enumerate(dates)]
    pnl = _pnl_frame(spark, values[:60])
    got = {r.date: r.forecast for r in revenue_forecast(pnl).collect()}
    errors = [abs(got[d] - v) / v for d, v in values[60:]]
    assert max(errors) < 0.03


def test_forecast_fills_gaps_with_zero_revenue(spark):
    pnl = _pnl_frame(spark, [(dt.date(2020, 1, 1), 100.0), (dt.date(2020, 3, 1), 100.0)])
    got = revenue_forecast(pnl, horizon=2).collect()
    assert {r.history_months for r in got} == {3}


def test_anomaly_scores_match_brute_force(spark):
    # Made-up postings: one outlier amount, a rare account, one late load,
    # NULL units and a NULL amount.
    base = dt.datetime(2020, 2, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(40):
        rows.append((i, "E1", "U", "Revenue", dt.date(2020, 1, 5), Decimal(100 + i % 7), base + dt.timedelta(hours=i)))
    rows.append((100, "E1", "U", "Revenue", dt.date(2020, 1, 9), Decimal(5000), base))
    rows.append((101, "E1", "U", "Interest", dt.date(2020, 1, 9), Decimal(3), base + dt.timedelta(days=400)))
    rows.append((102, "E1", None, "COGS", dt.date(2020, 1, 9), None, base))
    rows.append((103, "E1", None, "COGS", dt.date(2020, 1, 9), Decimal(7), base))
    df = spark.createDataFrame(
        rows, "entry_id long, entity string, business_unit string, account string, posting_date date, "
              "amount decimal(18,4), loaded_at timestamp")
    got = {r.entry_id: r for r in posting_anomaly_scores(df).collect()}
    pdf = pd.DataFrame(rows, columns=["entry_id", "entity", "unit", "account", "posting_date", "amount", "loaded_at"])
    pdf["amount"] = pdf["amount"].map(lambda a: float(a) if a is not None else 0.0)
    pdf["unit"] = pdf["unit"].fillna("<null>")
    month_end = pd.to_datetime([dt.datetime(d.year + d.month // 12, d.month % 12 + 1, 1) for d in pdf["posting_date"]])
    pdf["delay"] = (pd.to_datetime(pdf["loaded_at"]).dt.tz_convert(None) - month_end).dt.total_seconds() / 86400

    def lower_median(x):
        s = np.sort(np.asarray(x, dtype=float))
        return s[math.ceil(0.5 * len(s)) - 1]

    for _, r in pdf.iterrows():
        grp = pdf[(pdf.entity == r.entity) & (pdf.unit == r.unit) & (pdf.account == r.account)]
        unit = pdf[(pdf.entity == r.entity) & (pdf.unit == r.unit)]
        med = lower_median(grp.amount)
        mad = lower_median(np.abs(grp.amount - med))
        amount_score = abs(r.amount - med) / (1.4826 * mad) if mad > 0 else 0.0
        std = unit.delay.std(ddof=0)
        timing = abs(r.delay - unit.delay.mean()) / std if std > 0 else 0.0
        rarity = -math.log(len(grp) / len(unit))
        g = got[r.entry_id]
        assert g.amount_score == pytest.approx(amount_score, rel=1e-9, abs=1e-12)
        assert g.timing_score == pytest.approx(timing, rel=1e-6, abs=1e-9)
        assert g.account_score == pytest.approx(rarity, rel=1e-9, abs=1e-12)
    assert max(got.values(), key=lambda r: r.amount_score).entry_id == 100
    assert max(got.values(), key=lambda r: r.timing_score).entry_id == 101


def test_unit_forecast_continues_each_units_trend(spark):
    from ledgerloom.operators.forecast import unit_revenue_forecast

    dates = _months(dt.date(2015, 1, 1), 24)
    rows = [("E", "A", d, Decimal(500 + 5 * i)) for i, d in enumerate(dates)]
    # Unit B skips a month, which counts as zero revenue in its history.
    rows += [("E", "B", d, Decimal(50)) for d in dates if d != dt.date(2015, 6, 1)]
    unit_pnl = spark.createDataFrame(rows, "entity string, business_unit string, date date, revenue decimal(38,4)")
    got = {(r.business_unit, r.horizon): r for r in unit_revenue_forecast(unit_pnl, horizon=3).collect()}
    assert len(got) == 6
    assert got[("A", 1)].forecast == pytest.approx(500 + 5 * 24, rel=1e-9)
    assert got[("A", 3)].date == dt.date(2017, 3, 1)
    assert got[("B", 1)].history_months == 24
