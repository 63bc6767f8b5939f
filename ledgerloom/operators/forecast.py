"""Trend x seasonal profile fits and revenue forecasts.

The model of a monthly series ``y`` is multiplicative:
``y(t) ~ (a + b*t) * s(m)``, with ``t`` the month number and ``s(m)`` a
seasonal index per calendar month (1-12) averaging 1 over the months seen.

Fitting is closed form and runs as Spark aggregates per series, with
partial aggregation, so a long series or a hot entity never sits in one
Python worker:

* the trend is the least-squares line of ``y`` on ``t``
  (``covar_pop / var_pop``; flat when the series has one month);
* the seasonal index of a calendar month is the ratio of the series' sum to
  the trend's sum over that month's observations, then normalized to mean 1;
  a calendar month with no observation, or a zero trend sum, has index 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.periods import each_month, gap_filled_pnl


def month_number(date) -> F.Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("long")


def fit_trend_season(series: DataFrame, keys: Sequence[str], value: str = "y") -> tuple[DataFrame, DataFrame]:
    """Fit the model per series ``keys`` over rows (keys, date, value).

    Returns ``(trend, season)``: trend has keys, intercept, slope, n_months,
    first_date, last_date; season has keys, calendar_month and
    seasonal_index.
    """
    keys = list(keys)
    pts = series.select(*keys, "date", month_number(F.col("date")).alias("t"),
                        F.col(value).cast("double").alias("y"))
    trend = pts.groupBy(*keys).agg(
        F.avg("t").alias("_mt"),
        F.avg("y").alias("_my"),
        F.covar_pop("t", "y").alias("_cov"),
        F.var_pop("t").alias("_var"),
        F.count(F.lit(1)).alias("n_months"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    trend = trend.select(
        *keys,
        (F.col("_my") - slope * F.col("_mt")).alias("intercept"),
        slope.alias("slope"),
        "n_months",
        "first_date",
        "last_date",
    )
    fitted_trend = F.col("intercept") + F.col("slope") * F.col("t")
    raw = (
        pts.join(trend.select(*keys, "intercept", "slope"), keys)
        .groupBy(*keys, F.month("date").alias("calendar_month"))
        .agg(F.sum("y").alias("_sy"), F.sum(fitted_trend).alias("_st"))
        .withColumn("_ratio", F.when(F.col("_st") != 0, F.col("_sy") / F.col("_st")))
    )
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("calendar_month")
    grid = trend.select(*keys, months)
    season = grid.join(raw.select(*keys, "calendar_month", "_ratio"), [*keys, "calendar_month"], "left")
    mean_ratio = F.avg("_ratio").over(Window.partitionBy(*keys))
    season = season.select(
        *keys,
        "calendar_month",
        F.coalesce(
            F.when(mean_ratio != 0, F.col("_ratio") / mean_ratio), F.lit(1.0)
        ).alias("seasonal_index"),
    )
    return trend, season


def seasonal_trend_fit(balances: DataFrame) -> DataFrame:
    """Fit trend x season per entity and account to monthly balances (all units summed).

    One row per entity, account and month present, with the fitted trend,
    seasonal index and fitted value, and the residual (actual - fitted): a
    large residual marks a month that breaks the account's own pattern, such
    as a restatement or a mis-posting.
    """
    keys = ["entity", "account"]
    series = balances.groupBy(*keys, "date").agg(F.sum("value").alias("y"))
    trend, season = fit_trend_season(series, keys)
    t = month_number(F.col("date"))
    trend_value = F.col("intercept") + F.col("slope") * t
    fitted = trend_value * F.col("seasonal_index")
    return (
        series.withColumn("calendar_month", F.month("date"))
        .join(trend, keys)
        .join(season, [*keys, "calendar_month"])
        .select(
            *keys,
            "date",
            F.col("y").cast("double").alias("actual"),
            trend_value.alias("trend"),
            "seasonal_index",
            fitted.alias("fitted"),
            (F.col("y").cast("double") - fitted).alias("residual"),
            "slope",
            "n_months",
        )
    )


def revenue_forecast(pnl: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly revenue for the ``horizon`` months after each entity's last month.

    The history is the gap-filled company revenue (a missing month counts as
    zero revenue, as in the calendar-aligned growth), fitted with the trend x
    season model; the forecast continues the trend and applies the calendar
    month's seasonal index.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    history = gap_filled_pnl(pnl).select("entity", "date", F.col("revenue").alias("y"))
    trend, season = fit_trend_season(history, ["entity"])
    future = trend.select(
        "entity", "intercept", "slope", "n_months", "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("date", F.add_months(F.col("last_date"), F.col("horizon")))
    trend_value = F.col("intercept") + F.col("slope") * month_number(F.col("date"))
    return (
        future.withColumn("calendar_month", F.month("date"))
        .join(season, ["entity", "calendar_month"])
        .select(
            "entity",
            "date",
            F.col("horizon").cast("int").alias("horizon"),
            (trend_value * F.col("seasonal_index")).alias("forecast"),
            trend_value.alias("trend"),
            "seasonal_index",
            F.col("n_months").alias("history_months"),
        )
    )


def unit_revenue_forecast(unit_pnl: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly revenue for the ``horizon`` months after each business unit's last month.

    The unit-level companion of :func:`revenue_forecast`: each unit's own
    revenue history (a month without the unit counts as zero) is fitted with
    the same trend x season model.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = ["entity", "business_unit"]
    series = unit_pnl.select(*keys, "date", F.col("revenue").alias("y"))
    zero = F.lit(0).cast("decimal(38,4)")
    history = each_month(series, keys).select(*keys, "date", F.when(F.col("missing"), zero).otherwise(F.col("y")).alias("y"))
    trend, season = fit_trend_season(history, keys)
    future = trend.select(
        *keys, "intercept", "slope", "n_months", "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("date", F.add_months(F.col("last_date"), F.col("horizon")))
    trend_value = F.col("intercept") + F.col("slope") * month_number(F.col("date"))
    return (
        future.withColumn("calendar_month", F.month("date"))
        .join(season, [*keys, "calendar_month"])
        .select(
            *keys,
            "date",
            F.col("horizon").cast("int").alias("horizon"),
            (trend_value * F.col("seasonal_index")).alias("forecast"),
            F.col("n_months").alias("history_months"),
        )
    )
