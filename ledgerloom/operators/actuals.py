"""Operators over ledger actuals: the reduced base table and row-level views.

Actuals are ``(entry_id, entity, date, business_unit, account, value)`` rows
(see :func:`ledgerloom.sources.ledger.ledger_actuals`). Aggregates here use
partial (map-side) aggregation, so the hot entity is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles

SUM_TYPE = "decimal(38,4)"


def monthly_account_balances(actuals: DataFrame) -> DataFrame:
    """Sum per entity, month, business unit and account: the base of every report.

    Texts are compared exactly (``Revenue`` and ``Revenue `` are separate
    rows) and a NULL unit is a group of its own.
    """
    return actuals.groupBy("entity", "date", "business_unit", "account").agg(
        F.sum("value").cast(SUM_TYPE).alias("value"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def latest_month(actuals: DataFrame) -> DataFrame:
    """Greatest month with any actuals row per entity (zero or NULL amounts count)."""
    return actuals.groupBy("entity").agg(F.max("date").alias("latest_month"))


def latest_month_ledger(actuals: DataFrame) -> DataFrame:
    """Actuals rows of each entity's own latest month.

    The per-entity maximum is a tiny aggregate joined back on (entity, date),
    rather than a window over the raw rows, which would hold a whole entity
    in one task.
    """
    latest = latest_month(actuals).withColumnRenamed("latest_month", "date")
    return actuals.join(latest, ["entity", "date"], "left_semi").select(
        "entry_id", "entity", "date", "business_unit", "account", "value"
    )


def trailing_periods(actuals: DataFrame, n: int = 12) -> DataFrame:
    """Actuals rows of each entity's ``n`` latest reported months.

    ``month_rank`` is 1 for the latest present month, 2 for the next earlier
    present month, and so on; gaps do not count. Ranking runs on the distinct
    (entity, month) pairs, never on the raw rows.
    """
    months = actuals.select("entity", "date").distinct()
    ranked = months.withColumn(
        "month_rank", F.row_number().over(Window.partitionBy("entity").orderBy(F.col("date").desc()))
    ).where(F.col("month_rank") <= n)
    return actuals.join(ranked, ["entity", "date"]).select(
        "entry_id", "entity", "date", "business_unit", "account", "value", F.col("month_rank").cast("int")
    )


def assign_roles(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    """Tag each actuals row with its P&L role by exact account match (NULL: no role)."""
    return roles.tag(actuals).select("entry_id", "entity", "date", "business_unit", "account", "role", "value")


def unmapped_accounts(actuals: DataFrame, roles: AccountRoles) -> DataFrame:
    """Accounts that count nothing in the P&L because no role matches them.

    ``variant`` flags an account that equals a configured account once
    surrounding white space and letter case are ignored (``revenue``,
    ``Revenue ``, `` COGS``): most likely a typo that silently drops amounts.
    """
    normalized = F.lower(F.regexp_replace(F.col("account"), r"^\s+|\s+$", "")).alias("_normalized")
    known = roles.frame(actuals.sparkSession).select(normalized, F.lit(True).alias("_known")).distinct()
    per_account = actuals.groupBy("entity", "account").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("value").cast(SUM_TYPE).alias("value"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    unmapped = roles.tag(per_account).where(F.col("role").isNull()).select(*per_account.columns, normalized)
    return unmapped.join(known, "_normalized", "left").select(
        *per_account.columns, F.coalesce("_known", F.lit(False)).alias("variant")
    )
