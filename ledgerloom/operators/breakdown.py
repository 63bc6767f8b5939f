"""Account-level views of the P&L: the OpEx mix and budget against actuals per account.

Both start from the monthly balances (entity x month x unit x account), so
they cost one pass over the reduced table; each P&L row is repeated for every
account that the account-role configuration lists for the role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import OPEX, ROLES, AccountRoles
from ledgerloom.functions.formatting import ratio

SUM_TYPE = "decimal(38,4)"


def _with_accounts(rows: DataFrame, roles: AccountRoles, of: Sequence[str]) -> DataFrame:
    """Each row once for every account that has one of the roles ``of``."""
    accounts = roles.frame(rows.sparkSession).select("role", "account")
    return rows.withColumn("role", F.explode(F.array(*map(F.lit, of)))).join(accounts, "role").drop("role")


def opex_breakdown_history(balances: DataFrame, pnl: DataFrame, roles: AccountRoles) -> DataFrame:
    """Each OpEx account's amount per entity and month, as a share of revenue and of OpEx.

    One row per P&L month and configured OpEx account (0 when the month has
    none of it); shares are NULL when revenue, respectively OpEx, is 0.
    """
    sums = balances.groupBy("entity", "date", "account").agg(F.sum("value").cast(SUM_TYPE).alias("amount"))
    grid = _with_accounts(pnl.select("entity", "date", "revenue", "opex"), roles, [OPEX])
    joined = grid.join(sums, ["entity", "date", "account"], "left").withColumn(
        "amount", F.coalesce(F.col("amount"), F.lit(0).cast(SUM_TYPE))
    )
    return joined.select(
        "entity",
        "date",
        "account",
        "amount",
        ratio(F.col("amount"), F.col("revenue")).alias("share_of_revenue"),
        ratio(F.col("amount"), F.col("opex")).alias("share_of_opex"),
    )


def budget_vs_actual_by_account(balances: DataFrame, pnl: DataFrame, current_budget: DataFrame,
                                roles: AccountRoles) -> DataFrame:
    """Year-to-date actuals of every role account against its prorated company budget.

    One row per P&L month and configured account. The budget of an account
    is the sum of its current budget lines over all units (blank lines
    skipped, 0 if none), prorated by the months reported so far in the year,
    as for revenue in the KPI record.
    """
    ytd = Window.partitionBy("entity", F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    months = pnl.select("entity", "date", F.count(F.lit(1)).over(ytd).alias("n_ytd"))
    monthly = balances.groupBy("entity", "date", "account").agg(F.sum("value").alias("_actual"))
    grid = _with_accounts(months, roles, ROLES).join(monthly, ["entity", "date", "account"], "left")
    by_account_ytd = (
        Window.partitionBy("entity", "account", F.year("date")).orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = current_budget.groupBy("entity", "account").agg(F.sum("budget").alias("_budget"))
    staged = grid.withColumn(
        "ytd_actual", F.coalesce(F.sum("_actual").over(by_account_ytd), F.lit(0)).cast(SUM_TYPE)
    ).join(budget, ["entity", "account"], "left")
    annual = F.coalesce(F.col("_budget"), F.lit(0)).cast(SUM_TYPE)
    prorated = annual.cast("double") * F.col("n_ytd") / F.lit(12.0)
    return staged.select(
        "entity",
        "date",
        "account",
        "ytd_actual",
        annual.alias("annual_budget"),
        prorated.alias("prorated_budget"),
        (ratio(F.col("ytd_actual"), prorated) - F.lit(1.0)).alias("variance"),
    )
