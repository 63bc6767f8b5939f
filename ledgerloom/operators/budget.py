"""Budget drafts from trailing actuals, and comparison with submitted budgets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import REVENUE, AccountRoles
from ledgerloom.functions.formatting import ratio

SUM_TYPE = "decimal(38,4)"

BUDGET_KEYS = ["entity", "business_unit", "account"]


def _decimal_literal(x) -> F.Column:
    """An exact decimal literal typed to fit ``x`` (e.g. 1.05 -> DECIMAL(3,2))."""
    d = Decimal(str(x))
    _, digits, exponent = d.as_tuple()
    scale = max(-exponent, 0)
    precision = max(len(digits) + max(exponent, 0), scale + 1)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def budget_from_trailing(
    balances: DataFrame,
    roles: AccountRoles,
    n: int = 12,
    revenue_factor=Decimal("1.05"),
    other_factor=Decimal("0.98"),
) -> DataFrame:
    """Draft a full-year budget per unit and account from each entity's ``n`` latest months.

    The window is the entity's ``n`` latest reported months (fewer if it has
    fewer). Revenue accounts are scaled by ``revenue_factor``, all others by
    ``other_factor``, in exact decimal arithmetic, then rounded half-even to a
    whole number.
    """
    latest_first = Window.partitionBy("entity").orderBy(F.col("date").desc())
    trailing = (
        balances.withColumn("_rank", F.dense_rank().over(latest_first))
        .where(F.col("_rank") <= n)
        .groupBy(*BUDGET_KEYS)
        .agg(F.sum("value").cast(SUM_TYPE).alias("trailing_sum"))
    )
    scaled = F.when(F.col("role") == REVENUE, F.col("trailing_sum") * _decimal_literal(revenue_factor)).otherwise(
        F.col("trailing_sum") * _decimal_literal(other_factor)
    )
    return roles.tag(trailing).select(*trailing.columns, F.bround(scaled, 0).cast(SUM_TYPE).alias("budget"))


def budget_trailing_vs_submitted(current_budget: DataFrame, draft: DataFrame) -> DataFrame:
    """Submitted budget lines beside the trailing draft, line by line (full outer match).

    Keys match exactly; a NULL unit matches a NULL unit.
    """
    s = current_budget.select(*[F.col(k).alias(f"s_{k}") for k in BUDGET_KEYS], F.col("budget").alias("submitted"))
    d = draft.select(*[F.col(k).alias(f"d_{k}") for k in BUDGET_KEYS], F.col("budget").alias("draft"))
    cond = [F.col(f"s_{k}").eqNullSafe(F.col(f"d_{k}")) for k in BUDGET_KEYS]
    joined = s.join(d, cond, "full_outer")
    submitted = F.col("submitted").cast(SUM_TYPE)
    drafted = F.col("draft").cast(SUM_TYPE)
    return joined.select(
        *[F.coalesce(F.col(f"s_{k}"), F.col(f"d_{k}")).alias(k) for k in BUDGET_KEYS],
        submitted.alias("submitted"),
        drafted.alias("draft"),
        (submitted - drafted).cast(SUM_TYPE).alias("difference"),
        ratio(submitted, drafted).alias("ratio"),
    )
