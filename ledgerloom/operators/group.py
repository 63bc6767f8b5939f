"""Views across entities: the consolidated P&L, peer rankings, and what moved each entity's EBITDA."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import REVENUE, AccountRoles
from ledgerloom.functions.formatting import growth, ratio
from ledgerloom.operators.pnl import SUM_TYPE

AMOUNTS = ("revenue", "cogs", "gross_profit", "opex", "ebitda")


def group_consolidated_pnl(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """The monthly P&L of all entities together (level ``group``) and of each country (level ``country``).

    Entities without a country share one country row with a NULL country.
    ``rev_yoy_like`` compares only entities that reported both this month and the
    same month a year earlier, so new and departed entities don't count as growth.
    """
    month_number = F.year("date") * 12 + F.month("date")
    year_ago = Window.partitionBy("entity").orderBy(month_number).rangeBetween(-12, -12)
    rows = pnl.select("entity", "date", *AMOUNTS, F.sum("revenue").over(year_ago).alias("_before"))
    rows = rows.join(entities.select("entity", "country"), "entity", "left")
    like = F.when(F.col("_before").isNotNull(), F.col("revenue"))
    sums = rows.groupingSets([[F.col("date")], [F.col("date"), F.col("country")]], "date", "country").agg(
        F.when(F.grouping("country") == 1, "group").otherwise("country").alias("level"),
        F.count(F.lit(1)).alias("n_entities"),
        *[F.sum(name).cast(SUM_TYPE).alias(name) for name in AMOUNTS],
        growth(F.sum(like), F.sum("_before")).alias("rev_yoy_like"))
    return sums.select(
        "level", "country", "date", "n_entities", *AMOUNTS,
        ratio(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
        ratio(F.col("ebitda"), F.col("revenue")).alias("ebitda_margin"),
        "rev_yoy_like")


def ebitda_change_drivers(balances: DataFrame, roles: AccountRoles) -> DataFrame:
    """What each unit and account did to an entity's EBITDA since its previous reported month.

    Every balance counts for its own month and, as the earlier value, for the
    entity's next one; so both months meet in one aggregation instead of a join of
    the ledger with itself. Months count as reported even if only accounts without
    a role have balances. The effects of a month add up to its change in EBITDA.
    """
    day = F.unix_date("date")
    by_day = Window.partitionBy("entity").orderBy(day)
    dated = balances.select(
        "entity", "date", "business_unit", "account", "value",
        F.max("date").over(by_day.rangeBetween(Window.unboundedPreceding, -1)).alias("_previous"),
        F.min("date").over(by_day.rangeBetween(1, Window.unboundedFollowing)).alias("_next"))
    zero = F.lit(0).cast(SUM_TYPE)
    value = F.col("value").cast(SUM_TYPE)

    def use(date: Column, previous: Column, now: Column, before: Column) -> Column:
        return F.struct(date.alias("date"), previous.alias("previous_date"), now.alias("value"), before.alias("previous_value"))

    uses = F.array(use(F.col("date"), F.col("_previous"), value, zero), use(F.col("_next"), F.col("date"), zero, value))
    tagged = roles.tag(dated).where(F.col("role").isNotNull())
    sums = (tagged.select("entity", "business_unit", "account", "role", F.inline(uses))
            .where(F.col("date").isNotNull() & F.col("previous_date").isNotNull())
            .groupBy("entity", "date", "previous_date", "business_unit", "account", "role")
            .agg(F.sum("value").cast(SUM_TYPE).alias("value"), F.sum("previous_value").cast(SUM_TYPE).alias("previous_value")))
    rise = F.col("value") - F.col("previous_value")
    return sums.select("entity", "date", "previous_date", "business_unit", "account", "value", "previous_value",
                       F.when(F.col("role") == REVENUE, rise).otherwise(-rise).cast(SUM_TYPE).alias("effect"))


def entity_peer_ranking(history: DataFrame, entities: DataFrame) -> DataFrame:
    """Each entity's rank and percentile on revenue growth and EBITDA margin within its country, per month.

    Only entities that have the measure are peers. The highest value has rank 1 and
    equal values share a rank; the percentile is the share of other peers below.
    Without a measure or country both are NULL, and without other peers the percentile is.
    """
    peers = Window.partitionBy("country", "month")

    def standing(measure: str, name: str) -> list[Column]:
        known = F.col(measure).isNotNull() & F.col("country").isNotNull()
        below = F.rank().over(peers.orderBy(F.col(measure).asc_nulls_last())) - 1
        others = F.count(measure).over(peers) - 1
        return [F.when(known, F.rank().over(peers.orderBy(F.col(measure).desc_nulls_last()))).alias(f"{name}_rank"),
                F.when(known, ratio(below, others)).alias(f"{name}_percentile")]

    rows = history.select("entity", "month", "rev_yoy", "ebitda_margin").join(
        entities.select("entity", "country"), "entity", "left")
    return rows.select("entity", "month", "country", "rev_yoy", *standing("rev_yoy", "growth"),
                       "ebitda_margin", *standing("ebitda_margin", "margin"))
