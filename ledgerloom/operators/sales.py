"""The management report over sales orders: monthly revenue per sales region and nation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.formatting import growth, ratio

# Prices are added as decimals, so totals don't depend on the order of rows.
PRICE_TYPE = "decimal(38,6)"


def _finite(column: str) -> Column:
    """The number as a decimal, NULL if it is NULL, NaN or infinite."""
    return F.when(F.abs(column) < float("inf"), F.col(column)).try_cast(PRICE_TYPE)


def _with_region(rows: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Add nation and region of each order's customer, NULL where customer or nation is unknown."""
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    homes = customers.select("c_custkey", "c_nationkey")
    return rows.join(homes, F.col("o_custkey") == F.col("c_custkey"), "left").join(
        places, F.col("c_nationkey") == F.col("n_nationkey"), "left")


def monthly_sales(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue per region, nation and month of all dated orders, whatever their status.

    A price that is NULL or not finite counts 0. Orders whose customer or nation is
    unknown have a NULL nation and region.
    """
    dated = orders.where(F.col("o_orderdate").isNotNull()).select(
        "o_custkey", F.trunc("o_orderdate", "month").alias("month"), F.coalesce(_finite("o_totalprice"), F.lit(0)).alias("price"))
    return _with_region(dated, customers, nations, regions).groupBy("region", "nation", "month").agg(
        F.sum("price").cast(PRICE_TYPE).alias("revenue"))


def sales_by_region(monthly: DataFrame) -> DataFrame:
    """Revenue per region and month with growth over reported months and the year to date."""
    by_month = Window.partitionBy("region").orderBy("month")
    this_year = Window.partitionBy("region", F.year("month")).orderBy("month")
    totals = monthly.groupBy("region", "month").agg(F.sum("revenue").cast(PRICE_TYPE).alias("revenue"))
    return totals.select(
        "region",
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        growth(F.col("revenue"), F.lag("revenue", 1).over(by_month)).alias("rev_mom"),
        growth(F.col("revenue"), F.lag("revenue", 12).over(by_month)).alias("rev_yoy"),
        F.sum("revenue").over(this_year).cast("double").alias("ytd_revenue"),
    )


def sales_price_volume_mix(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame,
                           regions: DataFrame) -> DataFrame:
    """Each region's yearly revenue change, split into volume, prices and product mix.

    Volume is what the change in total quantity is worth at last year's average
    price. Prices are what parts sold in both years brought above last year's price.
    The rest, new and dropped parts included, is mix. Lines need a dated order, a
    part, a price and a quantity above 0; a discount that is not finite counts 0.
    Sums per part serve their own year and the next one, so years meet in one
    aggregation and the lines are read once.
    """
    years = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    sold = lines.select(
        "l_orderkey", "l_partkey", _finite("l_quantity").cast("decimal(18,4)").alias("quantity"),
        (_finite("l_extendedprice").cast("decimal(18,4)") * (1 - F.coalesce(_finite("l_discount"), F.lit(0))).cast("decimal(12,6)"))
        .alias("revenue"),
    ).where("l_partkey IS NOT NULL AND quantity > 0 AND revenue IS NOT NULL")
    placed = _with_region(sold.join(years, F.col("l_orderkey") == F.col("o_orderkey")), customers, nations, regions)
    per_part = placed.groupBy("region", "year", "l_partkey").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))

    now, before = ([F.col(c) if own else F.lit(None).cast(per_part.schema[c].dataType) for c in ("quantity", "revenue")]
                   for own in (True, False))
    use = lambda year, q, r, q0, r0: F.struct(
        year.alias("in_year"), q.alias("q"), r.alias("r"), q0.alias("q0"), r0.alias("r0"))
    parts = per_part.select("region", "l_partkey", F.inline(F.array(
        use(F.col("year"), *now, *before), use(F.col("year") + 1, *before, *now))))
    both = parts.groupBy("region", "in_year", "l_partkey").agg(*[F.sum(c).alias(c) for c in ("q", "r", "q0", "r0")])
    at_old_price = F.col("q").cast("double") * ratio(F.col("r0"), F.col("q0"))
    totals = both.groupBy("region", F.col("in_year").alias("year")).agg(
        *[F.sum(c).cast("double").alias(c) for c in ("q", "r", "q0", "r0")],
        F.coalesce(F.sum(F.col("r").cast("double") - at_old_price), F.lit(0.0)).alias("price_effect"))
    volume = (F.col("q") - F.col("q0")) * F.col("r0") / F.col("q0")
    return totals.where("q IS NOT NULL AND q0 IS NOT NULL").select(
        "region", "year", F.col("r").alias("revenue"), F.col("r0").alias("previous_revenue"), volume.alias("volume_effect"),
        "price_effect", (F.col("r") - F.col("r0") - volume - F.col("price_effect")).alias("mix_effect"))
