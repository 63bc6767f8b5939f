"""Approximate distributions: posting amounts and margins across the group.

``percentile_approx`` keeps a mergeable quantile sketch per group, combined
map-side before the shuffle, so a group holding a third of all rows costs one
sketch per task instead of one task holding the group. With the default
accuracy the returned value's rank is within 1/10,000 of the group size of
the exact rank, and it is exact while a group fits the sketch uncompressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def posting_amount_percentiles(current: DataFrame) -> DataFrame:
    """p50, p90 and p99 of posting amounts per entity and account (exact count)."""
    return (
        current.where(F.col("amount").isNotNull())
        .groupBy("entity", "account")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], ACCURACY).alias("_q"),
        )
        .select("entity", "account", "n_entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def margin_distribution_approx(kpis: DataFrame) -> DataFrame:
    """p10, p50 and p90 of EBITDA margins across entities, per month."""
    return (
        kpis.where(F.col("ebitda_margin").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_entities"),
            F.percentile_approx(F.col("ebitda_margin"), [0.1, 0.5, 0.9], ACCURACY).alias("_q"),
        )
        .select("month", "n_entities", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )
