"""Posting anomaly scores: how unusual each current posting is for its entity and unit.

Three components, each measured against the posting's own peers:

* **amount**: robust z-score ``|amount - median| / (1.4826 * MAD)`` within
  the (entity, unit, account) group, with median and MAD from mergeable
  quantile sketches (``percentile_approx``), so a hot group is summarized
  map-side instead of being gathered in one task;
* **account**: rarity ``-ln(share)`` of the posting's account among the
  (entity, unit)'s postings;
* **timing**: z-score of the load delay (days from the start of the month
  after the posting month to ``loaded_at``) within the (entity, unit).

A component is 0 when its peers show no spread; ``score`` is their sum.
There is deliberately no per-entity rank: ranking every posting of an
entity would sort the largest entity in one task. Take a top-k per entity
from the scores instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.months import first_of_month

ACCURACY = 10_000
MAD_SCALE = 1.4826
MICROS_PER_DAY = 86_400_000_000


def posting_anomaly_scores(current: DataFrame) -> DataFrame:
    """Score every current posting (NULL amounts count as 0)."""
    unit_keys = ["entity", "business_unit"]
    group_keys = [*unit_keys, "account"]
    month = first_of_month(F.col("posting_date"))
    delay = (
        F.unix_micros("loaded_at") - F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(MICROS_PER_DAY)
    ) / F.lit(float(MICROS_PER_DAY))
    rows = current.select(
        "entry_id", *group_keys, month.alias("date"),
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,4)")).cast("double").alias("amount"),
        delay.alias("delay_days"),
    )
    medians = rows.groupBy(*group_keys).agg(F.percentile_approx("amount", 0.5, ACCURACY).alias("_median"))
    spread = _null_safe_join(rows, medians, group_keys)
    mads = spread.groupBy(*group_keys).agg(
        F.first("_median").alias("_median"),
        F.percentile_approx(F.abs(F.col("amount") - F.col("_median")), 0.5, ACCURACY).alias("_mad"),
        F.count(F.lit(1)).alias("_n_account"),
    )
    units = rows.groupBy(*unit_keys).agg(
        F.count(F.lit(1)).alias("_n_unit"),
        F.avg("delay_days").alias("_delay_mean"),
        F.stddev_pop("delay_days").alias("_delay_std"),
    )
    scored = _null_safe_join(_null_safe_join(rows, mads, group_keys), units, unit_keys)
    amount_z = F.when(F.col("_mad") > 0, F.abs(F.col("amount") - F.col("_median")) / (F.lit(MAD_SCALE) * F.col("_mad")))
    rarity = -F.log(F.col("_n_account") / F.col("_n_unit"))
    timing_z = F.when(F.col("_delay_std") > 0, F.abs(F.col("delay_days") - F.col("_delay_mean")) / F.col("_delay_std"))
    out = scored.select(
        "entry_id",
        *group_keys,
        "date",
        "amount",
        F.coalesce(amount_z, F.lit(0.0)).alias("amount_score"),
        rarity.alias("account_score"),
        "delay_days",
        F.coalesce(timing_z, F.lit(0.0)).alias("timing_score"),
    )
    return out.withColumn("score", F.col("amount_score") + F.col("account_score") + F.col("timing_score"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where a NULL unit matches a NULL unit."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
