"""Ledger data quality, late postings and restatements.

Re-delivered rows, corrections and rows that arrive months after close are
facts of a live ledger. These operators measure them, and rebuild the P&L as
it was known at any load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import AccountRoles
from ledgerloom.functions.months import first_of_month, months_between_dates
from ledgerloom.operators.pnl import pnl_by_month
from ledgerloom.sources.ledger import ACTUALS_SOURCE_COLUMNS, latest_by_key, ledger_actuals, ledger_current_state

SUM_TYPE = "decimal(38,4)"

MICROS_PER_DAY = 86_400_000_000


def duplicate_entries_report(delivered: DataFrame) -> DataFrame:
    """Postings delivered more than once: exact re-deliveries and corrections.

    First and last amounts are those of the earliest and latest versions;
    the entity is that of the latest version.
    """
    return (
        delivered.groupBy("entry_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("amount", "loaded_at").alias("first_amount"),
            F.max_by("amount", "loaded_at").alias("last_amount"),
            F.max_by("entity", "loaded_at").alias("entity"),
        )
        .where(F.col("n_rows") > 1)
        .select("entry_id", "entity", "n_rows", "n_versions", "first_loaded_at", "last_loaded_at",
                "first_amount", "last_amount")
    )


def late_postings(current: DataFrame, close_days: int = 15) -> DataFrame:
    """Per entity and month: postings that arrived after the month's close, and their amount.

    A posting is late when it was loaded after midnight UTC at the start of
    the next month plus ``close_days`` days. Times are compared as absolute
    instants (microseconds since the epoch), so the session time zone does
    not matter.
    """
    month = first_of_month(F.col("posting_date"))
    next_start = F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(MICROS_PER_DAY)
    delay = F.unix_micros(F.col("loaded_at")) - next_start
    late = delay > F.lit(close_days * MICROS_PER_DAY)
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,4)"))
    return (
        current.select("entity", month.alias("month"), late.alias("_late"), amount.alias("_amount"),
                       F.floor(delay / F.lit(MICROS_PER_DAY)).cast("long").alias("_delay_days"))
        .groupBy("entity", "month")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("n_late"),
            F.coalesce(F.sum(F.when(F.col("_late"), F.col("_amount"))), F.lit(0)).cast(SUM_TYPE).alias("late_amount"),
            F.max("_delay_days").alias("max_delay_days"),
        )
    )


def ledger_quality_summary(delivered: DataFrame, roles: AccountRoles) -> DataFrame:
    """Per entity: copies, corrections, NULLs, unmapped accounts and missing months.

    Delivery statistics are computed per (entity, entry_id, loaded_at)
    with map-side partial aggregation, so even a posting re-delivered
    millions of times collapses to one row per task before any shuffle, and
    the hot entity is spread over many tasks by its postings; per-entity
    totals are then small partial aggregates. The versions of a posting are
    numbered in order rather than grouped, so that no task holds a second
    table of all its postings.
    """
    versions = delivered.groupBy("entity", "entry_id", "loaded_at").agg(F.count(F.lit(1)).alias("_copies"))
    numbered = versions.withColumn(
        "_version", F.row_number().over(Window.partitionBy("entry_id", "entity").orderBy("loaded_at")))
    delivery = numbered.groupBy("entity").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count_if(F.col("_version") == 1).alias("n_entries"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_exact_copies"),
        F.count_if(F.col("_version") == 2).alias("n_corrected"),
    )
    # Only whether amount and unit are there matters, so their values are not moved.
    facts = delivered.select("entry_id", "loaded_at", "entity", "account", first_of_month(F.col("posting_date")).alias("month"),
                             F.col("amount").isNull().alias("no_amount"), F.col("business_unit").isNull().alias("no_unit"))
    current = latest_by_key(facts, ["entry_id"], [F.col("loaded_at").desc()])
    per_account = current.groupBy("entity", "account", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("no_amount").alias("n_null_amount"),
        F.count_if("no_unit").alias("n_null_unit"),
    )
    state = roles.tag(per_account).groupBy("entity").agg(
        F.sum("n_null_amount").alias("n_null_amount"),
        F.sum("n_null_unit").alias("n_null_unit"),
        F.sum(F.when(F.col("role").isNull(), F.col("n"))).alias("n_unmapped"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("n_months"),
    )
    span = months_between_dates(F.col("last_month"), F.col("first_month")) + 1
    # An entity whose postings have all moved to others was delivered rows but has no current ones.
    counted = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return delivery.join(state, "entity", "left").select(
        "entity",
        "n_rows",
        "n_entries",
        "n_exact_copies",
        "n_corrected",
        counted("n_null_amount"),
        counted("n_null_unit"),
        counted("n_unmapped"),
        "first_month",
        "last_month",
        counted("n_months"),
        F.coalesce(span - F.col("n_months"), F.lit(0)).cast("long").alias("n_missing_months"),
    )


def pnl_as_known_at(delivered: DataFrame, roles: AccountRoles, as_of) -> DataFrame:
    """The monthly company P&L as it was known at ``as_of``: rows loaded by then only.

    The load-time filter reaches the Parquet scan, so later files' row
    groups are skipped.
    """
    known = delivered.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp"))
    return pnl_by_month(ledger_actuals(ledger_current_state(known, ACTUALS_SOURCE_COLUMNS)), roles)


def pnl_before_after(delivered: DataFrame, roles: AccountRoles, t1, t2) -> DataFrame:
    """Monthly P&L as known at ``t1`` and at ``t2`` (column ``side``), in one pass.

    One exchange on ``entry_id`` finds, per posting, both the latest version
    loaded by ``t1`` and the latest loaded by ``t2``.
    """
    cols = [c for c in ACTUALS_SOURCE_COLUMNS if c != "entry_id"]
    row = F.struct(*[F.col(c) for c in cols])
    t1c, t2c = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    versions = (
        delivered.where(F.col("loaded_at") <= t2c)
        .groupBy("entry_id")
        .agg(
            F.max_by(row, F.when(F.col("loaded_at") <= t1c, F.col("loaded_at"))).alias("before"),
            F.max_by(row, F.col("loaded_at")).alias("after"),
        )
    )
    sides = versions.select(
        "entry_id",
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("side"), F.col("before").alias("v")),
                F.struct(F.lit("after").alias("side"), F.col("after").alias("v")),
            )
        ),
    ).where(F.col("v").isNotNull())
    current = sides.select("side", "entry_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    tagged = current.select(
        "side",
        "entity",
        first_of_month(F.col("posting_date")).alias("date"),
        "business_unit",
        "account",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,4)")).alias("value"),
    )
    return pnl_by_month(tagged, roles, keys=("side", "entity"))


def restatement_diff(delivered: DataFrame, roles: AccountRoles, t1, t2) -> DataFrame:
    """Entity months whose P&L changed between load cut-offs ``t1`` and ``t2``.

    A month absent on one side counts as changed; its amounts there are NULL,
    and the changes treat the absent side as 0.
    """
    both = pnl_before_after(delivered, roles, t1, t2)
    measures = ["revenue", "cogs", "opex", "ebitda"]
    before = both.where(F.col("side") == "before").select(
        "entity", "date", F.lit(True).alias("_b"), *[F.col(m).alias(f"{m}_before") for m in measures]
    )
    after = both.where(F.col("side") == "after").select(
        "entity", "date", F.lit(True).alias("_a"), *[F.col(m).alias(f"{m}_after") for m in measures]
    )
    joined = before.join(after, ["entity", "date"], "full_outer")
    changed = F.col("_b").isNull() | F.col("_a").isNull()
    for m in measures:
        changed = changed | (F.col(f"{m}_before") != F.col(f"{m}_after"))
    zero = F.lit(0).cast(SUM_TYPE)
    return joined.where(changed).select(
        "entity",
        "date",
        "revenue_before",
        "revenue_after",
        "ebitda_before",
        "ebitda_after",
        (F.coalesce(F.col("revenue_after"), zero) - F.coalesce(F.col("revenue_before"), zero))
        .cast(SUM_TYPE).alias("revenue_change"),
        (F.coalesce(F.col("ebitda_after"), zero) - F.coalesce(F.col("ebitda_before"), zero))
        .cast(SUM_TYPE).alias("ebitda_change"),
    )
