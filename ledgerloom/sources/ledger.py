"""Current state of re-delivered rows: ledger postings and budget lines.

Ledger postings arrive more than once: exact copies, and corrections that
carry the same ``entry_id`` with a later ``loaded_at``. Budget lines are
restated by later submissions. Both reduce to "latest version per key".

The reduction is a ``row_number() == 1`` window per key. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so copies and superseded
versions are dropped map-side; keys are small (one posting), so no task ever
holds a whole entity. Only the columns a caller asks for are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.months import first_of_month
from ledgerloom.sources.store import finished_writes, new_write

LEDGER_COLUMNS = [
    "entry_id",
    "entity",
    "business_unit",
    "account",
    "posting_date",
    "amount",
    "memo",
    "loaded_at",
]

# Columns the P&L needs; the free-text memo is never shuffled for it.
ACTUALS_SOURCE_COLUMNS = ["entry_id", "entity", "business_unit", "account", "posting_date", "amount", "loaded_at"]

BUDGET_KEYS = ["entity", "business_unit", "account"]


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in ``order`` (NULL keys form their own group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def ledger_current_state(delivered: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``entry_id``: its latest delivered version, columns unchanged.

    Exact copies share ``(entry_id, loaded_at)`` and are identical, so which
    copy wins does not matter. The result does not depend on row order,
    partitioning or how often the same rows are merged.
    """
    cols = list(columns or LEDGER_COLUMNS)
    for needed in ("entry_id", "loaded_at"):
        if needed not in cols:
            cols.append(needed)
    return latest_by_key(delivered.select(*cols), ["entry_id"], [F.col("loaded_at").desc()])


def ledger_actuals(current: DataFrame) -> DataFrame:
    """Current postings as actuals: reporting month and amount with NULL as 0."""
    return current.select(
        "entry_id",
        "entity",
        first_of_month(F.col("posting_date")).alias("date"),
        "business_unit",
        "account",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,4)")).alias("value"),
    )


def actuals_from_ledger(delivered: DataFrame) -> DataFrame:
    """Delivered ledger rows -> current actuals, shuffling only the columns the P&L needs."""
    return ledger_actuals(ledger_current_state(delivered, ACTUALS_SOURCE_COLUMNS))


def budget_current(lines: DataFrame) -> DataFrame:
    """Latest submitted budget per (entity, business_unit, account).

    The greatest ``submitted_at`` wins, ties to the greatest ``budget_id``. A
    blank budget in the latest submission stays blank; it does not fall back
    to an earlier amount.
    """
    return latest_by_key(
        lines.select("entity", "business_unit", "account", "budget", "submitted_at", "budget_id"),
        BUDGET_KEYS,
        [F.col("submitted_at").desc(), F.col("budget_id").desc()],
    )


def upsert_latest(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Merge ``incoming`` rows into the current-state table at ``path`` and return the table.

    A late older version never replaces a newer one, and re-running the same
    merge gives the same table. The result is a new write of the table, which
    readers see only when it is complete.
    """
    done = finished_writes(spark, path)
    if done:
        incoming = spark.read.schema(incoming.schema).parquet(f"{path}/write={done[-1]}").unionByName(incoming)
    target = new_write(spark, path)
    latest_by_key(incoming, keys, order).write.parquet(target)
    return spark.read.schema(incoming.schema).parquet(target)


def upsert_ledger(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """Upsert delivered ledger rows into the current-state table keyed by ``entry_id``."""
    return upsert_latest(
        spark, delivered.select(*LEDGER_COLUMNS), path, ["entry_id"], [F.col("loaded_at").desc()]
    )


def upsert_budget(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Upsert budget lines into the current budget table keyed by entity, unit and account."""
    return upsert_latest(
        spark,
        lines.select("entity", "business_unit", "account", "budget", "submitted_at", "budget_id"),
        path,
        BUDGET_KEYS,
        [F.col("submitted_at").desc(), F.col("budget_id").desc()],
    )
