"""Refresh an entity's report tables as each new workbook upload arrives.

The upload manifest is read as a stream of files. For each micro-batch,
``foreachBatch`` compares the arrivals with the registry of current
workbooks (newest ``uploaded_at``, then ``workbook_id``): an entity whose
current workbook changes gets all its outputs rebuilt from the new
workbook's cells and replaced, never appended; an older, late arrival
changes nothing. A workbook that fails validation becomes current, is
written to the quarantine table, and leaves the entity without report rows
until a valid upload arrives; the stream keeps going.

Tables are bucketed by entity (:mod:`ledgerloom.streaming.buckets`). The
registry is written last, so a batch replayed after a stop finds its
buckets either untouched or fully done and never loses or repeats a
workbook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.config import AccountRoles
from ledgerloom.operators import kpis
from ledgerloom.operators import pnl as pl
from ledgerloom.sources import workbooks as wb
from ledgerloom.sources.store import shared_dir
from ledgerloom.sources.tables import read_stream
from ledgerloom.streaming.buckets import (
    BATCH,
    BUCKET,
    bucket_of,
    live_rows,
    read_buckets,
    replace_entities,
    write_buckets,
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("workbook_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

OUTPUTS = ("quarantine", "actuals", "budget", "pnl", "unit_pnl", "kpis")


class WorkbookRefreshSink:
    """The ``foreachBatch`` function of the upload stream."""

    def __init__(self, cells: DataFrame, roles: AccountRoles, out_dir: str, buckets: int = 16):
        self.cells = cells
        self.roles = roles
        self.out = out_dir.rstrip("/")
        self.buckets = buckets

    def path(self, table: str) -> str:
        return f"{self.out}/{table}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.select("entity", "workbook_id", "uploaded_at").withColumn(
            BUCKET, bucket_of(F.col("entity"), self.buckets)
        ).checkpoint()
        touched = sorted(r[0] for r in arrivals.select(BUCKET).distinct().collect())
        registry = read_buckets(spark, self.path("registry"), REGISTRY_SCHEMA, touched)
        done: set[int] = set()
        if registry is not None:
            done = {r[0] for r in registry.where(F.col(BATCH) >= batch_id).select(BUCKET).distinct().collect()}
        todo = [b for b in touched if b not in done]
        if not todo:
            return
        before = (
            registry.where(F.col(BUCKET).isin(todo) & F.col("entity").isNotNull()).drop(BATCH)
            if registry is not None
            else spark.createDataFrame([], REGISTRY_SCHEMA).withColumn(BUCKET, F.lit(0))
        )
        candidates = before.withColumn("_old", F.lit(True)).unionByName(
            arrivals.where(F.col(BUCKET).isin(todo)).withColumn("_old", F.lit(False))
        )
        newest = Window.partitionBy("entity").orderBy(F.col("uploaded_at").desc(), F.col("workbook_id").desc(),
                                                      F.col("_old").desc())
        current = (
            candidates.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n").checkpoint()
        )
        changed = current.where(~F.col("_old")).select("entity", "workbook_id", BUCKET)
        self.rebuild(spark, changed, todo, batch_id)
        write_buckets(spark, current.drop("_old"), self.path("registry"), REGISTRY_SCHEMA, todo, batch_id)

    def rebuild(self, spark: SparkSession, changed: DataFrame, todo: list[int], batch_id: int) -> None:
        """Recompute every output of the changed entities from their new workbooks and replace them."""
        books = changed.select("workbook_id", "entity")
        cells = self.cells.join(books.select("workbook_id"), "workbook_id", "left_semi")
        issues = wb.workbook_validation(cells, books).checkpoint()
        valid = wb.valid_workbooks(books, issues).select("workbook_id")
        actuals = wb.workbook_actuals_load(cells, books, issues).join(valid, "workbook_id", "left_semi").checkpoint()
        budget = wb.workbook_budget_load(cells, books, issues).join(valid, "workbook_id", "left_semi")
        pnl = pl.pnl_by_month(actuals, self.roles)
        unit_pnl = pl.pnl_by_unit(actuals, self.roles)
        history = kpis.kpi_history(pnl, kpis.annual_revenue_budget(budget, self.roles))
        tables = {
            "quarantine": issues,
            "actuals": actuals,
            "budget": budget,
            "pnl": pnl,
            "unit_pnl": unit_pnl,
            "kpis": history,
        }
        for name in OUTPUTS:
            rows = tables[name].withColumn(BUCKET, bucket_of(F.col("entity"), self.buckets))
            replace_entities(spark, self.path(name), rows, changed, todo, batch_id)


def start_workbook_stream(spark: SparkSession, manifest_source: str, cells: DataFrame, roles: AccountRoles,
                          out_dir: str, files_per_trigger: int = 1, available_now: bool = True,
                          buckets: int = 16) -> StreamingQuery:
    """Start the upload stream from ``manifest_source`` into ``out_dir`` (which also holds the checkpoint)."""
    shared_dir(spark)
    uploads = read_stream(spark, manifest_source, "workbook_files", files_per_trigger)
    writer = (
        uploads.writeStream.foreachBatch(WorkbookRefreshSink(cells, roles, out_dir, buckets))
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_table(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One output table of the upload stream."""
    table = read_buckets(spark, f"{out_dir.rstrip('/')}/{name}", schema)
    return spark.createDataFrame([], schema) if table is None else live_rows(table)


def stream_latest_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each entity's KPI record at its latest month, as kept by the upload stream."""
    from ledgerloom.streaming.ledger import KPI_SCHEMA

    return kpis.kpi_snapshot(stream_table(spark, out_dir, "kpis", KPI_SCHEMA))
