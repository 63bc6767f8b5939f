"""Bucketed report tables that a streaming sink updates in place.

Each table is partitioned by a hash bucket of the entity. A micro-batch
reads only the buckets its rows touch, merges, and writes those buckets anew
next to the old ones, so the cost of a batch follows the batch, not the table.
Readers take each bucket from the last finished write, so a stop in the middle
of a write loses nothing. Every rewritten bucket records the batch id that produced it
(``_batch``); a batch replayed after a failure skips buckets it already
applied, so additive merges never count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.store import new_write, newest_parts

BUCKET = "_bucket"
BATCH = "_batch"


def bucket_of(entity: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(entity), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, touched: Sequence[int] | None = None):
    """Rows of the table at ``path`` (declared ``schema`` plus bucket and batch), or None before the first write."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
    parts = newest_parts(spark, path, BUCKET)
    chosen = [part for bucket, part in parts.items() if touched is None or bucket in touched]
    if not chosen:
        return None
    return spark.read.option("basePath", path).schema(full).parquet(*chosen).select(full.fieldNames())


def live_rows(df: DataFrame) -> DataFrame:
    """Drop the per-bucket marker rows (their entity is NULL)."""
    return df.where(F.col("entity").isNotNull()).drop(BUCKET, BATCH)


def write_buckets(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType,
                  buckets: Sequence[int], batch_id: int) -> None:
    """Replace ``buckets`` of the table at ``path`` with ``rows`` (which carry ``_bucket``).

    A marker row per bucket records the batch and keeps an emptied bucket
    from keeping its old rows.
    """
    if not buckets:
        return
    markers = spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], BUCKET
    )
    out = (
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], BUCKET)
        .unionByName(markers)
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
    )
    (
        out.select(*[f.name for f in schema.fields], BATCH, BUCKET)
        .write.partitionBy(BUCKET)
        .parquet(new_write(spark, path))
    )


def merge_additive(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                   deltas: DataFrame, touched: Sequence[int], batch_id: int,
                   values: Sequence[str] = ("value",)) -> None:
    """Add signed ``deltas`` (keys, ``values``, ``n``) into the buckets they touch.

    Rows whose count drops to zero are removed. Buckets already carrying this
    batch id (or a later one) are left as they are.
    """
    existing = read_buckets(spark, path, schema, touched)
    done: set[int] = set()
    if existing is not None:
        done = {r[0] for r in existing.where(F.col(BATCH) >= batch_id).select(BUCKET).distinct().collect()}
    todo = [b for b in touched if b not in done]
    if not todo:
        return
    cols = [*keys, *values, "n", BUCKET]
    parts = [deltas.where(F.col(BUCKET).isin(todo)).select(*cols)]
    if existing is not None:
        parts.append(existing.where(F.col(BUCKET).isin(todo) & F.col("entity").isNotNull()).select(*cols))
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = (
        combined.groupBy(BUCKET, *keys)
        .agg(*[F.sum(v).alias(v) for v in values], F.sum("n").alias("n"))
        .where(F.col("n") != 0)
    )
    write_buckets(spark, merged, path, schema, todo, batch_id)


def replace_entities(spark: SparkSession, path: str, new_rows: DataFrame, changed: DataFrame,
                     todo: Sequence[int], batch_id: int) -> None:
    """Replace all rows of the ``changed`` entities in buckets ``todo`` with ``new_rows``.

    Rows of other entities in those buckets are kept. Replacing is
    idempotent, so a replayed batch rewrites the same buckets identically.
    """
    schema = T.StructType([f for f in new_rows.schema.fields if f.name != BUCKET])
    existing = read_buckets(spark, path, schema, todo)
    fresh = new_rows.where(F.col(BUCKET).isin(list(todo)))
    if existing is not None:
        kept = existing.where(F.col("entity").isNotNull()).join(changed.select("entity"), "entity", "left_anti")
        fresh = fresh.unionByName(kept.drop(BATCH))
    write_buckets(spark, fresh, path, schema, todo, batch_id)
