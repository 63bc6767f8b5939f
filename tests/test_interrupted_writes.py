"""Updated tables survive a job that stops in the middle of a write."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.amounts import coerce_amount
from ledgerloom.functions.months import parse_month_label
from ledgerloom.sources.ledger import upsert_latest
from ledgerloom.streaming.buckets import BUCKET, bucket_of, live_rows, merge_additive, read_buckets

SCHEMA = T.StructType([T.StructField("entity", T.StringType()), T.StructField("value", T.LongType()), T.StructField("n", T.LongType())])


def stop_half_way(table):
    """Leave what a stopped job leaves: a folder with a part of its files and no mark of success."""
    folder = os.path.join(table, "write=2", "_bucket=0")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.parquet"), "wb") as file:
        file.write(b"cut short")


def test_balance_survives_a_stopped_write(spark, scratch_dir):
    table = f"{scratch_dir}/balances"

    def add(amount, batch):
        deltas = spark.createDataFrame([("A", amount, 1)], SCHEMA).withColumn(BUCKET, bucket_of(F.col("entity"), 1))
        merge_additive(spark, table, SCHEMA, ["entity"], deltas, [0], batch)
        return [row.value for row in live_rows(read_buckets(spark, table, SCHEMA)).collect()]

    assert add(100, 1) == [100]
    stop_half_way(table)
    assert add(5, 2) == [105]
    assert add(5, 2) == [105]  # the same batch once more


def test_upsert_survives_a_stopped_write(spark, scratch_dir):
    table = f"{scratch_dir}/state"
    rows = lambda *values: spark.createDataFrame(values, "id long, version long")
    merge = lambda frame: upsert_latest(spark, frame, table, ["id"], [F.col("version").desc()])
    merge(rows((1, 1), (2, 5)))
    stop_half_way(table)
    assert sorted(map(tuple, merge(rows((1, 2), (2, 4), (3, 1))).collect())) == [(1, 2), (2, 5), (3, 1)]


def test_a_line_break_after_a_number_or_month_is_no_match(spark):
    row = spark.createDataFrame([("1200\n", "Jan/24\n")], "amount string, label string").select(
        coerce_amount(F.col("amount")), parse_month_label(F.col("label"))).first()
    assert (float(row[0]), row[1]) == (0.0, None)
