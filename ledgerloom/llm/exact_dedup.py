"""Exact deduplication: a two-pass Bloom filter finds the few rows worth shuffling.

The first pass counts how many texts hit each slot of a filter of fixed size;
slots hit at least twice are kept as bitmaps. In the second pass a text all of
whose slots were hit twice may have a copy and goes on to an exact grouping by
SHA-256. Every other text is certainly unique and passes straight through.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import written

FILTER_BITS = 2**26
PROBES = 2


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slots(digest: str, bits: int) -> list[Column]:
    """The filter slots of a hexadecimal digest, each taken from other digits."""
    return [F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("long") % bits for k in range(PROBES)]


def bitmaps(slots: DataFrame) -> DataFrame:
    """(bucket, bitmap) with the bit of every value of the column ``slot`` set."""
    return slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap"))


def is_set(bitmap: Column, slot: Column) -> Column:
    """Whether the slot's bit is set in its bucket's bitmap; false without a bitmap."""
    place = F.call_function("bitmap_bit_position", slot)
    byte = F.conv(F.hex(F.substring(bitmap, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """Which row of each group of equal texts stays: one row per input row.

    Texts are equal if they match after white space is normalised; null counts
    as empty. Of equal texts the row with the smallest id stays (a null id comes
    last, and of rows that repeat an id one stays). Columns: the id, keep_id,
    group_size, kept, text_sha256. The filter takes ``filter_bits`` / 8 bytes
    in each task whatever the input size; a fuller filter only sends more rows
    through the exact grouping.
    """
    digests = written(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "exact_dedup",
    )
    slots = digests.select(F.explode(F.array(*_slots("text_sha256", filter_bits))).alias("slot"))
    twice = written(bitmaps(slots.groupBy("slot").count().where("count > 1")), "exact_dedup_filter")
    tested = digests
    for k, slot in enumerate(_slots("text_sha256", filter_bits)):
        part = F.broadcast(twice.select(F.col("bucket").alias(f"bucket{k}"), F.col("bitmap").alias(f"bitmap{k}")))
        tested = tested.withColumn(f"slot{k}", slot).join(
            part, F.call_function("bitmap_bucket_number", F.col(f"slot{k}")) == F.col(f"bucket{k}"), "left")
    hit = F.lit(True)
    for k in range(PROBES):
        hit = hit & is_set(F.col(f"bitmap{k}"), F.col(f"slot{k}"))
    tested = tested.select("doc_id", "text_sha256", "row", hit.alias("maybe_repeated"))

    unique = tested.where("NOT maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = tested.where("maybe_repeated")
    groups = maybe.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
    )
    grouped = maybe.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)
