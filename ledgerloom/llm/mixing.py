"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the total in proportion to its weight, but never
more than ``max_epochs`` times its own size. What a capped source can't take is
shared among the others by weight, until no target is above its cap. Whole
repetitions then take every document; the fractional one takes a seeded
selection of whole documents whose sizes add up to what is missing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from ledgerloom.llm.tables import written

GROUP_DOCUMENTS = 20_000
LAST_DOCUMENTS = 16


@pandas_udf(LongType())
def word_count(text: pd.Series) -> pd.Series:
    """Number of words of UTF-8 encoded texts; bytes split at ASCII white space only."""
    return text.map(lambda value: len(value.split()) if value is not None else 0).astype("int64")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size).

    Weights go to the sources in code point order, null last, over and over.
    Sources fill up in the order of cap over weight: the water level after
    capping the first k of them is what remains over the weights that remain,
    and a source is capped if the level without it would exceed its cap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source: these windows see the sources only, never the documents.
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", level)
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("open_level", F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level")))
                    .over(everything)["level"])
        .select("source", "source_size", "documents",
                F.when(F.col("capped"), F.col("cap")).otherwise(F.col("open_level") * F.col("weight")).alias("target"))
    )


def _repeat(rows: pd.DataFrame) -> pd.DataFrame:
    """Repetitions of each document of one group, whose total stays next to the source's rate.

    Documents are taken once more in seeded order, whatever their size, as long
    as they fit into what is missing. A few of the shortest wait until the end
    and even out the total.
    """
    rows = rows.sort_values(["order", "doc_id"], kind="stable")
    rate, sizes = rows["rate"].iloc[0], rows["size"].to_numpy()
    whole = int(np.floor(rate))
    missing = (rate - whole) * sizes.sum()
    extra = np.zeros(len(rows), np.int64)
    longest_first = np.argsort(-sizes, kind="stable")
    last = longest_first[len(rows) - min(LAST_DOCUMENTS, len(rows) // 10) :]
    for k in [*np.setdiff1d(np.arange(len(rows)), last), *last]:
        if max(1, sizes[k]) <= missing:
            extra[k] = 1
            missing -= sizes[k]
    # What is missing now is less than any document left; the shortest may still come closer.
    left = [k for k in longest_first if not extra[k] and sizes[k]]
    if left and missing > sizes[left[-1]] / 2:
        extra[left[-1]] = 1
    return rows.assign(repeats=whole + extra)[["doc_id", "source", "size", "source_size", "target", "repeats"]]


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix repeats each document: one row per input row.

    Columns: doc_id, source, size (words; null text has none), source_size,
    target (words of the source in the mix), repeats. Null sources form a source
    of their own. Reruns with the same seed give the same mix. A large source is
    dealt into groups of about ``GROUP_DOCUMENTS`` documents, each of which
    meets the source's rate by itself.
    """
    sizes = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                    word_count(F.col(text_col).cast("binary")).alias("size")),
        "mixing_sizes",
    )
    targets = source_targets(sizes, weights, max_epochs)
    order = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("size"))
    dealt = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("order", order)
        .withColumn("part", F.pmod("order", F.ceil(F.col("documents") / GROUP_DOCUMENTS)))
    )
    return dealt.groupBy("source", "part").applyInPandas(
        _repeat, "doc_id long, source string, size long, source_size long, target double, repeats long")
