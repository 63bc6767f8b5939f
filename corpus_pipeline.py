"""From raw documents to training sequences in five stages.

Each stage takes (spark, docs, sf_dir) and all documents its predecessor kept,
and returns documents again; the last one returns packed sequences. ``docs`` has
the columns doc_id, text, lang, source and n_chars; further columns are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import line_dedup, mixing, ngram_join, packing, toxicity
from ledgerloom.llm.tables import table, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learning from the ``labels`` table."""
    weights = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), weights) < 0.5).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents share from all but the last of them."""
    docs = docs.select(COLUMNS)
    kept = line_dedup.LineIndex.build(docs).without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its 5-word shingles."""
    groups = ngram_join.similar_groups(docs, words=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources reach their target weights."""
    repeats = mixing.mix(docs).groupBy(F.col("doc_id").alias("of")).agg(F.max("repeats").alias("repeats"))
    mixed = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("of"))).where("repeats > 0")
    return mixed.withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what a stage returns is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
