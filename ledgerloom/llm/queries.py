"""Training-data jobs over the ``documents`` and ``pages`` tables of a folder.

Each job applies one operator to the whole table with production parameters and
returns compact columns (digests, lengths, labels) derived from its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    exact_dedup,
    fingerprints,
    katz,
    lexical_search,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    periodic_runs,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from ledgerloom.llm.tables import table
from ledgerloom.llm.url_filter import Rule
from ledgerloom.sources.store import job_dir

CRAWL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back and tell what each record holds."""
    path = job_dir(spark, "page_archives")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    records = warc.read_archives(spark, path).select(
        F.col("row_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to", "intact")
    stored = (records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("of"))
              .agg(F.max("payload_bytes").alias("stored_bytes")))
    return records.join(stored, F.col("payload_digest") == F.col("of"), "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to", "intact")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lay all documents out in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mixed = mixing.mix(table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                        "source", "repeats")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels, chosen by document id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    weights = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them with each other and the next document."""
    found = fingerprints.edited_fingerprints(table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("hashes")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        fingerprints.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take lines that at least three documents share out of all but the last of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = line_dedup.LineIndex.build(docs).without_repeats(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that a seventh of them, chosen by document id, is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, sf_dir, "documents")
    model = katz.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    scores = katz.score(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scores.withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the words of every 20-word window that stands earlier in the corpus too."""
    kept = substring_dedup.without_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their 4-word shingles, directly or through others."""
    groups = ngram_join.similar_groups(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest of them, and digests of all runs and of what is left without them."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.short")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def crawl_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return url_filter.judge(table(spark, sf_dir, "pages"), CRAWL_RULES)
