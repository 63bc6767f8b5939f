"""Repeated passages across documents, found by looking up every window of words.

A window of ``WINDOW_WORDS`` words repeats if it stands earlier in the corpus too
(a smaller document id, or further up in the same document). The texts are
indexed in blocks that they delimit themselves: among the ``ANCHOR_WORDS``-word
groups of each window the one with the smallest hash is the window's anchor, and
consecutive windows with one anchor form a block. Equal passages have equal
anchors, so all places a block could be copied from meet under one key. A block
that occurs earlier as a whole is a repeat at once; of other blocks each window
is looked up by itself. Repeats that touch join to the duplicate spans, whose
words may come from different places.

Most anchors of natural text occur once. A first pass over the texts finds out
which may occur again, and only blocks with those are moved and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import mixed, run_hashes, span_hashes, text_slices, word_bounds

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
CHUNK_BLOCKS = 500_000
FILTER_BITS = 28
BLOCKS = "anchor long, doc_id long, start int, windows array<long>, size int, copied boolean"


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def blocks(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of the texts whose words start at ``firsts``: anchor, content, first window, count, and all window hashes."""
    windows = run_hashes(hashes, WINDOW_WORDS)
    if not len(windows):
        return (*(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 2, windows)
    text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(text_of[: len(windows)] == text_of[WINDOW_WORDS - 1 :])
    anchors = lowest(run_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)[at]
    begins = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1)])[: len(at)])
    counts = np.diff(np.append(begins, len(at)))
    place = np.arange(len(at)) - np.repeat(begins, counts)
    terms = mixed(windows[at] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    content = np.add.reduceat(terms, begins) if len(begins) else np.zeros(0, np.uint64)
    return anchors[begins], content, at[begins], counts, windows


def _first_copies(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each block is the earliest among the equal ones given."""
    order = np.lexsort((start, doc, content, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    again = (doc[order][1:] == doc[order][:-1]) & (start[order][1:] == start[order][:-1])
    group = np.cumsum(np.concatenate([[True], ~same])[: len(order)])
    # Rows that repeat a document are in the same place, not copies of each other.
    moved = np.cumsum(np.concatenate([[False], ~again])[: len(order)])
    heads = np.flatnonzero(np.concatenate([[True], ~same])[: len(order)])
    first = np.empty(len(order), bool)
    first[order] = moved == moved[heads][group - 1]
    return first


def _inside(at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of all windows of the blocks given by first window and count."""
    return np.repeat(at - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def shared_anchors(texts: DataFrame) -> np.ndarray:
    """One bit for each value of an anchor's last ``FILTER_BITS`` bits: whether blocks with it can repeat anything.

    It is set where several blocks have the value, or a block has one window twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emit() -> pa.RecordBatch:
            places, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(places >> 15), pa.array(places & 32_767), pa.array(times > 1)], ["part", "bit", "many"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                starts, ends, firsts = word_bounds(data, offsets)
                anchor, _, at, counts, windows = blocks(span_hashes(data, starts, ends), firsts)
                again = np.ones(counts.sum(), bool)
                again[np.unique(windows[_inside(at, counts)], return_index=True)[1]] = False
                found = np.concatenate([anchor, np.repeat(anchor, counts)[again]])
                held.append((found & np.uint64(2**FILTER_BITS - 1)).astype(np.int32))
                size += len(found)
                if size >= CHUNK_BLOCKS:
                    yield emit()
                    size = 0
        if size:
            yield emit()

    parts = (texts.mapInArrow(run, "part int, bit int, many boolean").repartition("part")
             .groupBy("part", "bit").agg(((F.count("*") > 1) | F.bool_or("many")).alias("shared")).where("shared")
             .groupBy("part").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits")).collect())
    out = np.zeros((2**FILTER_BITS // 32_768, 4_096), np.uint8)
    for part, bits in parts:
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def indexed_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The blocks of all texts, without those whose anchor occurs only once.

    Of equal blocks read by one task, only the earliest carries its windows; the
    others are copies whatever else the corpus holds and are spread by place, so
    that a passage shared by very many documents makes few rows with one key.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext.broadcast(shared_anchors(texts.select("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, held, size = context.value, [], 0

        def emit() -> pa.RecordBatch:
            anchor, content, doc, start, counts = (np.concatenate(x) for x in list(zip(*held))[:5])
            windows = np.concatenate([x[5] for x in held])
            held.clear()
            first = _first_copies(anchor, content, doc, start)
            anchor = np.where(first, anchor, mixed(doc.view(np.uint64) * np.uint64(31) + start.astype(np.uint64)))
            offsets = np.concatenate([[0], np.cumsum(np.where(first, counts, 0))]).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows[np.repeat(first, counts)])),
                pa.array(counts.astype(np.int32)), pa.array(~first)],
                ["anchor", "doc_id", "start", "windows", "size", "copied"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for lo, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, firsts = word_bounds(data, offsets)
                anchor, content, at, counts, windows = blocks(span_hashes(data, starts, ends), firsts)
                place = anchor & np.uint64(2**FILTER_BITS - 1)
                kept = (shared[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                anchor, content, at, counts = anchor[kept], content[kept], at[kept], counts[kept]
                if not len(at):
                    continue
                text_of = np.searchsorted(firsts, at, "right") - 1
                held.append((anchor, content, ids[text_of + lo], at - firsts[text_of], counts, windows[_inside(at, counts)].view(np.int64)))
                size += len(at)
                if size >= CHUNK_BLOCKS:
                    yield emit()
                    size = 0
        if size:
            yield emit()

    return texts.mapInArrow(run, BLOCKS)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): the word ranges (start, length) of each document that repeat earlier text; they may overlap."""
    # Within an anchor, blocks are equal if all their windows are.
    by_anchor = Window.partitionBy("anchor").orderBy("windows", "doc_id", "start")
    whole = Window.partitionBy("anchor", "windows").orderBy("doc_id", "start")
    group = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = indexed_blocks(docs, id_col, text_col).select(
        "*", (F.first("windows").over(group) != F.last("windows").over(group)).alias("varies"),
        ((F.first("doc_id").over(whole) != F.col("doc_id")) | (F.first("start").over(whole) != F.col("start"))).alias("later"))
    # A block copied as a whole needs no further look. The first of its kind may still share windows
    # with other blocks of its anchor, or repeat itself.
    as_whole = F.array(F.struct(F.col("start").alias("at"), (F.col("size") + WINDOW_WORDS - 1).alias("length"),
                                F.lit(None).cast("int").alias("window")))
    one_by_one = F.transform("windows", lambda w, k: F.struct(
        (F.col("start") + k).alias("at"), F.lit(WINDOW_WORDS).alias("length"), w.alias("window")))
    unsure = F.col("varies") | (F.size(F.array_distinct("windows")) < F.col("size"))
    looked_up = found.select(
        F.when(F.col("copied") | F.col("later"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")).alias("key"), "doc_id",
        F.inline(F.when(F.col("copied") | F.col("later"), as_whole).when(unsure, one_by_one)))
    same = Window.partitionBy("key", "window").orderBy("doc_id", "at")
    moved = (F.first("doc_id").over(same) != F.col("doc_id")) | (F.first("at").over(same) != F.col("at"))
    repeats = looked_up.select("*", moved.alias("again")).where("window IS NULL OR again")
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("at").alias("start"), "length")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every word out that a repeated window of ``WINDOW_WORDS`` words covers: one row per input row.

    Columns: doc_id, text (the kept words joined by single spaces), n_words,
    n_removed and factors, the (start, length) of each duplicate span. Windows
    are judged on the input, not on what is left of it. Null text has no words.
    Rows without an id neither lose words nor count as earlier text. An id
    stands for one text: rows that repeat it are no copies of each other.
    """
    spans = repeated_spans(docs, id_col, text_col).withColumnRenamed("doc_id", "of")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed, factors = [], [], [], []
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                content = data.tobytes()
                for row in range(lo, hi):
                    words = content[offsets[row - lo] : offsets[row - lo + 1]].split()
                    cover = np.zeros(len(words) + 1, np.int64)
                    if found := batch.column(2)[row].as_py():
                        ranges = np.array([(one["start"], one["start"] + one["length"]) for one in found])
                        np.add.at(cover, ranges[:, 0], 1)
                        np.add.at(cover, ranges[:, 1], -1)
                    stay = np.cumsum(cover[:-1]) == 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], stay, [True]]).astype(np.int8))).reshape(-1, 2)
                    kept.append(b" ".join([words[k] for k in np.flatnonzero(stay).tolist()]))
                    n_words.append(len(words))
                    n_removed.append(int((~stay).sum()))
                    factors.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(factors, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                ["doc_id", "text", "n_words", "n_removed", "factors"])

    joined = texts.join(spans, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, text binary, n_words long, n_removed long, "
                                  "factors array<struct<start: long, length: long>>").withColumn("text", F.col("text").cast("string"))
