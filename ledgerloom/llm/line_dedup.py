"""Line deduplication that documents can join and leave.

The index is an exact table of references: one row for each distinct line key of
each document. Inserting documents adds rows, deleting them takes their rows
out again, so every decision can be undone. Keys that enough documents refer to
are also held in cuckoo filters, one per shard of the key space. A filter can
forget a key again, takes a fixed number of bytes, and lets each task rule out
most lines where they are read; only the lines that pass are looked up in the
exact table. A shard with more keys than its filter can hold lets every line pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import written
from ledgerloom.llm.words import TO_LOWER, mixed, span_hashes, text_slices, word_bounds

SHARD_BITS = 6
BUCKET_BITS = 14
SLOTS = 4
LONGEST_CHAIN = 500
FILTER_KEYS = int(0.9 * SLOTS * 2**BUCKET_BITS)


class CuckooFilter:
    """16-bit marks of keys in buckets of four, each key in one of two buckets."""

    def __init__(self, table: bytes | None = None):
        shape = (1 << BUCKET_BITS, SLOTS)
        self.table = np.zeros(shape, np.uint16) if table is None else np.frombuffer(table, np.uint16).reshape(shape).copy()

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marks and both buckets of keys; either bucket follows from the other and the mark."""
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys % np.uint64(65_535)).astype(np.uint16) + np.uint16(1)
        first = (mixed(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        return marks, first, first ^ CuckooFilter.step(marks)

    @staticmethod
    def step(marks: np.ndarray) -> np.ndarray:
        return (mixed(np.asarray(marks).astype(np.uint64)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false if there is no room for one of them."""
        table = self.table
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            free = next(((b, s) for b in buckets for s in range(SLOTS) if table[b, s] == 0), None)
            bucket = buckets[1]
            for turn in range(LONGEST_CHAIN):
                if free:
                    break
                slot = (turn + mark) % SLOTS  # push a mark out and move it to its other bucket
                mark, table[bucket, slot] = int(table[bucket, slot]), mark
                bucket = int(bucket ^ self.step(mark))
                free = next(((bucket, s) for s in range(SLOTS) if table[bucket, s] == 0), None)
            if not free:
                return False
            table[free] = mark
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted."""
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, a key for each (0: too short), and the index of each text's first line.

    A key stands for the line without white space at its ends and in ASCII lower case.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    firsts = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    ends = np.append(starts[1:], len(data)) - 1
    ends[firsts[1:] - 1] = offsets[1:]  # the last line of a text has no line feed
    word_starts, word_ends, _ = word_bounds(data, offsets)
    left, right = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = np.flatnonzero(right > left)
    begin, stop = word_starts[left[full]], word_ends[right[full] - 1]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[stop] - chars[begin] >= min_chars
    keys = np.zeros(len(starts), np.int64)
    keys[full[long]] = span_hashes(TO_LOWER[data], begin[long], stop[long]).view(np.int64)
    return starts, ends, keys, firsts


def references(docs: DataFrame, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, doc_id): each distinct key of each document once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for lo, _, data, offsets in text_slices(batch.column(1)):
                _, _, keys, firsts = line_keys(data, offsets, min_chars)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                order = np.lexsort((keys, rows))
                keys, rows = keys[order], rows[order]
                new = (keys != 0) & np.concatenate([[True], (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])])
                yield pa.RecordBatch.from_arrays([pa.array(keys[new]), ids.take(pa.array(rows[new] + lo))], ["key", "doc_id"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, "key long, doc_id long")


def _shard(key: str = "key"):
    return F.shiftrightunsigned(F.col(key), 64 - SHARD_BITS).cast("int")


def _updated(key: tuple, changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after its changes; an empty table stands for a full shard."""
    old = held["table"].iloc[0] if len(held) else None
    if old == b"" or changes["full"].any():
        return pd.DataFrame({"shard": [key[0]], "table": [b""]})
    shard = CuckooFilter(old)
    shard.delete(changes.loc[changes["change"] < 0, "key"].to_numpy())
    fits = shard.insert(changes.loc[changes["change"] > 0, "key"].to_numpy())
    return pd.DataFrame({"shard": [key[0]], "table": [shard.table.tobytes() if fits else b""]})


@dataclass
class LineIndex:
    """``references``: (key, doc_id); ``repeated``: (key, n_docs, last_doc); ``filters``: (shard, table)."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int

    @staticmethod
    def build(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
        """Index the lines of ``docs`` (doc_id, text); each row counts as a document."""
        return LineIndex._of(references(docs, min_chars), None, min_docs, min_chars)

    @staticmethod
    def _of(refs: DataFrame, before: LineIndex | None, min_docs: int, min_chars: int) -> LineIndex:
        repeated = written(refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
                           .where(F.col("n_docs") >= min_docs), "line_counts")
        spark = refs.sparkSession
        old_keys = before.repeated.select("key") if before else spark.createDataFrame([], "key long")
        old_filters = before.filters if before else spark.createDataFrame([], "shard int, table binary")
        changes = (repeated.select("key", F.lit(1).alias("change")).unionByName(old_keys.withColumn("change", F.lit(-1)))
                   .groupBy("key").agg(F.sum("change").alias("change")).where("change != 0").withColumn("shard", _shard()))
        # A shard with more changes than a filter holds sends one row that says so, never its keys.
        sizes = changes.groupBy(F.col("shard").alias("of")).agg(F.count("*").alias("size"))
        changes = changes.join(F.broadcast(sizes), F.col("shard") == F.col("of"))
        sent = changes.where(F.col("size") <= FILTER_KEYS).select("shard", "key", "change", F.lit(False).alias("full"))
        full = sizes.where(F.col("size") > FILTER_KEYS).select(
            F.col("of").alias("shard"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("change"),
            F.lit(True).alias("full"))
        filters = (sent.unionByName(full).groupBy("shard").cogroup(old_filters.groupBy("shard"))
                   .applyInPandas(_updated, "shard int, table binary"))
        return LineIndex(refs, repeated, written(filters, "line_filters"), min_docs, min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with further documents."""
        return self._of(self.references.unionByName(references(docs, self.min_chars)), self, self.min_docs, self.min_chars)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids are in the column ``doc_id``."""
        return self._of(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("key", "doc_id"),
                        self, self.min_docs, self.min_chars)

    def without_repeats(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` with repeated lines taken out of ``text_col``, plus n_lines and n_dropped.

        A repeated line stays only in the largest document id that holds it
        (null ids count, but come below all others). Null text is one empty line
        and comes back as an empty text. Rows that repeat an id are treated alike.
        Columns of ``docs`` named n_lines and n_dropped are replaced.
        """
        spark, min_chars = docs.sparkSession, self.min_chars
        # 2**SHARD_BITS filters of 2**BUCKET_BITS buckets: 8 MB at most.
        tables = spark.sparkContext.broadcast({row["shard"]: bytes(row["table"]) for row in self.filters.collect()})

        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(table) if table else None for shard, table in tables.value.items()}
            for batch in batches:
                ids = batch.column(0)
                for lo, _, data, offsets in text_slices(batch.column(1)):
                    _, _, keys, firsts = line_keys(data, offsets, min_chars)
                    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                    rows, keys = rows[keys != 0], keys[keys != 0]
                    shards = (keys.view(np.uint64) >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
                    maybe = np.zeros(len(keys), bool)
                    for shard, one in filters.items():
                        own = np.flatnonzero(shards == shard)
                        maybe[own] = True if one is None else one.may_hold(keys[own])
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows[maybe] + lo)), pa.array(keys[maybe])], ["of", "key"])

        hits = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(passing, "of long, key long")
        drops = (hits.join(self.repeated, "key").where(~F.col("of").eqNullSafe(F.col("last_doc")))
                 .groupBy("of").agg(F.collect_set("key").alias("drop_keys"), F.lit(1).alias("found")))
        # Columns travel under numbered names, so that no name of the input clashes.
        names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        numbered = docs.select(*(F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(names)))
        joined = numbered.join(drops, F.col(f"_{names.index(id_col)}").cast("long").eqNullSafe(F.col("of")), "left")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, drop_keys = batch.column("_text"), batch.column("_keys")
                kept, n_lines, n_dropped = [], [], []
                for lo, hi, data, offsets in text_slices(text):
                    starts, ends, keys, firsts = line_keys(data, offsets, min_chars)
                    content = data.tobytes()
                    for row in range(lo, hi):
                        a, b = firsts[row - lo], firsts[row - lo + 1]
                        drop = drop_keys[row].as_py()
                        stay = np.ones(b - a, bool) if not drop else ~np.isin(keys[a:b], np.array(drop, np.int64))
                        n_lines.append(b - a)
                        n_dropped.append(int((~stay).sum()))
                        kept.append(content[offsets[row - lo] : offsets[row - lo + 1]] if stay.all() else
                                    b"\n".join(content[i:j] for i, j in zip(starts[a:b][stay].tolist(), ends[a:b][stay].tolist())))
                others = [batch.column(f"_{k}") for k in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(kept, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    [*(f"_{k}" for k in range(len(names))), "_text", "n_lines", "n_dropped"])

        others = list(enumerate(names))
        sent = joined.select(
            *((F.lit(None).cast("string") if c == text_col else F.col(f"_{k}")).alias(f"_{k}") for k, c in others),
            F.col(f"_{names.index(text_col)}").cast("binary").alias("_text"), F.col("drop_keys").alias("_keys"))
        types = {f.name: f.dataType.simpleString() for f in sent.schema}
        schema = ", ".join([*(f"_{k} {types[f'_{k}']}" for k, _ in others), "_text binary, n_lines long, n_dropped long"])
        return sent.mapInArrow(cut, schema).select(
            *((F.col("_text").cast("string") if c == text_col else F.col(f"_{k}")).alias(c) for k, c in others),
            "n_lines", "n_dropped")
