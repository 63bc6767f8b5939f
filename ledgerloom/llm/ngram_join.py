"""Similarity join on word n-grams: count vectors in an R-tree bound the overlap, exact sets decide.

Each distinct n-gram of a text falls into one of 64 groups; the counts per group
are the text's point. Two texts share at most the sum of the smaller counts, and
a text shares no more with any text in a box than with the box's upper corner,
so the tree skips whole boxes. In so many dimensions a single tree over all texts
would still compare most texts of like length. Texts are therefore first dealt
into blocks by min-hash keys (``BANDS`` keys of ``BAND_ROWS`` minima; a pair at
the threshold of 85% meets in none of them with a chance of one in a hundred
million), and each block has a tree of its own. The candidate pairs that survive
form small families. The full n-gram sets of a family are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.exact_dedup import bitmaps, is_set
from ledgerloom.llm.tables import written
from ledgerloom.llm.words import TO_LOWER, mixed, run_hashes, span_hashes, text_slices, word_bounds

GROUP_BITS = 6
BANDS, BAND_ROWS = 20, 3
LEAF = 64
PAGE_TEXTS = 8_000
MEMBER_BITS = 2**26
SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct n-grams of each text; fewer words than ``words`` are one n-gram."""
    for _, _, data, offsets in text_slices(column):
        starts, ends, firsts = word_bounds(data, offsets)
        hashes = span_hashes(TO_LOWER[data], starts, ends)
        grams = run_hashes(hashes, words)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            yield np.unique(grams[a : b - words + 1] if b - a >= words else run_hashes(hashes[a:b], b - a)[: b - a])


def _keys(grams: np.ndarray) -> np.ndarray:
    """The block keys of one set."""
    lowest = np.full(len(SEEDS), 2**64 - 1, np.uint64)
    for at in range(0, len(grams), 4_096):
        lowest = np.minimum(lowest, (grams[at : at + 4_096, None] * SEEDS).min(axis=0))
    key = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(BANDS, BAND_ROWS).T:
        key = mixed(key * np.uint64(31) + row)
    return key.view(np.int64)


def sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_grams, same, counts, keys): ``same`` is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, counts, keys = [], [], [], []
            for grams in ngram_sets(batch.column(1), words):
                sizes.append(len(grams))
                same.append(int(np.add.reduce(mixed(grams * np.uint64(3))).view(np.int64)))
                counts.append(np.bincount((grams >> np.uint64(64 - GROUP_BITS)).astype(np.int64), minlength=1 << GROUP_BITS)
                              .astype(np.int32).tobytes())
                keys.append(_keys(grams) if len(grams) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(counts, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_grams", "same", "counts", "keys"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, n_grams long, same long, counts binary, keys array<long>")


class CountTree:
    """Points of count vectors in order of size, packed into boxes of ``LEAF``, with the upper corner of each box."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent = points, percent
        self.sizes = points.sum(axis=1)
        self.order = np.argsort(self.sizes, kind="stable")
        cuts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(points[self.order], cuts, axis=0)
        self.smallest = self.sizes[self.order][cuts]

    def near(self, point: int, open_: np.ndarray) -> np.ndarray:
        """Open points whose overlap with ``point`` may be large enough for the similarity."""
        mine, size = self.points[point], self.sizes[point]
        reach = np.minimum(self.corners, mine).sum(axis=1)
        boxes = np.flatnonzero(reach * (100 + self.percent) >= self.percent * (size + self.smallest))
        inside = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = self.order[inside[inside < len(self.order)]]
        inside = inside[open_[inside]]
        shared = np.minimum(self.points[inside], mine).sum(axis=1)
        return inside[shared * (100 + self.percent) >= self.percent * (size + self.sizes[inside])]


def spanning_links(count: int, near) -> list[tuple[int, int]]:
    """Links that connect the same points as all pairs of ``near`` do, found by visiting neighbours in turn."""
    open_, links = np.ones(count, bool), []
    for root in range(count):
        if not open_[root]:
            continue
        open_[root] = False
        waiting = [root]
        while waiting and open_.any():
            point = waiting.pop()
            found = near(point, open_)
            open_[found] = False
            links += [(point, k) for k in found.tolist()]
            waiting += found.tolist()
    return links


def _block_links(percent: int):
    """Candidate links within each block of a partition sorted by block key."""

    def links(key: np.ndarray, doc: np.ndarray, points: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        pairs = cuts[:-1][np.diff(cuts) == 2]
        left, right = points[pairs], points[pairs + 1]
        close = np.minimum(left, right).sum(1) * (100 + percent) >= percent * (left.sum(1) + right.sum(1))
        a, b = [doc[pairs[close]]], [doc[pairs[close] + 1]]
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if hi - lo > 2:
                tree = CountTree(points[lo:hi], percent)
                if found := spanning_links(hi - lo, tree.near):
                    one, other = np.array(found).T
                    a.append(doc[lo + one])
                    b.append(doc[lo + other])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if held and batch["key"].iloc[-1] == held[0]["key"].iloc[0]:
                held.append(batch)
                continue
            rows = pd.concat([*held, batch])
            last = rows["key"].to_numpy() == rows["key"].iloc[-1]
            held = [rows[last]]
            if not last.all():
                yield links(*arrays(rows[~last]))
        if held:
            yield links(*arrays(pd.concat(held)))

    def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer(b"".join(rows["counts"]), np.int32).reshape(-1, 1 << GROUP_BITS)
        return rows["key"].to_numpy(), rows["doc_id"].to_numpy(), points

    return run


def _verified(percent: int):
    """Links between texts of one family whose sets are similar enough, as many as it takes to connect them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(one, np.uint64) for one in rows["grams"]]
        sizes = np.array([len(one) for one in sets])
        doc = rows["doc_id"].to_numpy()

        def near(point: int, open_: np.ndarray) -> np.ndarray:
            other = np.flatnonzero(open_ & (100 * np.minimum(sizes, sizes[point]) >= percent * np.maximum(sizes, sizes[point])))
            close = []
            for at in range(0, len(other), 512):
                part = other[at : at + 512]
                grams = np.concatenate([sets[k] for k in part])
                place = np.minimum(np.searchsorted(sets[point], grams), sizes[point] - 1)
                begins = np.cumsum(sizes[part]) - sizes[part]
                shared = np.add.reduceat((sets[point][place] == grams).astype(np.int64), begins)
                close.append(part[100 * shared >= percent * (sizes[part] + sizes[point] - shared)])
            return np.concatenate(close) if close else other

        links = np.array(spanning_links(len(sets), near), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": doc[links[:, 0]], "b": doc[links[:, 1]]})

    return run


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_grams, component_id) for each row: the smallest id that similar texts lead to.

    Two texts are linked if their sets of distinct n-grams of ``words``
    lower-cased words share at least ``percent`` of all n-grams of both.
    Texts with equal sets are compared once. Null or wordless texts are linked
    with nothing, and neither are rows without an id, whose component is null.
    """
    sketched = written(sketches(docs, words, id_col, text_col), "ngram_sketches")
    linked = sketched.where("n_grams > 0 AND doc_id IS NOT NULL")
    classes = written(linked.groupBy("same", "n_grams").agg(F.min("doc_id").alias("head")), "ngram_classes")
    heads = linked.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    keys = written(heads.select("doc_id", F.explode("keys").alias("key")), "ngram_keys")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    blocks = keys.join(shared, "key").join(heads.select("doc_id", "counts"), "doc_id").select("key", "doc_id", "counts")
    candidates = blocks.repartition("key").sortWithinPartitions("key", "doc_id").mapInPandas(_block_links(percent), "a long, b long")
    near = components(candidates)

    families = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    sizes = families.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / PAGE_TEXTS).alias("pages"))
    # A family too large for one task is dealt into pages, and each two pages meet in a task of their own.
    page = F.pmod(F.xxhash64("node"), F.col("pages"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1))
    paged = (families.join(sizes, F.col("component") == F.col("of")).withColumn("page", page).withColumn("other", other)
             .select("node", "component", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [one.tobytes() for one in ngram_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], ["doc_id", "component", "low", "high", "grams"])

    # A bitmap of fixed size keeps most texts that are in no family out of the shuffle; the join decides.
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(MEMBER_BITS))
    members = F.broadcast(bitmaps(families.select(slot("node").alias("slot"))))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    texts = (texts.withColumn("slot", slot("doc_id"))
             .join(members, F.call_function("bitmap_bucket_number", F.col("slot")) == F.col("bucket"))
             .where(is_set(F.col("bitmap"), F.col("slot"))))
    grouped = (texts.join(paged, F.col("doc_id") == F.col("node")).select("doc_id", "component", "low", "high", "text")
               .mapInArrow(grams, "doc_id long, component long, low long, high long, grams binary"))
    links = grouped.groupBy("component", "low", "high").applyInPandas(_verified(percent), "a long, b long")
    found = components(links).select(F.col("node").alias("head"), "component")

    named = classes.join(found, "head", "left").select("same", "n_grams", F.coalesce("component", "head").alias("component_id"))
    wordless = sketched.where("n_grams = 0 OR doc_id IS NULL").select("doc_id", "n_grams", F.col("doc_id").alias("component_id"))
    return linked.join(named, ["same", "n_grams"]).select("doc_id", "n_grams", "component_id").unionByName(wordless)
