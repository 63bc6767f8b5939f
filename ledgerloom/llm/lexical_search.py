"""Ranked word search for a set of queries: dense matrix products in place of an inverted index.

Every document is compared with every query. Queries are dealt into tiles with a
compact vocabulary: a matrix of word weights, queries by words. Documents come in
tiles too, as a matrix of word impacts. Their product holds the scores. Weights
and impacts are whole numbers and a tile is narrow enough for every sum to stay
below 2**53, so float64 products are exact and ties are real ties. Tasks keep the
best documents of each query and all that tie with the last one until ids decide.

A word is a run of ASCII letters and digits and of all characters beyond ASCII;
A-Z are lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import written
from ledgerloom.llm.words import TO_LOWER, span_hashes, text_slices, word_bounds

EXACT = 2**53
IMPACT_LIMIT = 1_000_000
TILE_WORDS = 4_096
TILE_QUERIES = 256
TILE_DOCS = 1_024
PASS_BYTES = 32_000_000
TERM_BYTES = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode())),
                      TO_LOWER, ord(" ")).astype(np.uint8)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words start (one more at the end)."""
    data = TERM_BYTES[data]
    starts, ends, firsts = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), firsts


@dataclass
class Queries:
    """Queries of one pass: ``entries`` are (query, word) pairs by query; words are places in ``vocabulary``."""

    ids: list
    vocabulary: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]]) -> Queries:
        pairs = [np.zeros((2, 0), np.uint64)]
        for lo, _, data, offsets in text_slices(pa.array([text for _, text in rows], pa.string())):
            found, firsts = terms(data, offsets)
            query = np.repeat(np.arange(lo, lo + len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
            pairs.append(np.unique(np.stack([query, found]), axis=1))
        query, found = np.concatenate(pairs, axis=1)
        vocabulary, word = np.unique(found, return_inverse=True)
        return cls([one for one, _ in rows], vocabulary, np.stack([query.astype(np.int64), word]))


def passes(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """All queries in groups of bounded size: each group is compared with the documents in a pass of its own."""
    held, size = [], 0
    for row in queries.select(id_col, text_col).toLocalIterator():
        held.append((row[0], row[1]))
        size += 100 + len(row[1] or "")
        if size >= PASS_BYTES:
            yield Queries.of(held)
            held, size = [], 0
    if held:
        yield Queries.of(held)


def counted_terms(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, words, times): the number of all words of each text, and how often it has those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                found, firsts = terms(data, offsets)
                text_of = np.repeat(np.arange(hi - lo), np.diff(firsts))
                word = np.minimum(np.searchsorted(vocabulary, found), max(0, len(vocabulary) - 1))
                known = vocabulary[word] == found if len(vocabulary) else np.zeros(len(found), bool)
                keys, times = np.unique(text_of[known] * len(vocabulary) + word[known], return_counts=True)
                begins = pa.array(np.searchsorted(keys, np.arange(hi - lo + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(firsts)),
                     pa.ListArray.from_arrays(begins, pa.array((keys % max(1, len(vocabulary))).astype(np.int32))),
                     pa.ListArray.from_arrays(begins, pa.array(times.astype(np.int32)))],
                    ["doc_id", "n", "words", "times"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, n long, words array<int>, times array<int>")


class BestDocs:
    """The ``count`` best documents of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, count: int):
        self.count, self.floor = count, np.ones(queries, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores`` (documents by queries, the first of which is query ``first``)."""
        floor = self.floor[first : first + scores.shape[1]]
        if len(docs) > self.count:
            place = len(docs) - self.count
            floor = np.maximum(floor, np.partition(scores, place, axis=0)[place])
        row, query = np.nonzero(scores >= floor)
        if not len(row):
            return
        self.query = np.append(self.query, query + first)
        self.doc = np.append(self.doc, docs[row])
        self.score = np.append(self.score, scores[row, query])
        order = np.lexsort((self.doc, -self.score, self.query))
        rank = np.arange(len(order)) - np.searchsorted(self.query[order], self.query[order])
        order, rank = order[rank < self.count], rank[rank < self.count]
        self.query, self.doc, self.score = self.query[order], self.doc[order], self.score[order]
        last = rank == self.count - 1
        self.floor[self.query[last]] = self.score[last]


def tiles(queries: Queries, weights: np.ndarray) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per tile of queries its first query and (words, matrix of weights) of as many parts as keep sums exact."""
    width = int(min(TILE_WORDS, EXACT // (IMPACT_LIMIT * int(weights.max(initial=1)))))
    for first in range(0, len(queries.ids), TILE_QUERIES):
        size = min(TILE_QUERIES, len(queries.ids) - first)
        a, b = np.searchsorted(queries.entries[0], [first, first + size])
        query, word = queries.entries[:, a:b]
        compact, column = np.unique(word, return_inverse=True)
        parts = []
        for low in range(0, len(compact), width):
            own = (column >= low) & (column < low + width)
            matrix = np.zeros((min(width, len(compact) - low), size))
            matrix[column[own] - low, query[own] - first] = weights[word[own]]
            parts.append((compact[low : low + width], matrix))
        yield first, parts


def best_of_pass(counted: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score): at least the ``top`` best documents of each query, from every task."""
    total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_words = total
    held = np.zeros(len(queries.vocabulary), np.int64)
    for word, docs in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        held[word] = docs
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocs(len(queries.ids), top)
        place = np.full(len(weights), -1)
        for batch in batches:
            for low in range(0, len(batch), TILE_DOCS):
                doc_id, n, words, times = batch.slice(low, TILE_DOCS).columns
                row = np.repeat(np.arange(len(n)), np.diff(words.offsets.to_numpy()))
                word, tf = words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * n.to_numpy() * n_docs // max(1, n_words)
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[row])
                for first, parts in tiles(queries, weights) if len(batch) else ():
                    scores = 0
                    for compact, matrix in parts:
                        place[compact] = np.arange(len(compact))
                        own = place[word] >= 0
                        impacts = np.zeros((len(n), len(compact)))
                        impacts[row[own], place[word[own]]] = impact[own]
                        place[compact] = -1
                        scores = scores + (impacts @ matrix).astype(np.int64)
                    if parts:
                        best.add(first, doc_id.to_numpy(), scores)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL AND size(words) > 0").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of each query: (query id, rank, doc_id, score), scores above 0 only.

    With N documents that have words, L words in all, n in the document, df
    documents that hold a word and tf occurrences in the document, a document
    scores the sum over the query's distinct words of
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 8m))``, where
    ``m = 10 + 90 n N div L``. Equal scores rank by ascending id.

    Every row of either table counts as a document or query of its own, repeated
    ones too. Null and empty texts match nothing. Documents without an id count
    in N, L and df but are not listed.
    """
    spark = docs.sparkSession
    query_type = queries.schema[query_id_col].dataType
    found = [spark.createDataFrame([], "doc_id long, score long, rank int").select(
        F.lit(None).cast(query_type).alias(query_id_col), "rank", "doc_id", "score")]
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for group in passes(queries, query_id_col, query_text_col):
        counted = written(counted_terms(docs, group.vocabulary, id_col, text_col), "search_terms")
        ranked = best_of_pass(counted, group, top).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(group.ids)), f"of long, `{query_id_col}` {query_type.simpleString()}")
        found.append(ranked.join(names, F.col("query") == F.col("of")).select(query_id_col, "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found[1:] or found)
