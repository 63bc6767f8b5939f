"""Stretches of a text that repeat themselves, such as a sentence written over and over.

A run is a stretch of words with smallest period q (words q apart are identical)
and a length of at least 6 words and 4 periods, which no neighbouring word
extends. Every word of a run occurs at least four times in it. So a word that
occurs less often within its segment splits the segment, pieces too short for a
run go, and the rest is split again until nothing changes. All texts of a batch
are split together. What is left is scanned at every lag for equal neighbouring
blocks, which are then extended to their runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import span_hashes, text_slices, word_bounds

LEAST_WORDS = 6
LEAST_PERIODS = 4
MAX_SPLITS = 200
PRIMES = np.array([[2**31 - 1], [2**31 - 19]])
BASES = np.array([[1_103_515_245], [1_812_433_253]])
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def surviving_segments(codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first word, word after the last) of all stretches that may hold a run.

    ``codes`` numbers the distinct words from 0, ``text_of`` says which text each word belongs to.
    A text that still splits after ``MAX_SPLITS`` rounds is scanned as it is, which finds the same runs.
    """
    at, segment = np.arange(len(codes)), text_of
    n_codes = int(codes.max(initial=0)) + 1
    for last in [False] * MAX_SPLITS + [True]:
        if not len(at):
            return
        _, which, times = np.unique(segment * n_codes + codes[at], return_inverse=True, return_counts=True)
        kept = np.flatnonzero(times[which] >= LEAST_PERIODS)
        before = np.bincount(segment)
        at, parent = at[kept], segment[kept]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(parent) != 0)])[: len(at)])
        lengths = np.diff(np.append(begins, len(at)))
        stable = (lengths == before[parent[begins]]) | last
        for begin, length in zip(at[begins[stable]].tolist(), lengths[stable].tolist()):
            if length >= LEAST_WORDS:
                yield begin, begin + length
        again = ~stable & (lengths >= LEAST_WORDS)
        at = at[np.repeat(again, lengths)]
        segment = np.repeat(np.arange(again.sum()), lengths[again])


def _powers(count: int) -> np.ndarray:
    """BASES**i modulo PRIMES for i below ``count``, by doubling."""
    out = np.ones((2, 1), np.int64)
    while out.shape[1] < count:
        out = np.concatenate([out, out * (out[:, -1:] * BASES % PRIMES) % PRIMES], axis=1)
    return out[:, :count]


def _extended(codes: np.ndarray, lag: int, begin: int, end: int) -> tuple[int, int]:
    """The longest stretch around ``begin`` to ``end`` whose words equal those ``lag`` further on; it ends within a lag."""
    low, high = max(0, begin - lag), min(len(codes) - lag, end + lag)
    other = np.flatnonzero(codes[low:begin] != codes[low + lag : begin + lag])
    begin = low + int(other[-1]) + 1 if len(other) else low
    other = np.flatnonzero(codes[end:high] != codes[end + lag : high + lag])
    return begin, end + int(other[0]) if len(other) else high


def runs_of(codes: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) of a stretch of word numbers, by period.

    A run of four periods holds three whole blocks of every grid with that step,
    so only lags with two equal neighbouring pairs of blocks are looked at closely.
    """
    powers = _powers(len(codes) + 1)
    sums = np.zeros((2, len(codes) + 1), np.int64)
    np.cumsum(((codes + 1) % PRIMES) * powers[:, :-1] % PRIMES, axis=1, out=sums[:, 1:])
    sums %= PRIMES
    found = np.zeros((0, 3), np.int64)
    for lag in range(1, len(codes) // LEAST_PERIODS + 1):
        block = np.diff(sums[:, ::lag], axis=1) % PRIMES
        same = ((block[:, :-1] * powers[:, lag, None] - block[:, 1:]) % PRIMES == 0).all(axis=0)
        if not (same[:-1] & same[1:]).any():
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8))).reshape(-1, 2)
        for first, after in edges[edges[:, 1] - edges[:, 0] >= 2].tolist():
            begin, end = first * lag, after * lag
            inside = (found[:, 0] <= begin) & (found[:, 1] >= end + lag) & (lag % found[:, 2] == 0)
            if inside.any():  # a multiple of a smaller period
                continue
            begin, end = _extended(codes, lag, begin, end)
            if end + lag - begin >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found = np.append(found, [[begin, end + lag, lag]], axis=0)
    return found


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join([data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of every text and keep only the first period of each.

    Returns one row per row of ``docs``: doc_id, n_words, runs (start, length and
    period in words, by start and then period) and text: the words that no run
    repeats, joined by one space. Null and empty texts have no runs and become
    empty. Each text is handled where it is read; nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                starts, ends, firsts = word_bounds(data, offsets)
                codes = np.unique(span_hashes(data, starts, ends), return_inverse=True)[1]
                text_of = np.repeat(np.arange(hi - lo), np.diff(firsts))
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(hi - lo)]
                repeated = np.zeros(len(codes) + 1, np.int64)
                for begin, end in surviving_segments(codes, text_of):
                    for a, b, period in (runs_of(codes[begin:end]) + [begin, begin, 0]).tolist():
                        row = text_of[begin]
                        runs[row].append((a - int(firsts[row]), b - a, period))
                        repeated[a + period] += 1
                        repeated[b] -= 1
                stay = np.cumsum(repeated[:-1]) == 0
                texts = []
                for row, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                    own = stay[a:b]
                    texts.append(_joined(data, starts[a:b][own], ends[a:b][own]))
                    runs[row].sort(key=lambda one: (one[0], one[2]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(firsts)),
                     pa.array([[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs], RUNS),
                     pa.array(texts, pa.binary())],
                    ["doc_id", "n_words", "runs", "text"])

    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
