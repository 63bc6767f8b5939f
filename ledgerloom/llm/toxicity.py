"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is the average of the vectors of all its character n-grams (3 to 6 bytes
of a word with a space on either side), so an unseen misspelling still shares
most vectors with the word it hides. Vectors and softmax are trained jointly in
numpy on a bounded sample of labelled texts. The finished model is linear in the
average, so one number per n-gram bucket is all that scoring needs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerloom.llm.words import TO_LOWER, text_slices

SIZES = range(3, 7)
BUCKET_BITS = 17
DIMENSIONS = 8
SCALE = 100.0
SLICE_BYTES = 200_000
FOLD = TO_LOWER.copy()
FOLD[list(string.punctuation.encode() + b" \t\n\v\f\r")] = 32
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with a space before and after every text, and where each text starts there."""
    space = np.full(1, 32, np.uint8)
    parts = [part for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for part in (space, data[a:b])]
    return FOLD[np.concatenate([*parts, np.full(SIZES[-1], 32, np.uint8)])], offsets[:-1] + np.arange(len(offsets) - 1)


def ngrams(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every position and whether an n-gram starts there."""
    space = text == 32
    count = len(text) - SIZES[-1] + 1
    key = text[:count].astype(np.uint64)
    broken = np.zeros(count, bool)
    for size in range(2, SIZES[-1] + 1):
        if size > 2:
            broken |= space[size - 2 : size - 2 + count]
        key |= text[size - 1 : size - 1 + count].astype(np.uint64) << np.uint64(8 * (size - 1))
        if size in SIZES:
            yield ((key * SPREAD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), ~broken


def bags(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their shares of each text."""
    for text in texts:
        for _, _, data, offsets in text_slices(pa.array([text], pa.binary())):
            found = np.concatenate([bucket[valid] for bucket, valid in ngrams(padded(data, offsets)[0])])
            buckets, counts = np.unique(found, return_counts=True)
            yield buckets, (SCALE * counts / max(1, counts.sum())).astype(np.float32)


def telling(texts: list[bytes], labels: np.ndarray, deviations: float = 3.0) -> np.ndarray:
    """Which buckets occur in clearly more texts of one label than of the other."""
    held = np.zeros((2, 1 << BUCKET_BITS))
    for (found, _), label in zip(bags(texts), labels):
        held[label][found] += 1
    toxic, clean = max(1, labels.sum()), max(1, (1 - labels).sum())
    share = (held[1] + held[0] + 1) / (toxic + clean + 2)
    noise = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    return np.abs(held[1] / toxic - held[0] / clean) > deviations * noise


def fit(texts: list[bytes], labels: np.ndarray, toxic_share: float, epochs: int = 20, batch: int = 32,
        rate: float = 0.2, seed: int = 5) -> np.ndarray:
    """Train embeddings and softmax together; returns one weight per bucket and, last, the bias.

    Buckets that tell the labels apart no better than chance keep a zero vector.
    ``toxic_share`` is the share of toxic texts to expect, which the sample need not have.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.int64)
    useful = telling(texts, labels)
    row_of = np.cumsum(useful)  # from 1; row 0, with share 0, stands in where a text has no useful bucket
    # Made once more rather than kept: only the useful part of each bag stays in memory.
    kept = [(np.append(row_of[found[useful[found]]], 0), np.append(share[useful[found]], np.float32(0)))
            for found, share in bags(texts)]
    vectors = np.zeros((row_of[-1] + 1, DIMENSIONS), np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full_like(vectors, 1e-3), np.full_like(softmax, 0.1), np.full_like(bias, 0.1)]

    def step(k: int, weights: np.ndarray, slope: np.ndarray) -> None:
        seen[k] += slope * slope
        weights -= rate * slope / np.sqrt(seen[k])

    for _ in range(epochs if len(kept) else 0):
        order = rng.permutation(len(kept))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            which = np.concatenate([kept[i][0] for i in rows])
            share = np.concatenate([kept[i][1] for i in rows])
            lengths = np.array([len(kept[i][0]) for i in rows])
            averages = np.add.reduceat(vectors[which] * share[:, None], np.cumsum(lengths) - lengths, axis=0)
            logits = averages @ softmax + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = chances / chances.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = np.bincount(which, share * np.repeat(error[:, 1], lengths), len(vectors))
            step(0, vectors, np.outer(back, softmax[:, 1] - softmax[:, 0]))  # both errors add up to zero
            step(1, softmax, averages.T @ error)
            step(2, bias, error.sum(0))
    difference = softmax[:, 1] - softmax[:, 0]
    sample_share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    toxic_share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    prior = np.log(toxic_share / (1 - toxic_share)) - np.log(sample_share / (1 - sample_share))
    weights = np.where(useful, SCALE * (vectors @ difference)[row_of], 0)
    return np.append(weights, bias[1] - bias[0] + prior).astype(np.float32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance of each text to be toxic; a text without n-grams gets what the bias says."""
    out = np.zeros(len(texts))
    for lo, hi, data, offsets in text_slices(texts, SLICE_BYTES):
        text, starts = padded(data, offsets)
        total, count = np.zeros(len(text) - SIZES[-1] + 1), np.zeros(len(text) - SIZES[-1] + 1, np.int64)
        for bucket, valid in ngrams(text):
            total += weights[bucket] * valid
            count += valid
        out[lo:hi] = np.add.reduceat(total, starts) / np.maximum(np.add.reduceat(count, starts), 1)
    return 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000, max_text_bytes: int = 65_536,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Fit the model on about ``sample_rows`` labelled texts, half of them toxic if there are so many.

    Only texts of up to ``max_text_bytes`` are fitted on, which bounds the
    driver's memory. Labels other than 0 and 1 and rows without text are
    ignored. Without any label every text scores one half.
    """
    known = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    chance = F.lit(0.0)
    for label, count in counts.items():
        chance = F.when(F.col("label") == label, F.lit(min(1.0, sample_rows / 2 / count))).otherwise(chance)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "of"), F.lit(1_000_000)) < chance * 1_000_000)
    text = F.col(text_col).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).where(F.length("text") <= max_text_bytes)
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("text", "label").toPandas()
    return fit(sample["text"].tolist(), sample["label"].to_numpy(), counts.get(1, 0) / sum(counts.values()))


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """The score, 0 to 1, of a text column; null counts as empty."""

    @pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(scores(pa.array(values, pa.binary(), from_pandas=True), weights))

    return score(text.cast("binary"))
